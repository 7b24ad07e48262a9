import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import warehouse
from marketlens.sources import schemas
from marketlens.sources.csv_ingest import csv_export, csv_ingest
from marketlens.sources.tables import read_table
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_constraint_violations_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    df = warehouse.constraint_violations.job(spark, path)
    assert_matches(df, duck(path), warehouse.CONSTRAINT_VIOLATIONS_SQL)


def test_constraint_violations_find_planted_defects(spark, scratch_dir, sf0001):
    # Copies of the small tables with defects planted for the test.
    frames = {n: read_table(spark, sf0001, n) for n in schemas.TABLES}
    orders = frames["market_orders"]
    first = orders.limit(1)
    frames["market_orders"] = orders.unionByName(first).unionByName(
        first.withColumn("order_id", F.lit(None).cast("string"))
    ).unionByName(first.withColumn("customer_id", F.lit("nobody")).withColumn("order_id", F.lit("x" * 60)))
    frames["order_reviews"] = frames["order_reviews"].unionByName(
        frames["order_reviews"].limit(1).withColumn("review_score", F.lit(9).cast("smallint")).withColumn("review_id", F.lit("r-new"))
    )
    from marketlens.sources.tables import Marketplace

    got = {
        (r.table_name, r.rule): r.violations
        for r in warehouse.constraint_violations(Marketplace.from_frames(frames)).collect()
    }
    base = {
        (r.table_name, r.rule): r.violations
        for r in warehouse.constraint_violations.job(spark, sf0001).collect()
    }
    assert got[("market_orders", "primary_key")] == base[("market_orders", "primary_key")] + 3
    assert got[("market_orders", "foreign_key:customer_id")] == base[("market_orders", "foreign_key:customer_id")] + 1
    assert got[("market_orders", "length:order_id")] == base[("market_orders", "length:order_id")] + 1
    assert got[("order_reviews", "check:review_score")] == base[("order_reviews", "check:review_score")] + 1


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_warehouse_load_counts_and_rerun(spark, request, folder, scratch_dir):
    path = request.getfixturevalue(folder)
    target = os.path.join(scratch_dir, "wh")
    first = warehouse.warehouse_load(spark, path, target)
    assert_matches(first, duck(path), warehouse.WAREHOUSE_LOAD_SQL)
    for r in first.collect():
        assert r.rows_stored + r.rows_quarantined <= r.rows_read
    warehouse.warehouse_load(spark, path, target)
    from marketlens.sources.storage import VersionedFolder

    assert VersionedFolder(spark, target).versions() == [1, 2]
    assert warehouse.latest_load(spark, target).endswith("v000000002")
    for name in schemas.TABLES:
        a = read_table(spark, f"{target}/v000000001", name).collect()
        b = read_table(spark, f"{target}/v000000002", name).collect()
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_queries_read_a_committed_load(spark, sf0001, scratch_dir):
    from marketlens.plans import revenue
    from marketlens.sources.tables import Marketplace

    target = os.path.join(scratch_dir, "wh")
    warehouse.warehouse_load(spark, sf0001, target)
    loaded = Marketplace.from_path(spark, warehouse.latest_load(spark, target))
    assert revenue.monthly_revenue(loaded).collect() == revenue.monthly_revenue.job(spark, sf0001).collect()


def test_uncommitted_load_is_not_current(spark, sf0001, scratch_dir):
    from marketlens.sources.storage import VersionedFolder

    target = os.path.join(scratch_dir, "wh")
    warehouse.warehouse_load(spark, sf0001, target)
    # A later load that stopped before its commit: one table written, no marker.
    partial = VersionedFolder(spark, target).begin()
    read_table(spark, sf0001, "sellers").limit(1).write.parquet(f"{partial}/sellers.parquet")
    assert warehouse.latest_load(spark, target).endswith("v000000001")
    warehouse.warehouse_load(spark, sf0001, target)
    assert warehouse.latest_load(spark, target).endswith("v000000003")


def test_warehouse_load_rejects_wrong_types(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    for name in schemas.TABLES:
        df = read_table(spark, sf0001, name)
        if name == "order_items":
            df = df.withColumn("price", F.col("price").cast("double"))
        df.write.parquet(f"{src}/{name}.parquet")
    target = os.path.join(scratch_dir, "wh")
    with pytest.raises(ValueError):
        warehouse.warehouse_load(spark, src, target)
    assert not os.path.exists(target)


def test_csv_round_trip_keeps_empty_strings(spark, scratch_dir):
    # Made-up review rows: one empty comment, one NULL, one with a line break.
    rows = [
        ("r1", "o1", 5, "", "ótimo 👍", None, None),
        ("r2", "o2", 1, None, "line one\nline \"two\"", None, None),
    ]
    df = spark.createDataFrame(rows, schemas.ORDER_REVIEWS)
    out = os.path.join(scratch_dir, "reviews_csv")
    csv_export(df, out)
    back = csv_ingest(spark, out, "order_reviews")
    assert sorted(back.collect()) == sorted(df.collect())


def test_publish_marts(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "marts")
    out = warehouse.publish_marts(spark, sf0001, target)
    from marketlens.plans.customers import cohort_retention_mart, customer_segments
    from marketlens.plans.marts import order_master

    jobs = {"order_master": order_master, "customer_segments": customer_segments, "cohort_retention": cohort_retention_mart}
    assert {r.mart_name: r.row_count for r in out.collect()} == {k: f.job(spark, sf0001).count() for k, f in jobs.items()}

    assert sorted(spark.table("order_master").collect(), key=str) == sorted(
        order_master.job(spark, sf0001).collect(), key=str
    )
    warehouse.publish_marts(spark, sf0001, target)
    assert warehouse.latest_marts(spark, target).endswith("v000000002")


def test_csv_malformed_row_fails_the_read(spark, scratch_dir):
    # A made-up review file whose score is not a number.
    folder = os.path.join(scratch_dir, "bad_csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write("r1,o1,five,,,2020-01-01 00:00:00,\n")
    with pytest.raises(Exception):
        csv_ingest(spark, folder, "order_reviews").collect()


def test_load_rejects_a_renamed_column(spark, sf0001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    for name in schemas.TABLES:
        df = read_table(spark, sf0001, name)
        if name == "sellers":
            df = df.withColumnRenamed("seller_city", "city")
        df.write.parquet(f"{src}/{name}.parquet")
    with pytest.raises(ValueError):
        warehouse.warehouse_load(spark, src, os.path.join(scratch_dir, "wh"))


def test_stored_orders_are_laid_out_for_filters(spark, sf001, scratch_dir):
    """A filter on status and purchase month needs few of the files."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warehouse.warehouse_load(spark, sf001, scratch_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    orders = read_table(spark, warehouse.latest_load(spark, scratch_dir), "market_orders")
    spans = orders.groupBy(F.input_file_name().alias("file")).agg(
        F.min(F.struct("order_status", "order_purchase_timestamp")).alias("a"),
        F.max(F.struct("order_status", "order_purchase_timestamp")).alias("b"),
    ).orderBy("a").collect()
    assert len(spans) > 4 and all(x.b <= y.a for x, y in zip(spans, spans[1:]))
