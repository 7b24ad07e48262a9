import pytest
from pyspark.sql import functions as F

from marketlens.plans import audit
from marketlens.sources.tables import Marketplace
from tests.oracle import assert_matches, duck

CASES = [
    ("delivery_audit_insert", False),
    ("delivery_audit_backfill", False),
    ("delivery_audit_summary", True),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, folder, name, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(audit, name).job(spark, path)
    assert_matches(df, duck(path), getattr(audit, name.upper() + "_SQL"), ordered=ordered)


def test_refresh_is_repeatable_and_keeps_rows(spark, sf0001, scratch_dir):
    store = f"{scratch_dir}/audit"
    first = audit.delivery_audit_refresh(spark, sf0001, store).collect()
    second = audit.delivery_audit_refresh(spark, sf0001, store).collect()
    assert first == second
    versions = audit.audit_store(spark, store).versions()
    assert versions == [1, 2]
    a1 = spark.read.parquet(f"{store}/v000000001").orderBy("order_id").collect()
    a2 = spark.read.parquet(f"{store}/v000000002").orderBy("order_id").collect()
    assert a1 == a2


def test_insert_keeps_existing_rows(spark, sf0001):
    t = Marketplace.from_path(spark, sf0001)
    full = audit.delivery_audit_insert(t, None, "2030-01-01 00:00:00")
    # A prior audit holding one order with a made-up flag and stamp.
    first_id = full.orderBy("order_id").first()["order_id"]
    prior = full.where(F.col("order_id") == first_id).withColumn("delivery_flag", F.lit("KEPT")).withColumn(
        "flagged_at", F.lit("2001-01-01 00:00:00").cast("timestamp_ntz")
    )
    out = audit.delivery_audit_insert(t, prior, "2030-01-01 00:00:00")
    assert out.count() == full.count()
    kept = out.where(F.col("order_id") == first_id).first()
    assert kept["delivery_flag"] == "KEPT"
    again = audit.delivery_audit_insert(t, out, "2031-01-01 00:00:00")
    assert sorted(again.collect()) == sorted(out.collect())


def test_backfill_median_rounds_half_to_even(spark):
    rows = [
        ("o1", "AA", 3), ("o2", "AA", 4), ("o3", "AA", None),
        ("o4", "BB", 4), ("o5", "BB", 5), ("o6", "BB", None),
        ("o7", None, None), ("o8", "CC", None), ("o9", "aa", 1), ("o10", "aa", None),
    ]
    df = spark.createDataFrame(
        [(o, s, None, None, None, "ON_TIME", sc, None) for o, s, sc in rows], audit.schemas.DELIVERY_AUDIT
    )
    got = {r["order_id"]: r["review_score"] for r in audit.backfill(df).collect()}
    assert got["o3"] == 4 and got["o6"] == 4  # 3.5 and 4.5 both round to 4
    assert got["o7"] is None and got["o8"] is None
    assert got["o10"] == 1
    assert {r["order_id"]: r["review_score"] for r in audit.backfill(audit.backfill(df)).collect()} == got
