"""Ratings at purchase, reviews while waiting and second purchases against their SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators.running import running_sums
from marketlens.plans import repurchase, reviewing
from marketlens.sources import schemas
from marketlens.sources.tables import Marketplace
from tests.oracle import assert_matches, duck

QUERIES = [
    (reviewing.seller_rating_at_purchase, reviewing.SELLER_RATING_AT_PURCHASE_SQL),
    (reviewing.reviews_during_open_orders, reviewing.REVIEWS_DURING_OPEN_ORDERS_SQL),
    (repurchase.time_to_second_purchase, repurchase.TIME_TO_SECOND_PURCHASE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=lambda x: getattr(x, "__name__", ""))
def test_queries_match_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    found = query.job(spark, path)
    assert_matches(found, duck(path), sql)


def test_one_seller_with_half_of_all_items(spark, sf0001, scratch_dir):
    t = Marketplace.from_path(spark, sf0001)
    half = F.when(F.crc32("order_id") % 2 == 0, F.lit("s")).otherwise(F.col("seller_id"))
    for name in ("market_orders", "order_reviews"):
        t.table(name).coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    t.items.withColumn("seller_id", half).coalesce(1).write.parquet(f"{scratch_dir}/order_items.parquet")
    assert_matches(reviewing.seller_rating_at_purchase.job(spark, scratch_dir), duck(scratch_dir), reviewing.SELLER_RATING_AT_PURCHASE_SQL)


def test_an_order_open_for_many_stretches(spark, sf0001, scratch_dir):
    """All orders are one person's, half of them never delivered."""
    t = Marketplace.from_path(spark, sf0001)
    few = F.crc32("order_id") % 8 == 0
    got = F.when(F.crc32("customer_id") % 2 == 0, F.col("order_delivered_customer_date"))
    frames = {
        "market_orders": t.orders.where(few).withColumn("order_delivered_customer_date", got),
        "customers": t.customers.withColumn("customer_unique_id", F.lit("p")),
        "order_reviews": t.reviews,
    }
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = reviewing.reviews_during_open_orders(Marketplace.from_path(spark, scratch_dir), bucket_days=7)
    assert_matches(found, duck(scratch_dir), reviewing.REVIEWS_DURING_OPEN_ORDERS_SQL)
    assert found.count() > 100


def test_repeat_share_by_hand(spark):
    """Five made-up people: three are back after 2, 4 and 0 days, two are not back 3 and 5 days later."""
    buys = [("a", 3), ("a", 5), ("b", 1), ("b", 5), ("c", 3), ("d", 1), ("e", 6), ("e", 6)]
    orders = [(f"o{i}", f"c{i}", "delivered", d, None, None, d + 1, d + 2) for i, (_, d) in enumerate(buys)]
    day = lambda x: None if x is None else dt.datetime(2020, 1, x)
    orders = [(*o[:3], *map(day, o[3:])) for o in orders]
    people = [(f"c{i}", p, "1", "x", "SP") for i, (p, _) in enumerate(buys)]
    t = Marketplace.from_frames({
        "market_orders": spark.createDataFrame(orders, schemas.ORDERS), "customers": spark.createDataFrame(people, schemas.CUSTOMERS)
    })
    rows = {r.day: r for r in repurchase.time_to_second_purchase(t, 5).where("first_delivery = 'On Time'").collect()}
    assert [(r.at_risk, r.repeats) for _, r in sorted(rows.items())] == [(5, 1), (4, 0), (4, 1), (3, 0), (2, 1), (1, 0)]
    # 1 - 4/5 * 3/4 * 1/2
    assert [round(rows[d].repeat_share, 9) for d in range(6)] == [0.2, 0.2, 0.4, 0.4, 0.7, 0.7]


def test_running_sums_across_tasks(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i, i * i % 11) for i in range(500)]
    got = running_sums(spark.createDataFrame(rows, "g string, i long, x long"), "g", ["i"], {"total": "x"}).collect()
    sums, want = {}, set()
    for g, i, x in rows:
        sums[g] = sums.get(g, 0) + x
        want.add((g, i, x, sums[g]))
    assert {tuple(r) for r in got} == want
