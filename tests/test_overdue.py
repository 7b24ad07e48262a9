"""Overdue orders don't depend on the order of rows, the batches or a restart."""

from pyspark.sql import functions as F

from marketlens.sources import schemas
from marketlens.sources.tables import read_table
from marketlens.streaming import overdue
from tests.oracle import assert_matches, duck


def add_files(orders, folder, parts):
    """Append one file for each part of the orders, of which there are eight."""
    for part in parts:
        rows = orders.where(F.abs(F.hash("order_id")) % 8 == part)
        # Some rows come again with the next file.
        rows.union(orders.where(F.abs(F.hash("order_id")) % 40 == part)).coalesce(1).write.mode("append").parquet(
            f"{folder}/market_orders.parquet"
        )


def test_late_rows_repeats_and_a_restart(spark, sf0001, scratch_dir):
    orders = read_table(spark, sf0001, "market_orders")
    source, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    add_files(orders.where("order_purchase_timestamp < '2021-01-01'"), source, [3, 1, 7, 0])
    first = overdue.overdue_orders_stream(spark, source, state, max_files_per_trigger=1)
    assert_matches(first, duck(source), overdue.OVERDUE_ORDERS_SQL)
    count = first.count()
    # Later purchases first, then orders that are months late.
    add_files(orders.where("order_purchase_timestamp >= '2021-01-01'"), source, [2, 0])
    add_files(orders, source, [5, 6, 4, 2, 1, 3, 7])
    second = overdue.overdue_orders_stream(spark, source, state, max_files_per_trigger=2)
    assert second.count() == second.select("order_id").distinct().count() > count
    assert_matches(second, duck(source), overdue.OVERDUE_ORDERS_SQL)


def test_only_open_orders_stay_in_the_state(spark, odd, scratch_dir):
    got = overdue.overdue_orders_stream(spark, odd, scratch_dir)
    assert_matches(got, duck(odd), overdue.OVERDUE_ORDERS_SQL)
    state = spark.read.format("statestore").load(f"{scratch_dir}/checkpoints/overdue")
    kept = {r.order_id for r in state.select("key.order_id").collect()}
    clock = read_table(spark, odd, "market_orders").agg(F.max("order_purchase_timestamp")).first()[0]
    waiting = read_table(spark, odd, "market_orders").where(
        (F.col("order_estimated_delivery_date") >= F.lit(clock))
        & ~F.col("order_status").isin("canceled", "unavailable")
        & F.expr("coalesce(order_delivered_customer_date > order_estimated_delivery_date, true)")
    )
    assert kept == {r.order_id for r in waiting.collect()}


def test_orders_are_reported_without_a_call_for_each(spark, sf0001, scratch_dir):
    queries = overdue._overdue_queries(spark, sf0001, scratch_dir, None)
    plan = queries[0][0]._jdf.queryExecution().analyzed().toString()
    assert "EventTimeWatermark" in plan and "Pandas" not in plan


def test_an_order_waits_for_a_later_purchase(spark, scratch_dir):
    """Made-up orders: one waits over two runs, one arrives when its estimate has long passed."""
    def arrive(*rows):
        columns = "order_id, order_status, order_purchase_timestamp, order_estimated_delivery_date"
        orders = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split(", ")))
        typed = [F.col(f.name).cast(f.dataType) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ORDERS]
        orders.select(*typed).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/market_orders.parquet")
        found = overdue.overdue_orders_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/state")
        return sorted(r.order_id for r in found.collect())

    assert arrive(("a", "shipped", "2021-01-01", "2021-01-20"), ("b", "shipped", "2021-01-20", "2021-02-20")) == []
    # The clock is at a's estimate, then after it.
    assert arrive(("c", "canceled", "2021-01-20 00:00:01", "2021-01-21")) == ["a"]
    assert arrive(("d", "shipped", "2020-11-01", "2020-12-01"), ("a", "shipped", "2021-01-01", "2021-01-20")) == ["a", "d"]
    assert arrive(("e", "shipped", "2021-03-01", "2021-03-20")) == ["a", "b", "d"]
