"""Orders reported as soon as their estimated delivery date passes undelivered.

The clock of the stream is the latest purchase read so far, which is its watermark.
An open order waits in the stream's state as a group whose event time is its
estimate.  When the watermark passes that time, Spark hands the group on and drops
its state, without waiting for another row of the order.

An order may arrive months late, when the clock has already passed its estimate, and
Spark drops such rows from the state.  So each batch's own orders are also compared
with the clock directly, and an order is only stored if it was not reported before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.ordering import stored
from marketlens.operators.profiling import one_row
from marketlens.sources import schemas
from marketlens.sources.storage import VersionedTable, output_root
from marketlens.streaming.jobs import _keep_running, _run, stream_table

COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date")
OVERDUE = T.StructType([schemas.ORDERS[c] for c in COLUMNS])
CLOCK = T.StructType([T.StructField("clock", T.TimestampNTZType())])

OVERDUE_ORDERS_SQL = """
SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date
FROM market_orders
WHERE order_status NOT IN ('canceled', 'unavailable')
  AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date > order_estimated_delivery_date)
  AND order_estimated_delivery_date < (SELECT max(order_purchase_timestamp) FROM market_orders)
"""


def _instant(c: str) -> Column:
    """A time without a zone as an event time, whatever the session's time zone."""
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c}))")


def _overdue_queries(spark: SparkSession, path: str, root: str, max_files: int | None):
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    is_open = ~F.col("order_status").isin("canceled", "unavailable") & F.coalesce(late, F.lit(True))
    orders = stream_table(spark, path, "market_orders", max_files)
    # Purchases move the watermark and go no further: none lies before the year 1.
    clock = orders.select(_instant("order_purchase_timestamp").alias("passes"), *COLUMNS).withWatermark("passes", "0 seconds")
    clock = clock.where("passes < TIMESTAMP'0001-01-01 00:00:00'")
    # An order is overdue when the clock is after its estimate, not at it.
    due = _instant("order_estimated_delivery_date") + F.expr("INTERVAL '0.000001' SECOND")
    waiting = clock.union(orders.where(is_open).select(due.alias("passes"), *COLUMNS))
    passed = waiting.groupBy("passes", *COLUMNS).count().select(*COLUMNS)
    # Of other orders only the purchase is needed, for the clock.
    arrived = orders.select(*[
        c if c == "order_purchase_timestamp" else F.when(is_open, F.col(c)).alias(c) for c in COLUMNS
    ])

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clocks = VersionedTable(spark, f"{root}/clock", CLOCK)
        reported = _stored(spark, root)
        with stored(batch) as rows:
            read = rows.select(F.col("order_purchase_timestamp").alias("clock")).union(clocks.latest_or_empty())
            clocks.write_version(read.agg(F.max("clock").alias("clock")), batch_id + 1)
            overdue = one_row(rows, clocks.latest()).where("order_estimated_delivery_date < clock").dropDuplicates(["order_id"])
            before = reported.all_versions().select("order_id")
            new = overdue.join(before, overdue["order_id"].eqNullSafe(before["order_id"]), "left_anti")
            reported.write_version(new, batch_id + 1)

    return [(passed.union(arrived), append, f"{root}/checkpoints/overdue", "append")]


def _stored(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/overdue", OVERDUE)


def overdue_orders_current(spark: SparkSession, state_path: str) -> DataFrame:
    """The orders reported so far."""
    return _stored(spark, state_path).all_versions()


def overdue_orders_stream(
    spark: SparkSession, path: str, state_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read what has arrived on the order stream under ``path`` and return all overdue orders.

    An order is overdue when the latest purchase is after its estimated delivery
    date and it was not delivered by then; canceled and unavailable orders never are.
    """
    root = state_path or output_root(spark, "overdue_orders_stream", path)
    _run(*_overdue_queries(spark, path, root, max_files_per_trigger))
    return overdue_orders_current(spark, root)


def start_overdue_orders_stream(
    spark: SparkSession, path: str, state_path: str, interval: str = "1 minute", max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Keep reporting overdue orders, one micro-batch per ``interval``;
    read them with ``overdue_orders_current``."""
    return _keep_running(_overdue_queries(spark, path, state_path, max_files_per_trigger), interval)
