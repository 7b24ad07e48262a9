"""Streaming versions of the order volume, payment method and delivery
audit jobs.

Each job reads a table as a file stream with its declared schema and keeps
its progress and state in a checkpoint folder, so a stopped job restarts
where it left off without losing or repeating rows.  Repeated rows are
removed with streaming deduplication (state keyed by the row's key); no
watermark is set, because rows may arrive months late and none may be
dropped.  The state therefore grows with the number of distinct keys, which
is what an exact distinct count needs.

Aggregates are written in complete mode through ``foreachBatch``: each
micro-batch stores the whole (small, one row per month or method) result as
a committed snapshot numbered by its batch id, so a batch replayed after a
failure finds its snapshot in place.  The audit stream stores only the new rows
of each batch instead.

Each job has two forms: ``<job>_stream`` processes everything that has
arrived and returns the result (``availableNow`` trigger), and
``start_<job>_stream`` keeps the queries running on a processing-time
trigger, with ``<job>_current`` reading the result so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.functions import dates, labels
from marketlens.operators.ordering import stored
from marketlens.plans.audit import audit_candidates
from marketlens.sources import schemas
from marketlens.sources.storage import VersionedTable, _fs, output_root
from marketlens.sources.tables import Marketplace


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``path`` as a stream of Parquet files.

    ``<path>/<name>.parquet`` may be a folder of files or a single file; a
    single file is read through its folder with a file-name filter.
    """
    schema, _ = schemas.TABLES[name]
    target = f"{path.rstrip('/')}/{name}.parquet"
    fs, p, _ = _fs(spark, target)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(target)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)


#: Snapshots that a running stream leaves in place for readers of earlier ones.
KEPT_SNAPSHOTS = 20


def _snapshot_sink(folder: str, schema: StructType):
    """foreachBatch writer storing each complete result as version
    ``batch_id + 1`` of a ``VersionedTable``.

    A long-running stream removes its own older snapshots; those of earlier
    runs stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        new = VersionedTable(batch.sparkSession, folder, schema).write_version(batch, batch_id + 1)
        if new:
            written.append(new)
        if len(written) > KEPT_SNAPSHOTS:
            fs, oldest, _ = _fs(batch.sparkSession, written.pop(0))
            fs.delete(oldest, True)

    return write


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store.

    Deduplication without a watermark keeps one entry per distinct key; the
    RocksDB store holds that on local disk with bounded memory and snapshots
    it into the checkpoint, where the default store keeps it all in memory.
    """
    if spark.conf.get(_STATE_PROVIDER, None) in (None, ""):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "complete", interval: str | None = None):
    prefer_rocksdb_state(df.sparkSession)
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def _run(*queries) -> None:
    """Start the streaming queries together and wait until each has read
    everything available."""
    started = [_start(*q) for q in queries]
    for query in started:
        query.awaitTermination()


def _keep_running(queries, interval: str) -> list[StreamingQuery]:
    """Start the streaming queries on a processing-time trigger."""
    return [_start(df, sink, checkpoint, mode, interval) for df, sink, checkpoint, mode in queries]


def _latest(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return VersionedTable(spark, folder, schema).latest_or_empty()


_MONTH_COUNT = StructType([StructField("month", schemas.T.StringType()), StructField("n", LongType())])


def _order_volume_queries(spark: SparkSession, path: str, root: str, max_files: int | None):
    src = stream_table(spark, path, "market_orders", max_files).select(
        "order_id", "customer_id", dates.month_label("order_purchase_timestamp").alias("month")
    )
    orders = src.dropDuplicates(["order_id"]).groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    people = (
        src.where(F.col("customer_id").isNotNull())
        .dropDuplicates(["month", "customer_id"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return [
        (orders, _snapshot_sink(f"{root}/orders", _MONTH_COUNT), f"{root}/checkpoints/orders", "complete"),
        (people, _snapshot_sink(f"{root}/people", _MONTH_COUNT), f"{root}/checkpoints/people", "complete"),
    ]


def order_volume_current(spark: SparkSession, state_path: str) -> DataFrame:
    """The monthly order and customer-id counts stored so far."""
    o = _latest(spark, f"{state_path}/orders", _MONTH_COUNT).withColumnRenamed("n", "order_count")
    p = _latest(spark, f"{state_path}/people", _MONTH_COUNT).withColumnRenamed("n", "unique_customers")
    return o.join(p, o["month"].eqNullSafe(p["month"]), "left").select(
        o["month"], "order_count", F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers")
    )


def order_volume_stream(
    spark: SparkSession,
    path: str,
    state_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the orders and customer ids per purchase month up to date with
    the order stream under ``path`` and return the monthly counts.

    Two streaming queries share the source: one counts distinct orders per
    month (deduplicated on ``order_id``), the other distinct customer ids per
    month (deduplicated on month and id).  Their sinks are joined on read.
    """
    root = state_path or output_root(spark, "order_volume_stream", path)
    _run(*_order_volume_queries(spark, path, root, max_files_per_trigger))
    return order_volume_current(spark, root)


def start_order_volume_stream(
    spark: SparkSession, path: str, state_path: str, interval: str = "1 minute", max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Keep the monthly order counts current, one micro-batch per
    ``interval``; read them with ``order_volume_current``."""
    return _keep_running(_order_volume_queries(spark, path, state_path, max_files_per_trigger), interval)


ORDER_VOLUME_STREAM_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM market_orders GROUP BY 1
"""

_TYPE_TOTALS = StructType([
    StructField("payment_type", schemas.T.StringType()),
    StructField("payment_rows", LongType()),
    StructField("total_payment_value", schemas.T.DecimalType(38, 2)),
])
_TYPE_ORDERS = StructType([
    StructField("payment_type", schemas.T.StringType()),
    StructField("order_count", LongType()),
])


def _payment_queries(spark: SparkSession, path: str, root: str, max_files: int | None):
    src = stream_table(spark, path, "order_payments", max_files)
    totals = (
        src.dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payment_rows"),
            F.sum("payment_value").cast("decimal(38,2)").alias("total_payment_value"),
        )
    )
    orders = (
        src.select("payment_type", "order_id")
        .dropDuplicates(["payment_type", "order_id"])
        .groupBy("payment_type")
        .agg(F.count("order_id").alias("order_count"))
    )
    return [
        (totals, _snapshot_sink(f"{root}/totals", _TYPE_TOTALS), f"{root}/checkpoints/totals", "complete"),
        (orders, _snapshot_sink(f"{root}/orders", _TYPE_ORDERS), f"{root}/checkpoints/orders", "complete"),
    ]


def payment_method_current(spark: SparkSession, state_path: str) -> DataFrame:
    """The payment totals per method stored so far."""
    a = _latest(spark, f"{state_path}/totals", _TYPE_TOTALS)
    b = _latest(spark, f"{state_path}/orders", _TYPE_ORDERS)
    return a.join(b, a["payment_type"].eqNullSafe(b["payment_type"]), "left").select(
        a["payment_type"], "payment_rows", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        "total_payment_value",
    )


def payment_method_stream(
    spark: SparkSession,
    path: str,
    state_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring distinct payment rows, distinct orders and paid value per
    payment method up to date with the payment stream under ``path``."""
    root = state_path or output_root(spark, "payment_method_stream", path)
    _run(*_payment_queries(spark, path, root, max_files_per_trigger))
    return payment_method_current(spark, root)


def start_payment_method_stream(
    spark: SparkSession, path: str, state_path: str, interval: str = "1 minute", max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Keep the payment totals current, one micro-batch per ``interval``;
    read them with ``payment_method_current``."""
    return _keep_running(_payment_queries(spark, path, state_path, max_files_per_trigger), interval)


PAYMENT_METHOD_STREAM_SQL = """
SELECT payment_type, count(*) AS payment_rows, count(DISTINCT order_id) AS order_count,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_payment_value
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY payment_type
"""


def _stored_audit(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/audit", schemas.DELIVERY_AUDIT)


def _audit_queries(spark: SparkSession, path: str, root: str, max_files: int | None):
    t = Marketplace.from_path(spark, path)
    orders = (
        stream_table(spark, path, "market_orders", max_files)
        .where(labels.is_delivered() & F.col("order_delivered_customer_date").isNotNull())
        .dropDuplicates(["order_id"])
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        with stored(batch) as new:  # it is read three times
            concerned = Marketplace.from_frames({
                "customers": t.customers.join(new.select("customer_id"), "customer_id", "left_semi"),
                "order_reviews": t.reviews.join(new.select("order_id"), "order_id", "left_semi"),
            })
            rows = audit_candidates(concerned, now="1970-01-01 00:00:00", orders=new)
            _stored_audit(spark, root).write_version(rows.withColumn("flagged_at", F.localtimestamp()), batch_id + 1)

    return [(orders, append, f"{root}/checkpoints/audit", "append")]


def delivery_audit_current(spark: SparkSession, state_path: str) -> DataFrame:
    """The audit rows the stream has written so far."""
    return _stored_audit(spark, state_path).all_versions()


def delivery_audit_stream(
    spark: SparkSession,
    path: str,
    state_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add each delivered order arriving on the order stream under ``path``
    to the delivery audit once, and return the audit.

    Only the customers and reviews of a batch's orders are joined to it.
    Streaming deduplication on
    ``order_id`` (state kept in the checkpoint) passes each order on once, in
    the batch where it first arrives, so no batch has to read the audit
    written so far.  Each micro-batch stores its rows as a version of their
    own; a batch replayed after a failure finds them in place, and a row once
    written never changes.  ``flagged_at`` is the time the batch ran.
    """
    root = state_path or output_root(spark, "delivery_audit_stream", path)
    _run(*_audit_queries(spark, path, root, max_files_per_trigger))
    return delivery_audit_current(spark, root)


def start_delivery_audit_stream(
    spark: SparkSession, path: str, state_path: str, interval: str = "1 minute", max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Keep the audit current, one micro-batch per ``interval``; read it
    with ``delivery_audit_current``."""
    return _keep_running(_audit_queries(spark, path, state_path, max_files_per_trigger), interval)
