"""An order master mart that is kept up to date by purchase month.

Rows are stored by purchase month, in a folder per month and write::

    <target>/rows/order_month=.../written=<write>/

A manifest lists the write that counts for each month, with a fingerprint of its
rows.  A refresh compares the fingerprints of the mart as it should be with the
manifest, writes only the months that differ, and then stores a new manifest.
Readers follow the newest complete manifest, so a refresh that stops midway
changes nothing for them, and the next one starts from the same state.  Folders
that no manifest names any more are left to the storage's own clean-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.ordering import COMPRESSION, stored
from marketlens.plans.marts import MART_COLUMNS, order_master
from marketlens.sources.storage import VersionedTable
from marketlens.sources.tables import Marketplace

#: Most files per month and write.
FILES = 64

MANIFEST = T.StructType([
    T.StructField("order_month", T.TimestampNTZType()),
    T.StructField("written", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("gross_revenue", T.DecimalType(38, 2)),
    T.StructField("fingerprint", T.ArrayType(T.DecimalType(38, 0))),
])


def month_fingerprints(mart: DataFrame) -> DataFrame:
    """Rows, revenue and a fingerprint per purchase month.

    The fingerprint adds up two hashes of each row, so it depends on the rows and
    how often each occurs but not on their order, and tasks add up before rows
    are moved.
    """
    # Hashes skip NULLs, so which columns are NULL is hashed too.
    row = [*MART_COLUMNS, *[F.col(c).isNull() for c in MART_COLUMNS]]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)")).cast("decimal(38,0)") for seed in (1, 2)]
    return mart.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("price").cast("decimal(38,2)").alias("gross_revenue"),
        F.array(*hashes).alias("fingerprint"),
    )


class StoredOrderMaster:
    """The order master mart stored under ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.rows = f"{target.rstrip('/')}/rows"
        self.manifests = VersionedTable(spark, f"{target.rstrip('/')}/manifest", MANIFEST)

    def _read(self, schema: T.StructType, writes: list[tuple]) -> DataFrame:
        """The rows of the given months and writes; a filter on ``order_month`` reads only its months."""
        if not writes:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.rows}/order_month={month:%Y-%m-%d %H%%3A%M%%3A%S}/written={written}" for month, written in writes]
        stored = self.spark.read.schema(schema).option("basePath", self.rows).parquet(*folders)
        return stored.select(*schema.fieldNames())

    def read(self) -> DataFrame | None:
        """The mart as of the last complete refresh, or None before the first."""
        manifest = self.manifests.latest()
        if manifest is None:
            return None
        schema = order_master(Marketplace.empty(self.spark)).schema
        # One row per month.
        return self._read(schema, [tuple(r) for r in manifest.select("order_month", "written").collect()])

    def refresh(self, t: Marketplace) -> DataFrame:
        """Bring the mart up to date with the tables ``t``.

        Returns one row per purchase month: ``order_month``, ``row_count``,
        ``gross_revenue`` and whether its rows ``changed``.
        """
        mart = order_master(t)
        before = {r.order_month: r for r in self.manifests.latest_or_empty().collect()}
        if not before:
            # Nothing to compare with, so the mart is built once, to be stored.
            months = self._write(mart)
            changed = [*months]
            if months or not self.manifests.versions():
                self._commit(months)
            return self._report(months, changed)
        with stored(mart) as built:  # once, for the comparison and for the months to write
            now = {r.order_month: r for r in month_fingerprints(built).collect()}
            same = {m for m in now if m in before and before[m][2:] == now[m][1:]}
            changed = [m for m in now if m not in same]
            months = {m: before[m] for m in same}
            if changed:
                months |= self._write(built.where(F.col("order_month").isin(changed)))
        if changed or before.keys() != now.keys():
            self._commit(months)
        return self._report(months, changed)

    def _write(self, mart: DataFrame) -> dict:
        """Store rows as a new write and return its manifest rows by month."""
        written = uuid.uuid4().hex
        rows = mart.withColumn("written", F.lit(written)).repartition("order_month", F.pmod(F.hash("order_id"), F.lit(FILES)))
        rows.write.partitionBy("order_month", "written").mode("append").parquet(self.rows, compression=COMPRESSION)
        # What was written counts, should the tables have changed in between.
        schema = T.StructType([*mart.schema.fields, T.StructField("written", T.StringType())])
        stored = self.spark.read.schema(schema).parquet(self.rows).where(F.col("written") == written)
        stored = month_fingerprints(stored).withColumn("written", F.lit(written)).select(*MANIFEST.fieldNames())
        return {r.order_month: r for r in stored.collect()}

    def _commit(self, months: dict) -> None:
        self.manifests.write(self.spark.createDataFrame([tuple(r) for r in months.values()], MANIFEST).coalesce(1))

    def _report(self, months: dict, changed: list) -> DataFrame:
        rows = [(m.date(), r.row_count, r.gross_revenue, m in changed) for m, r in sorted(months.items())]
        return self.spark.createDataFrame(rows, "order_month date, row_count long, gross_revenue decimal(38,2), changed boolean")
