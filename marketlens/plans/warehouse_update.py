"""Taking newly arrived CSV files into the stored warehouse.

An update writes the next version of the warehouse: the nine tables with the
new rows merged in by key, the quarantine, and the three dashboard marts built
from those tables.  They are committed together, so readers always see marts
that fit their tables.  An update that stops midway, or that meets a malformed
record, leaves the version before it current, and can simply be started again.

New records are few next to the stored rows.  Stored rows are therefore only
compared with the keys that arrived, which Spark sends to every task when they
are small enough, and a table without new rows of its own is copied as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ordering import stable
from marketlens.plans import warehouse
from marketlens.sources import schemas
from marketlens.sources.csv_ingest import csv_ingest, store_csv_files
from marketlens.sources.storage import VersionedFolder, output_root
from marketlens.sources.tables import Marketplace, read_table

MARTS = "marts"
INSERTED, REPLACED, UNCHANGED = "inserted", "replaced", "unchanged"


class Arrivals(NamedTuple):
    """New records of one table, sorted out against the stored rows."""

    read: int
    rows: DataFrame  # the valid rows, with ``_ml_change``
    broken: DataFrame
    changes: dict[str, int]


def _equal(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def _key(name: str) -> list[str]:
    """Columns that tell rows apart; without a declared key, all of them."""
    schema, key = schemas.TABLES[name]
    return list(key or schema.fieldNames())


def compare(name: str, records: DataFrame, stored: DataFrame) -> Arrivals:
    """Validate new records by themselves, then tell which of them are new or differ."""
    records = stable(records)
    good, broken = map(stable, warehouse.split_rows(name, records))
    # Few stored rows have a key that arrived, so a hash of the key finds those to compare.
    key = F.xxhash64(*_key(name)).alias("_ml_hash")
    met = stable(stored.select(key).join(good.select(key), "_ml_hash", "left_semi").distinct())
    likely = stored.select("*", key).join(met, "_ml_hash", "left_semi").drop("_ml_hash")
    known = likely.join(good, _equal(likely, good, _key(name)), "left_semi")
    known = stable(known.withColumn("_ml_known", F.lit(True)))  # at most as many rows as arrived
    same = _equal(good, known, good.columns)
    change = F.when(known["_ml_known"].isNull(), INSERTED).when(same, UNCHANGED).otherwise(REPLACED)
    rows = good.join(known, _equal(good, known, _key(name)), "left").select(*[good[c] for c in good.columns], change.alias("_ml_change"))
    rows = stable(rows)
    changes = {r[0]: r[1] for r in rows.groupBy("_ml_change").count().collect()}
    return Arrivals(records.count(), rows, broken, changes)


def merged(name: str, stored: DataFrame, arrived: Arrivals) -> DataFrame:
    """The stored rows with those that arrived added or put in their place."""
    if arrived.changes.get(REPLACED):
        replaced = stable(arrived.rows.where(F.col("_ml_change") == REPLACED).select(*_key(name)))
        stored = stored.join(replaced, _equal(stored, replaced, _key(name)), "left_anti")
    return stored.unionByName(arrived.rows.where(F.col("_ml_change") != UNCHANGED).drop("_ml_change"))


def update_warehouse(spark: SparkSession, target: str, records: Mapping[str, DataFrame], parallel: int = 4) -> DataFrame:
    """Merge new ``records``, by table name, into the newest load under ``target``.

    Repeated records count once.  Records that break a rule of the load, among
    them those that share a key but differ, go to the quarantine and change no
    stored row.  Any other record is inserted, or replaces the stored row with its
    key.  If nothing is new, no version is written.

    Returns one row per table: records read, distinct rows inserted, replaced,
    unchanged and quarantined, and rows stored afterwards; and one row per mart
    with the rows stored.
    """
    versions = VersionedFolder(spark, target)
    before = versions.latest()
    if before is None:
        raise ValueError(f"no warehouse is stored under {target}")

    def for_each_table(work: Callable) -> dict:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            return dict(zip(schemas.TABLES, pool.map(work, schemas.TABLES)))

    stored = {name: read_table(spark, before, name) for name in schemas.TABLES}
    none = Marketplace.empty(spark)
    arrived = for_each_table(lambda name: compare(name, records.get(name, none.table(name)), stored[name]))

    kept = spark.read.schema(warehouse.QUARANTINE).parquet(f"{before}/quarantine")
    broken = reduce(DataFrame.unionByName, [warehouse.quarantined(name, a.broken) for name, a in arrived.items()])
    broken = stable(broken)
    row = list(warehouse.QUARANTINE.fieldNames())
    new_broken = broken.join(kept, _equal(broken, kept, row), "left_anti")

    changed = any(a.changes.get(INSERTED) or a.changes.get(REPLACED) for a in arrived.values())
    marts = VersionedFolder(spark, f"{before}/{MARTS}")
    folder = before
    if changed or marts.latest() is None or not new_broken.isEmpty():
        folder = versions.begin()
        stored = for_each_table(lambda name: warehouse.store_table(name, merged(name, stored[name], arrived[name]), folder))
        kept.unionByName(new_broken).write.parquet(f"{folder}/quarantine")
        marts = VersionedFolder(spark, f"{folder}/{MARTS}")
        mart_folder = marts.begin()
        columns = warehouse.write_marts(Marketplace.from_path(spark, folder, unique=True), mart_folder)
        marts.commit(mart_folder)
        versions.commit(folder)
        warehouse.register_marts(spark, mart_folder, columns)

    bad = {r[0]: r[1] for r in broken.groupBy("table_name").count().collect()}
    rows = [
        (name, a.read, *[a.changes.get(c, 0) for c in (INSERTED, REPLACED, UNCHANGED)], bad.get(name, 0), stored[name].count())
        for name, a in arrived.items()
    ]
    for name in warehouse.MART_NAMES:
        rows.append((name, None, None, None, None, None, spark.read.parquet(f"{marts.latest()}/{name}.parquet").count()))
    counts = ("rows_read", "rows_inserted", "rows_replaced", "rows_unchanged", "rows_quarantined", "rows_stored")
    return spark.createDataFrame(rows, "table_name string, " + ", ".join(f"{c} long" for c in counts))


def warehouse_update(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Merge the CSV files kept as text in ``<path>/csv_files.parquet`` into the stored warehouse.

    The warehouse is loaded from the tables under ``path`` first if there is none
    yet.  See ``update_warehouse`` for the rules and the result.
    """
    target = target or output_root(spark, "warehouse", path)
    if warehouse.latest_load(spark, target) is None:
        warehouse.warehouse_load(spark, path, target)
    files = spark.read.parquet(f"{path.rstrip('/')}/csv_files.parquet")
    names = {r[0] for r in files.select("table_name").distinct().collect()}
    if unknown := names - schemas.TABLES.keys():
        raise ValueError(f"files of unknown tables: {', '.join(sorted(map(str, unknown)))}")
    folder = store_csv_files(files)
    return update_warehouse(spark, target, {name: csv_ingest(spark, f"{folder}/table_name={name}", name) for name in names})
