"""Loading and validating the marketplace tables, and publishing marts.

* ``constraint_violations`` counts rows breaking the schema's key,
  foreign-key, not-null, range and length rules, on the tables as given.
* ``warehouse_load`` reads the nine tables with their declared schemas,
  stores identical repeated rows once, quarantines rows that break a key or
  value rule, and replaces the stored tables.
* ``publish_marts`` builds the three dashboard marts and stores each under
  its name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ordering import COMPRESSION, stable
from marketlens.operators.profiling import count_where, missing_from, one_row
from marketlens.plans.customers import customer_segments, cohort_retention_mart
from marketlens.plans.marts import order_master
from marketlens.sources import schemas
from marketlens.sources.storage import VersionedFolder, output_root
from marketlens.sources.tables import Marketplace, query_job, read_table

STATE = "state"  # marks a column that must hold exactly two characters

# Column length limits per table, in characters (STATE: exactly two).
LENGTH_RULES: dict[str, tuple[tuple[str, int | str], ...]] = {
    "customers": (("customer_id", 50), ("customer_unique_id", 50), ("customer_zip_code", 10),
                  ("customer_city", 100), ("customer_state", STATE)),
    "sellers": (("seller_id", 50), ("seller_zip_code", 10), ("seller_city", 100), ("seller_state", STATE)),
    "products": (("product_id", 50), ("product_category_name", 100)),
    "category_translation": (("product_category_name", 100), ("product_category_name_english", 100)),
    "geolocation": (("geolocation_zip_code", 10), ("geolocation_city", 100), ("geolocation_state", STATE)),
    "market_orders": (("order_id", 50), ("customer_id", 50), ("order_status", 30)),
    "order_items": (("order_id", 50), ("product_id", 50), ("seller_id", 50)),
    "order_payments": (("order_id", 50), ("payment_type", 30)),
    "order_reviews": (("review_id", 50), ("order_id", 50)),
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)

KEYED_TABLES = tuple(n for n, (_, key) in schemas.TABLES.items() if key)


def _length_broken(column: str, limit: int | str) -> Column:
    c = F.col(column)
    if limit == STATE:
        return c.isNotNull() & (F.length(c) != 2)
    return c.isNotNull() & (F.length(c) > limit)


def _unpivot(table: str, agg: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``_r0``, ``_r1``, ... into
    (table_name, rule, violations) rows."""
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
            for i, rule in enumerate(rules)
        ])
    )
    return agg.select(rows.alias("r")).select(
        F.lit(table).alias("table_name"), F.col("r.rule").alias("rule"), F.col("r.violations").alias("violations")
    )


@query_job
def constraint_violations(t: Marketplace) -> DataFrame:
    """Rows breaking each schema rule, one row per (table, rule), zero
    counts included; every stored row counts, repeats included.

    Each table is read once: its value rules are counted per key while the
    rows per key are counted for the key rule (partial aggregation keeps a
    hot key cheap), then summed.  Foreign keys are anti joins.
    """
    parts = []
    for name, (_, key) in schemas.TABLES.items():
        df = t.table(name)
        pairs = [(f"length:{c}", _length_broken(c, lim)) for c, lim in LENGTH_RULES[name]]
        if name == "customers":
            pairs.append(("not_null:customer_unique_id", F.col("customer_unique_id").isNull()))
        if name == "order_reviews":
            s = F.col("review_score")
            pairs.append(("check:review_score", s.isNotNull() & ((s < 1) | (s > 5))))
        rules = [rule for rule, _ in pairs]
        if key:
            per_key = df.groupBy(*key).agg(
                F.count(F.lit(1)).alias("_c"),
                *[count_where(cond).alias(f"_k{i}") for i, (_, cond) in enumerate(pairs)],
            )
            has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
            agg = per_key.agg(
                *[F.coalesce(F.sum(f"_k{i}"), F.lit(0)).alias(f"_r{i}") for i in range(len(pairs))],
                F.coalesce(F.sum(F.when(has_null | (F.col("_c") > 1), F.col("_c"))), F.lit(0)).alias(f"_r{len(pairs)}"),
            )
            rules.append("primary_key")
        else:
            agg = df.agg(*[count_where(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(pairs)])
        parts.append(_unpivot(name, agg, rules))
    for child, col, parent, pcol in FOREIGN_KEYS:
        # Counted per value first, so that a value in very many rows joins as one.
        values = t.table(child).where(F.col(col).isNotNull()).groupBy(col).count()
        broken = missing_from(values, col, t.table(parent), pcol)
        parts.append(
            broken.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _constraint_sql() -> str:
    parts = []
    for name, (_, key) in schemas.TABLES.items():
        for c, lim in LENGTH_RULES[name]:
            cond = f"{c} IS NOT NULL AND length({c}) != 2" if lim == STATE else f"{c} IS NOT NULL AND length({c}) > {lim}"
            parts.append(f"SELECT '{name}' AS table_name, 'length:{c}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM {name}")
        if key:
            null = " OR ".join(f"{k} IS NULL" for k in key)
            parts.append(
                f"SELECT '{name}', 'primary_key', coalesce(sum(c) FILTER (WHERE c > 1 OR nk), 0) FROM "
                f"(SELECT count(*) AS c, bool_or({null}) AS nk FROM {name} GROUP BY {', '.join(key)})"
            )
    parts.append("SELECT 'customers', 'not_null:customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL) FROM customers")
    parts.append("SELECT 'order_reviews', 'check:review_score', count(*) FILTER (WHERE review_score < 1 OR review_score > 5) FROM order_reviews")
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key:{col}', count(*) FROM {child} x WHERE x.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = x.{col})"
        )
    return "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (" + " UNION ALL ".join(parts) + ")"


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail unless the stored file has exactly the declared columns and types."""
    declared, _ = schemas.TABLES[name]
    found = spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet").schema
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise ValueError(f"table {name}: stored columns {got} differ from the declared {want}")


def _value_rules(name: str) -> list[tuple[str, Column]]:
    """Rules that a row breaks by its own values; the conditions are never NULL."""
    _, key = schemas.TABLES[name]
    checks: list[tuple[str, Column]] = []
    if key:
        checks.append(("null_key", reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])))
    if name == "order_reviews":
        s = F.col("review_score")
        checks.append(("review_score_range", s.isNotNull() & ((s < 1) | (s > 5))))
    for table, col in (("customers", "customer_state"), ("sellers", "seller_state")):
        if table == name:
            checks.append((f"{col}_length", F.col(col).isNotNull() & (F.length(col) != 2)))
    return checks


def conflicting_keys(name: str, df: DataFrame) -> DataFrame:
    """Keys shared by rows that differ.

    Only the key and a hash of the row are shuffled.  The hash covers which
    columns are NULL, as Spark's hashes skip those.
    """
    _, key = schemas.TABLES[name]
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    same = df.select(*key, row.alias("_ml_row")).groupBy(*key).agg(F.min("_ml_row").alias("_a"), F.max("_ml_row").alias("_b"))
    return same.where("_a != _b").select(*key)


def split_rows(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct rows of a table to keep, and those to quarantine.

    A row is quarantined when its key has a NULL part, when its key is shared
    by rows that differ, when ``review_score`` is outside 1..5, or when a
    non-NULL customer or seller state is not two characters.  Quarantined rows
    name the rules they break in ``_ml_rules``.

    Most keys occur once.  A hash of each key is counted first, which moves
    little, and only rows whose hash repeats are compared with each other.
    """
    _, key = schemas.TABLES[name]
    if key is None:
        good, broken = _marked(name, df, F.lit(False))
        return good.distinct(), broken.distinct()
    hashed = df.withColumn("_ml_hash", F.xxhash64(*key))
    repeats = stable(hashed.groupBy("_ml_hash").count().where("count > 1").select("_ml_hash"))
    good, broken = _marked(name, hashed.join(repeats, "_ml_hash", "left_anti").select(*df.columns), F.lit(False))
    again = stable(hashed.join(repeats, "_ml_hash", "left_semi").select(*df.columns).distinct())
    shared = stable(conflicting_keys(name, again)).withColumn("_ml_shared", F.lit(True))
    same = reduce(lambda a, b: a & b, [again[k].eqNullSafe(shared[k]) for k in key])
    again = again.join(shared, same, "left").select(*[again[c] for c in df.columns], "_ml_shared")
    good_again, broken_again = _marked(name, again, F.coalesce("_ml_shared", F.lit(False)))
    return good.unionByName(good_again), broken.unionByName(broken_again)


def _marked(name: str, df: DataFrame, conflict: Column) -> tuple[DataFrame, DataFrame]:
    """Rows that break no rule, and the others with the rules they break in ``_ml_rules``."""
    columns = schemas.TABLES[name][0].fieldNames()
    checks = [*_value_rules(name), ("conflicting_key", conflict)]
    broken = F.array_compact(F.array(*[F.when(c, F.lit(rule)) for rule, c in checks]))
    marked = df.select(*columns, broken.cast("array<string>").alias("_ml_rules"))
    return marked.where(F.size("_ml_rules") == 0).select(*columns), marked.where(F.size("_ml_rules") > 0)


#: Stored order of tables that are often filtered: each file, and each part of it,
#: holds a narrow range of these columns, so a filter on them skips the others.
SORTED_BY = {"market_orders": ("order_status", "order_purchase_timestamp")}

QUARANTINE = schemas.T.StructType([
    schemas.T.StructField("table_name", schemas.T.StringType()),
    schemas.T.StructField("rule", schemas.T.StringType()),
    schemas.T.StructField("row", schemas.T.StringType()),
])


def store_table(name: str, rows: DataFrame, folder: str) -> DataFrame:
    """Write one table to ``folder``, in its stored order, and return it read back."""
    if name in SORTED_BY:
        rows = rows.repartitionByRange(*SORTED_BY[name]).sortWithinPartitions(*SORTED_BY[name])
    rows.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet", compression=COMPRESSION)
    return read_table(rows.sparkSession, folder, name)


def quarantined(name: str, broken: DataFrame) -> DataFrame:
    """Rows that ``split_rows`` rejects, as they are kept: table name, broken rules and the row as JSON."""
    return broken.select(
        F.lit(name).alias("table_name"),
        F.array_join("_ml_rules", ",").alias("rule"),
        F.to_json(F.struct(*schemas.TABLES[name][0].fieldNames())).alias("row"),
    )


def _load_one(spark: SparkSession, path: str, folder: str, name: str):
    """Validate and store one table; returns (raw, stored, quarantined)."""
    raw = read_table(spark, path, name)
    good, broken = split_rows(name, raw)
    return raw, store_table(name, good, folder), quarantined(name, broken)


def latest_load(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest committed load under ``target`` (readable with
    ``Marketplace.from_path``), or None before the first load."""
    return VersionedFolder(spark, target).latest()


def warehouse_load(spark: SparkSession, path: str, target: str | None = None, parallel: int = 4) -> DataFrame:
    """Load, validate and store the nine tables under ``path``.

    Every table's columns and types are checked before anything is
    written, so a mismatch stores nothing.  The load then writes the nine
    tables (as ``<table>.parquet``) and the quarantined rows (table name,
    broken rules, the row as JSON, in ``quarantine``) into one new version
    folder under ``target`` and commits it only when all are written, so the
    stored tables are always replaced together: a stopped load leaves the
    previous load current (see ``latest_load``).  The tables are
    independent, so up to ``parallel`` of them are submitted at once.
    Returns rows read, stored and quarantined per table.
    """
    for name in schemas.TABLES:
        check_schema(spark, path, name)
    versions = VersionedFolder(spark, target or output_root(spark, "warehouse", path))
    folder = versions.begin()
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        loaded = dict(zip(schemas.TABLES, pool.map(lambda n: _load_one(spark, path, folder, n), schemas.TABLES)))
    quarantine = reduce(DataFrame.unionByName, [bad for _, _, bad in loaded.values()])
    quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    versions.commit(folder)
    q_table = spark.read.schema(QUARANTINE).parquet(f"{folder}/quarantine")
    q_counts = q_table.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    counts = reduce(
        DataFrame.unionByName,
        [
            one_row(
                raw.agg(F.count(F.lit(1)).alias("rows_read")),
                stored.agg(F.count(F.lit(1)).alias("rows_stored")),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_stored")
            for name, (raw, stored, _) in loaded.items()
        ],
    )
    return counts.join(q_counts, "table_name", "left").select(
        "table_name",
        "rows_read",
        "rows_stored",
        F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("long").alias("rows_quarantined"),
    )


def _warehouse_sql() -> str:
    parts = []
    for name, (_, key) in schemas.TABLES.items():
        d = f"(SELECT DISTINCT * FROM {name})"
        conds = []
        if key:
            k = ", ".join(key)
            conds.append(" OR ".join(f"{c} IS NULL" for c in key))
            conds.append(f"count(*) OVER (PARTITION BY {k}) > 1")
        if name == "order_reviews":
            conds.append("(review_score < 1 OR review_score > 5)")
        for col, tbl in (("customer_state", "customers"), ("seller_state", "sellers")):
            if tbl == name:
                conds.append(f"({col} IS NOT NULL AND length({col}) != 2)")
        bad = " OR ".join(f"coalesce({c}, false)" for c in conds) if conds else "false"
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"count(*) FILTER (WHERE NOT bad) AS rows_stored, count(*) FILTER (WHERE bad) AS rows_quarantined "
            f"FROM (SELECT {bad} AS bad FROM {d})"
        )
    return " UNION ALL ".join(parts)


WAREHOUSE_LOAD_SQL = _warehouse_sql()

MART_NAMES = ("order_master", "customer_segments", "cohort_retention")


def write_marts(t: Marketplace, folder: str, as_of=None) -> dict[str, list[str]]:
    """Build the three marts at the same time, store them in ``folder`` and return their columns."""
    builders = {
        "order_master": lambda: order_master(t),
        "customer_segments": lambda: customer_segments(t, as_of),
        "cohort_retention": lambda: cohort_retention_mart(t),
    }

    def write(name: str) -> list[str]:
        mart = builders[name]()
        spark, path = mart.sparkSession, f"{folder}/{name}.parquet"
        by = ["order_year"] if name == "order_master" else []
        mart.write.partitionBy(*by).parquet(path, compression=COMPRESSION)
        if by and spark.read.schema(mart.schema).parquet(path).isEmpty():
            # A partitioned write of no rows leaves no file that tells the columns.
            spark.createDataFrame([], mart.schema).write.mode("append").parquet(path)
        return mart.columns

    with ThreadPoolExecutor(max_workers=len(MART_NAMES)) as pool:
        return dict(zip(MART_NAMES, pool.map(write, MART_NAMES)))


def register_marts(spark: SparkSession, folder: str, columns: dict[str, list[str]]) -> DataFrame:
    """Name the marts stored in ``folder`` in the session's catalog and return rows per mart."""
    counts = []
    for name in MART_NAMES:
        stored = spark.read.parquet(f"{folder}/{name}.parquet")
        # Partitioned columns come last in the files, so the view restores the order.
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns[name])} FROM parquet.`{folder}/{name}.parquet`")
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def publish_marts(spark: SparkSession, path: str, target: str | None = None, as_of=None) -> DataFrame:
    """Build the three marts from the tables under ``path`` and publish
    them together as a new committed version under ``target`` (one
    ``<mart>.parquet`` per mart), replacing the previous snapshot in full;
    register each stored mart by name as a view in the session's catalog, which
    a shared metastore keeps for later sessions, and return rows per mart.  The
    order master is partitioned by ``order_year``, which most slices name.  The marts are independent and are built concurrently; the
    version is committed only after all three are written, so dashboards
    never see a mix of old and new marts (see ``latest_marts``).
    """
    versions = VersionedFolder(spark, target or output_root(spark, "marts", path))
    folder = versions.begin()
    columns = write_marts(Marketplace.from_path(spark, path), folder, as_of)
    versions.commit(folder)
    return register_marts(spark, folder, columns)


def latest_marts(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest committed mart snapshot under ``target``."""
    return VersionedFolder(spark, target).latest()


__all__ = ["constraint_violations", "warehouse_load", "publish_marts"]
