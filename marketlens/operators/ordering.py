"""Exact global order statistics without a single-partition window.

Spark's ``ntile``, ``rank`` and running sums over ``Window.orderBy(...)``
without a partition move every row into one task.  The operators here give
the same results with the work spread over the cluster:

1. range-partition the rows on the full sort key (value plus a unique
   tie-breaker, so even one value holding most rows is split across
   partitions) and sort within each partition;
2. materialise the result with each row's partition and position inside
   it stored as columns, so both later reads see the same range bounds and
   row order (range bounds are sampled, and the rows feeding the exchange may
   arrive in a different order on a recomputation);
3. count per partition - a table with one row per partition, so its size is
   bounded by the partition count and it can be broadcast;
4. add each partition's offset to the position or running sum inside it.

Checkpoints go to the session's checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which on a cluster must be shared
storage; see ``ensure_checkpoint_dir`` for the fallback when none is set.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ID = "_ml_id"
_PART = "_ml_part"
_OFFSET = "_ml_offset"
_TOTAL = "_ml_total"
#: Ids are long hexadecimal texts, which Spark's default for Parquet hardly shrinks.
COMPRESSION = "zstd"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder already set on the SparkContext, else
    ``spark.checkpoint.dir``; only when neither is set does it set one, a
    ``_checkpoints`` folder under ``spark.sql.warehouse.dir``, the storage
    the session keeps its tables in (shared storage on a cluster).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def _write_aside(df: DataFrame):
    """Write ``df`` to a new folder in the checkpoint folder, which is removed
    when the application ends; returns its file system and path."""
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/marketlens-stable/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.deleteOnExit(path)
    return fs, path


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and
    read it back, cutting its lineage.

    A written table is columnar and compressed and is read back with
    vectorised scans, which costs far less I/O than a row-serialised RDD
    checkpoint of the same rows; later reads see exactly the written rows
    even if executors are lost.  The table lasts until the application ends,
    as results that read it may be evaluated until then.
    """
    _, path = _write_aside(df)
    return df.sparkSession.read.schema(df.schema).parquet(path.toString())


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` materialised as by ``stable``, for the length of a ``with`` block."""
    fs, path = _write_aside(df)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path.toString())
    finally:
        fs.delete(path, True)


def _sort_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order_by]


def _offsets(counts: DataFrame, weight: str) -> DataFrame:
    """Per-partition exclusive offsets and the grand total (one row each)."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    return counts.select(
        _PART,
        F.coalesce(F.sum(weight).over(before), F.lit(0)).alias(_OFFSET),
        F.sum(weight).over(every).alias(_TOTAL),
    )


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_number",
    total: str | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key) for the
    positions to be repeatable.  With ``total`` the row count is added too.
    """
    keys = _sort_cols(order_by)
    ranged = stable(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_ID, F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col(_ID), _LOCAL_BITS)
    local = F.col(_ID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(_offsets(counts, "_n"))
    out = ranged.withColumn(_PART, part).join(offsets, _PART)
    out = out.withColumn(name, F.col(_OFFSET) + local + F.lit(1))
    if total:
        out = out.withColumn(total, F.col(_TOTAL))
    return out.drop(_ID, _PART, _OFFSET, _TOTAL)


def tile_of(position: Column | str, n: Column | str, k: int) -> Column:
    """Tile 1..k of a 1-based position among ``n`` rows, as ``ntile(k)``.

    The first ``n mod k`` tiles hold ``n div k + 1`` rows, the rest
    ``n div k``.
    """
    i = F.col(position) if isinstance(position, str) else position
    n = F.col(n) if isinstance(n, str) else n
    q = F.floor(n / F.lit(k)).cast("long")
    r = (n % F.lit(k)).cast("long")
    b = r * (q + 1)
    big = F.floor((i - 1) / (q + 1)).cast("long") + 1
    small = r + F.floor((i - 1 - b) / q).cast("long") + 1
    return F.when(i <= b, big).otherwise(small).cast("int")


def global_ntile(
    df: DataFrame, order_by: Sequence[Column | str], k: int, name: str
) -> DataFrame:
    """Add ``name``: the ``ntile(k)`` of each row over ``order_by``."""
    pos, n = f"_ml_pos_{name}", f"_ml_n_{name}"
    ranked = global_row_number(df, order_by, pos, total=n)
    return ranked.withColumn(name, tile_of(pos, n, k)).drop(pos, n)


def global_ntiles(
    df: DataFrame, keys: Sequence[str], specs: Sequence[tuple[str, str, bool, int]]
) -> DataFrame:
    """Add several ``ntile`` columns, each over its own numeric order, in one
    range pass.

    Each spec is ``(tile column, value column, descending, tiles)``; ties are
    broken by ``keys`` ascending, which must identify a row.  The orderings
    are stacked as one narrow table (spec number, value, keys), ordered
    once, and the tiles are pivoted back per key - one sort of the stacked
    keys instead of one full sort of ``df`` per tile.  ``ntile`` puts NULLs
    first in ascending and last in descending order, as SQL does.
    """
    parts = []
    for i, (_, value, descending, _) in enumerate(specs):
        v = F.col(value).cast("decimal(38,10)")
        null_rank = F.when(v.isNull(), F.lit(2 if descending else 0)).otherwise(F.lit(1))
        parts.append(
            df.select(
                *keys,
                F.lit(i).alias("_ml_kind"),
                null_rank.alias("_ml_null"),
                (-v if descending else v).alias("_ml_v"),
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    order = [F.col("_ml_kind").asc(), F.col("_ml_null").asc(), F.col("_ml_v").asc(), *[F.col(k).asc() for k in keys]]
    ranked = global_row_number(stacked, order, "_ml_pos", total="_ml_all")
    n = (F.col("_ml_all") / F.lit(len(specs))).cast("long")
    local = F.col("_ml_pos") - F.col("_ml_kind") * n
    tiles = [
        F.max(F.when(F.col("_ml_kind") == i, tile_of(local, n, k))).alias(name)
        for i, (name, _, _, k) in enumerate(specs)
    ]
    wide = ranked.groupBy(*[F.col(k).alias(f"_ml_key_{k}") for k in keys]).agg(*tiles)
    # NULL is a key value like any other.
    same = [F.col(k).eqNullSafe(F.col(f"_ml_key_{k}")) for k in keys]
    return df.join(wide, same).drop(*[f"_ml_key_{k}" for k in keys])


def weighted_prefix(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: str,
    name: str,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: the running sum of ``weight`` up to and including each
    row in ``order_by`` order (a total order).  With ``total`` the grand
    total is added too."""
    keys = _sort_cols(order_by)
    ranged = stable(df.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id()))
    counts = ranged.groupBy(_PART).agg(F.sum(weight).alias("_w"))
    offsets = F.broadcast(_offsets(counts, "_w"))
    inside = Window.partitionBy(_PART).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(offsets, _PART).withColumn(name, F.col(_OFFSET) + F.sum(weight).over(inside))
    if total:
        out = out.withColumn(total, F.col(_TOTAL))
    return out.drop(_PART, _OFFSET, _TOTAL)


def value_ranks(
    df: DataFrame, value: str, name: str, descending: bool = False, nulls_first: bool = False
) -> DataFrame:
    """Add ``name``: the SQL ``rank()`` of ``value`` over all rows."""
    return value_ranks_many(df, [(value, name, descending, nulls_first)])


def value_ranks_many(
    df: DataFrame, specs: Sequence[tuple[str, str, bool, bool]]
) -> DataFrame:
    """Add SQL ``rank()`` columns for several numeric values in one pass.

    Each spec is ``(value column, rank column, descending, nulls_first)``.
    Rows with equal values share a rank and the next value skips ahead.  The
    rank of a value is one plus the number of rows ordered before it, taken
    from counts per distinct value; the count tables of all specs are ordered
    together (spec number first), so one range pass serves every rank.
    NULLs sort first or last as asked and compare equal to each other.
    """
    parts = []
    for i, (value, _, descending, nulls_first) in enumerate(specs):
        v = F.col(value).cast("decimal(38,10)")
        parts.append(
            df.groupBy(v.alias("_ml_v"))
            .agg(F.count(F.lit(1)).alias("_ml_c"))
            .select(
                F.lit(i).alias("_ml_kind"),
                F.when(F.col("_ml_v").isNull(), F.lit(0 if nulls_first else 2))
                .otherwise(F.lit(1))
                .alias("_ml_null"),
                (-F.col("_ml_v") if descending else F.col("_ml_v")).alias("_ml_key"),
                "_ml_v",
                "_ml_c",
            )
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    order = [F.col("_ml_kind").asc(), F.col("_ml_null").asc(), F.col("_ml_key").asc_nulls_first()]
    ranked = weighted_prefix(counts, order, "_ml_c", "_ml_upto", total="_ml_all")
    # Every spec counts all rows of ``df``, so spec i starts after i * n rows.
    n = (F.col("_ml_all") / F.lit(len(specs))).cast("long")
    ranked = ranked.select(
        "_ml_kind",
        "_ml_v",
        (F.col("_ml_upto") - F.col("_ml_c") - F.col("_ml_kind") * n + 1).cast("int").alias("_ml_rank"),
    )
    out = df
    for i, (value, name, _, _) in enumerate(specs):
        r = ranked.where(F.col("_ml_kind") == i).select(F.col("_ml_v"), F.col("_ml_rank").alias(name))
        out = out.join(r, out[value].cast("decimal(38,10)").eqNullSafe(r["_ml_v"])).drop("_ml_v")
    return out


def continuous_percentiles(
    df: DataFrame, value: str, fractions: Sequence[float | str], prefix: str = "p"
) -> DataFrame:
    """One row: exact continuous percentiles of ``value`` (NULLs ignored).

    For fraction ``p`` over ``n`` values the percentile sits at position
    ``1 + p (n - 1)`` of the ascending order, interpolated linearly between
    its two neighbours.  The arithmetic is decimal, so a decimal column gives
    exact percentiles that can then be rounded once.  Only a table of counts
    per distinct value is ordered, so repeated values cost nothing.  Output
    columns are ``<prefix>0``, ``<prefix>1``, ...; the row is absent when
    there are no values.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_ml_c"))
    )
    cum = weighted_prefix(counts, [F.col(value).asc()], "_ml_c", "_ml_upto", total="_ml_n")
    cum = cum.withColumn("_ml_from", F.col("_ml_upto") - F.col("_ml_c") + 1)
    aggs, wanted = [], F.lit(False)
    for idx, p in enumerate(fractions):
        pos = F.lit(Decimal(str(p))) * (F.col("_ml_n") - 1).cast("decimal(20,0)") + F.lit(1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_ml_from") <= lo) & (lo <= F.col("_ml_upto"))
        at_hi = (F.col("_ml_from") <= hi) & (hi <= F.col("_ml_upto"))
        wanted = wanted | at_lo | at_hi
        aggs += [
            F.max(F.when(at_lo, F.col(value))).alias(f"_lo{idx}"),
            F.max(F.when(at_hi, F.col(value))).alias(f"_hi{idx}"),
            F.max(pos - lo).alias(f"_fr{idx}"),
        ]
    picked = cum.where(wanted).agg(*aggs)
    outs = [
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(
            f"{prefix}{i}"
        )
        for i in range(len(fractions))
    ]
    return picked.where(F.col("_lo0").isNotNull()).select(*outs)
