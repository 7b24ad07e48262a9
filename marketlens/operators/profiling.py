"""Table profiling operators: NULL counts, repeated keys, orphans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true (NULL does not count); 0 on no rows."""
    return F.count(F.when(cond, F.lit(1)))


def null_counts(df: DataFrame, columns: dict[str, str]) -> list[Column]:
    """Aggregates counting NULLs: ``{output name: column}``."""
    return [count_where(F.col(c).isNull()).alias(name) for name, c in columns.items()]


def repeated_keys(df: DataFrame, key: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Key values on two or more rows, with their row count.

    A NULL key part groups with other NULLs, as SQL GROUP BY does.
    """
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def missing_from(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose ``column`` equals no ``parent_column`` value.

    A NULL ``column`` equals nothing, so such rows are kept.
    """
    keys = parent.select(F.col(parent_column).alias("_ml_key"))
    return child.join(keys, child[column] == keys["_ml_key"], "left_anti")


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row results side by side.

    Each input after the first has at most one row, so joining them on a
    constant key never multiplies rows.  The columns of an input without a
    row are NULL, as for percentiles of an empty table.
    """
    out = frames[0].withColumn("_ml_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_ml_one", F.lit(1))), "_ml_one", "left")
    return out.drop("_ml_one")
