"""Running totals per group that never need a whole group in one task.

A window over a group sorts all its rows in one task, which fails when one group
holds a large share of the table.  Here the rows are cut into ranges of the group
and the order, so a large group spans many tasks.  Each task adds up its own rows,
and what a group had in earlier ranges is added from a small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import stable

_PART = "_ml_part"


def running_sums(df: DataFrame, group: str, order_by: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Add the sum of each row's group up to and including the row.

    ``sums`` maps new columns to the columns they add up.  ``order_by`` should order
    the rows of a group fully.  Carrying the last values of one table over to the
    rows of another (an as-of join) is the same after a union of the two.
    """
    keys = [F.col(c) for c in (group, *order_by)]
    ranged = stable(df.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(group, _PART).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    carried = parts.select(
        group, _PART, F.count(F.lit(1)).over(earlier).alias("_ml_n"), *[F.sum(name).over(earlier).alias(f"_ml_{name}") for name in sums]
    )
    # One group at most goes on from one range to the next, so there are no more rows than ranges.
    carried = F.broadcast(carried.where("_ml_n > 0").drop("_ml_n"))
    here = Window.partitionBy(_PART, group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.join(carried, [group, _PART], "left")
    total = {
        name: F.coalesce(F.sum(c).over(here), F.lit(0)) + F.coalesce(f"_ml_{name}", F.lit(0)) for name, c in sums.items()
    }
    return found.select(*df.columns, *[v.alias(name) for name, v in total.items()])
