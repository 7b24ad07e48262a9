"""Product categories that are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import stable
from marketlens.plans.revenue import delivered_orders, english_category
from marketlens.sources.tables import Marketplace, query_job


@query_job
def categories_bought_together(t: Marketplace, min_orders: int = 3) -> DataFrame:
    """Sets of two or more categories that at least ``min_orders`` delivered orders contain.

    ``support`` is the set's share of all orders.  ``lift`` compares it with
    what it would be if its categories were bought independently.
    """
    items = t.distinct("order_items", "product_id").join(delivered_orders(t), "order_id").join(english_category(t), "product_id")
    baskets = stable(items.groupBy("order_id").agg(F.collect_set("category").alias("items")))
    total = baskets.count()
    if not total:
        return baskets.select(
            F.lit("").alias("categories"), F.lit(0).cast("long").alias("order_count"), F.lit(0.0).alias("support"), F.lit(0.0).alias("lift")
        )
    # Half an order less keeps rounding from leaving out sets with exactly min_orders.
    sets = stable(FPGrowth(minSupport=(min_orders - 0.5) / total).fit(baskets).freqItemsets)
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("category"), (F.col("freq") / total).alias("share"))
    together = sets.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), " + ").alias("categories"), "freq", F.explode("items").alias("category")
    )
    return (
        together.join(single, "category")
        .groupBy("categories", F.col("freq").alias("order_count"))
        .agg(F.product("share").alias("by_chance"))
        .select("categories", "order_count", (F.col("order_count") / total).alias("support"),
                (F.col("order_count") / total / F.col("by_chance")).alias("lift"))
    )
