"""Approximate trend cards for very large data, from mergeable sketches.

Exact distinct counts and percentiles need every distinct value in one
place at the end; sketches keep a fixed-size summary per group that merges
across partitions, so the final step stays small however large the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import dates
from marketlens.plans.customers import PERSON, delivered_people
from marketlens.sources.storage import VersionedTable, output_root
from marketlens.sources.tables import Marketplace, query_job

# Log2 of the distinct-count sketch size.  2^16 slots give a relative
# standard error near 0.4%, so a 2% error bound is five standard errors
# away; small groups are counted exactly before the sketch fills.
PEOPLE_LG_K = 16

# Accuracy of the percentile sketch: the rank error is at most n / accuracy.
PRICE_ACCURACY = 10_000
PRICE_FRACTIONS = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


@query_job
def monthly_unique_customers_approx(t: Marketplace, lg_k: int = PEOPLE_LG_K) -> DataFrame:
    """Per purchase month of delivered orders: exact distinct orders and an
    approximate count of distinct people from a HyperLogLog sketch.

    The sketch is a compact binary buffer per month that partial
    aggregation merges across partitions; unlike a register-per-column
    buffer, its size does not grow the generated code.
    """
    rows = delivered_people(t).select(
        "order_id", PERSON, dates.month_label("order_purchase_timestamp").alias("month")
    )
    return (
        rows.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg(PERSON, lg_k)).cast("double").alias("approx_people"),
        )
        .orderBy("month")
    )


@query_job
def price_percentiles_approx(t: Marketplace, accuracy: int = PRICE_ACCURACY) -> DataFrame:
    """Approximate item price percentiles over stored rows (repeats
    included); each value is a price in the data whose rank lies within
    ``n / accuracy`` of the target rank."""
    prices = t.items.where(F.col("price").isNotNull())
    sketch = F.percentile_approx("price", list(PRICE_FRACTIONS), accuracy)
    agg = prices.agg(F.count(F.lit(1)).alias("n"), sketch.alias("_p"))
    names = ["p5", "p25", "p50", "p75", "p95", "p99"]
    return agg.select(
        "n", *[F.col("_p")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(names)]
    )


#: Log2 of the people that a quarter's stored summary holds; smaller quarters are exact.
OVERLAP_LG_K = 20

_QUARTERS = T.StructType([T.StructField("quarter", T.DateType()), T.StructField("people", T.BinaryType())])


def store_quarters(t: Marketplace, target: str, lg_k: int = OVERLAP_LG_K) -> None:
    """Store one summary per purchase quarter of the people with delivered orders.

    A summary keeps the people whose hash is smallest, at most 2^``lg_k`` or about
    8 MB, so summaries can be intersected as well as merged.
    """
    quarter = F.date_trunc("quarter", "order_purchase_timestamp").cast("date")
    people = delivered_people(t).groupBy(quarter.alias("quarter")).agg(F.theta_sketch_agg(PERSON, lg_k).alias("people"))
    VersionedTable(t.spark, target, _QUARTERS).write(people)


def quarter_overlaps(spark: SparkSession, target: str, lg_k: int = OVERLAP_LG_K) -> DataFrame:
    """People active in either and in both of any two quarters, from the stored summaries alone."""
    stored = VersionedTable(spark, target, _QUARTERS).latest_or_empty()
    first, second = (stored.select(F.col("quarter").alias(f"{n}_quarter"), F.col("people").alias(n)) for n in ("first", "second"))
    # One row per quarter on both sides.
    return first.join(second, F.col("first_quarter") < F.col("second_quarter")).select(
        "first_quarter",
        "second_quarter",
        F.theta_sketch_estimate(F.theta_union("first", "second", lg_k)).cast("double").alias("approx_either"),
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).cast("double").alias("approx_both"),
    )


def people_overlap_approx(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Summarise the quarters of the tables under ``path`` and compare all pairs of them.

    The estimates are within 2% for either quarter; for both, within 0.1% of the people in either.
    """
    target = target or output_root(spark, "quarters", path)
    store_quarters(Marketplace.from_path(spark, path), target)
    return quarter_overlaps(spark, target)
