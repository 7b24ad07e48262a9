"""The persistent delivery audit: insert, backfill, summary and refresh.

The audit holds one row per delivered order with a delivery date: its
customer state, delivery and estimated days, a delivery flag and a review
score.  Rows once written never change except that a missing score is
filled with the median score of the order's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import dates, exact, labels
from marketlens.operators.ordering import stable
from marketlens.operators.profiling import count_where, one_row
from marketlens.plans import sqltext as q
from marketlens.plans.customers import AS_OF_SQL, reporting_date
from marketlens.sources import schemas
from marketlens.sources.storage import VersionedTable, output_root
from marketlens.sources.tables import Marketplace, query_job

AUDIT_COLUMNS = schemas.DELIVERY_AUDIT.fieldNames()


def empty_audit(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.DELIVERY_AUDIT)


def _now(t: Marketplace, df: DataFrame, now) -> DataFrame:
    if now is None:
        stamp = reporting_date(t).select(F.col("_as_of").cast("timestamp_ntz").alias("_now"))
        return one_row(df, stamp)
    return df.withColumn("_now", F.lit(str(now)).cast("timestamp_ntz"))


def first_review_scores(t: Marketplace) -> DataFrame:
    """Per order, the score of its earliest review (by creation date, then
    lowest review id)."""
    first = F.min(F.struct("review_creation_date", "review_id", "review_score"))
    return t.distinct("order_reviews", "review_creation_date", "review_score").groupBy("order_id").agg(
        first.getField("review_score").alias("review_score")
    )


def audit_candidates(
    t: Marketplace, now=None, orders: DataFrame | None = None, known: DataFrame | None = None
) -> DataFrame:
    """Audit rows for delivered orders with a delivery date and a known
    customer.  ``orders`` replaces the stored orders (for a stream);
    orders in ``known`` are left out before anything is joined to them."""
    if orders is None:
        orders = t.distinct(
            "market_orders",
            "customer_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            where=labels.is_delivered() & F.col("order_delivered_customer_date").isNotNull(),
        )
    if known is not None:
        orders = orders.join(known.select("order_id"), "order_id", "left_anti")
    rows = orders.join(t.distinct("customers", "customer_state"), "customer_id").join(
        first_review_scores(t), "order_id", "left"
    )
    rows = _now(t, rows, now)
    buy, got, est = (
        F.col("order_purchase_timestamp"),
        F.col("order_delivered_customer_date"),
        F.col("order_estimated_delivery_date"),
    )
    return rows.select(
        "order_id",
        "customer_state",
        dates.days_between(buy, got, 1).cast("decimal(6,1)").alias("actual_delivery_days"),
        dates.days_between(buy, est, 1).cast("decimal(6,1)").alias("estimated_delivery_days"),
        dates.days_between(got, est, 1).cast("decimal(6,1)").alias("days_variance"),
        labels.audit_flag(got, est).alias("delivery_flag"),
        F.col("review_score").cast("smallint"),
        F.col("_now").alias("flagged_at"),
    )


def insert_new(t: Marketplace, existing: DataFrame, now=None) -> DataFrame:
    """``existing`` unchanged plus the delivered orders it lacks."""
    new = audit_candidates(t, now, known=existing)
    return existing.select(*AUDIT_COLUMNS).unionByName(new.select(*AUDIT_COLUMNS))


@query_job
def delivery_audit_insert(t: Marketplace, existing: DataFrame | None = None, now=None) -> DataFrame:
    """Add one audit row per delivered order with a delivery date that the
    audit lacks; existing rows stay as they are.  ``now`` stamps the new
    rows (default: midnight after the latest purchase)."""
    if existing is None:
        existing = empty_audit(t.spark)
    return insert_new(t, existing, now)


DELIVERY_AUDIT_INSERT_SQL = f"""
WITH r AS (
  SELECT order_id, arg_min(review_score, (review_creation_date, review_id)) AS review_score
  FROM {q.DISTINCT_REVIEWS} GROUP BY order_id
)
SELECT o.order_id, c.customer_state,
       CAST({q.days('o.order_purchase_timestamp', 'o.order_delivered_customer_date', 1)} AS DECIMAL(6,1)) AS actual_delivery_days,
       CAST({q.days('o.order_purchase_timestamp', 'o.order_estimated_delivery_date', 1)} AS DECIMAL(6,1)) AS estimated_delivery_days,
       CAST({q.days('o.order_delivered_customer_date', 'o.order_estimated_delivery_date', 1)} AS DECIMAL(6,1)) AS days_variance,
       CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 'LATE'
            WHEN {q.micros('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} >= 7 * {q.DAY_MICROS} THEN 'EARLY_7+'
            ELSE 'ON_TIME' END AS delivery_flag,
       CAST(r.review_score AS SMALLINT) AS review_score,
       CAST({AS_OF_SQL} AS TIMESTAMP) AS flagged_at
FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id
LEFT JOIN r ON r.order_id = o.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
"""


def state_median_scores(audit: DataFrame) -> DataFrame:
    """Per customer state, the continuous median of non-NULL scores rounded
    half to even to a whole number.

    Computed from counts per (state, score): the counts table has at most a
    few rows per state, so even a state holding most rows costs one small
    group, and the median is read off cumulative counts.
    """
    counts = (
        audit.where(F.col("customer_state").isNotNull() & F.col("review_score").isNotNull())
        .groupBy("customer_state", "review_score")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    state = Window.partitionBy("customer_state")
    upto = state.orderBy("review_score").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_upto", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(state))
    cum = cum.withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    s = F.col("review_score").cast("decimal(10,1)")
    med = cum.groupBy("customer_state").agg(
        F.max(F.when((F.col("_from") <= lo) & (lo <= F.col("_upto")), s)).alias("_lo"),
        F.max(F.when((F.col("_from") <= hi) & (hi <= F.col("_upto")), s)).alias("_hi"),
    )
    return med.select(
        "customer_state",
        F.bround((F.col("_lo") + F.col("_hi")) / 2, 0).cast("smallint").alias("_median"),
    )


def backfill(audit: DataFrame) -> DataFrame:
    """Fill NULL scores with the state median (states compare exactly;
    rows with a NULL state, or in a state without scores, stay NULL).

    The audit is read twice (medians, then the fill), so it is materialised
    once in the checkpoint folder rather than derived twice from the tables.
    """
    audit = stable(audit)
    med = state_median_scores(audit)
    return audit.join(med, "customer_state", "left").select(
        *[
            F.coalesce(F.col("review_score"), F.col("_median")).alias("review_score")
            if c == "review_score"
            else F.col(c)
            for c in AUDIT_COLUMNS
        ]
    )


@query_job
def delivery_audit_backfill(t: Marketplace, audit: DataFrame | None = None, now=None) -> DataFrame:
    """Fill missing review scores of an audit (default: a fresh one built
    from the tables) with the median score of the same customer state."""
    if audit is None:
        audit = delivery_audit_insert(t, None, now)
    return backfill(audit)


DELIVERY_AUDIT_BACKFILL_SQL = f"""
WITH a AS ({DELIVERY_AUDIT_INSERT_SQL}),
med AS (SELECT customer_state, CAST(round_even(median(review_score), 0) AS SMALLINT) AS m
        FROM a WHERE customer_state IS NOT NULL AND review_score IS NOT NULL GROUP BY customer_state)
SELECT order_id, a.customer_state, actual_delivery_days, estimated_delivery_days, days_variance, delivery_flag,
       coalesce(a.review_score, med.m) AS review_score, flagged_at
FROM a LEFT JOIN med ON med.customer_state = a.customer_state
"""


def summarise(audit: DataFrame) -> DataFrame:
    """Satisfaction and delivery times per flag, best mean score first."""
    s = F.col("review_score")
    grouped = audit.groupBy("delivery_flag").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact.round_div(F.sum(s), F.count(s), 3).cast("decimal(10,3)").alias("avg_review_score"),
        exact.mean("actual_delivery_days", 1, 1).cast("decimal(10,1)").alias("avg_delivery_days"),
        exact.mean("days_variance", 1, 1).cast("decimal(10,1)").alias("avg_days_vs_estimate"),
        count_where(s <= 2).alias("low_score_count"),
    )
    return grouped.withColumn(
        "pct_low_score", exact.pct("low_score_count", "order_count", 2).cast("decimal(10,2)")
    ).orderBy(F.col("avg_review_score").desc_nulls_first(), "delivery_flag")


@query_job
def delivery_audit_summary(t: Marketplace, audit: DataFrame | None = None, now=None) -> DataFrame:
    """Summary per delivery flag of a backfilled audit (default: built fresh
    from the tables)."""
    if audit is None:
        audit = delivery_audit_backfill(t, None, now)
    return summarise(audit)


_SUMMARY_SQL = f"""
SELECT delivery_flag, count(*) AS order_count,
       CAST({q.rdiv('sum(review_score)', 'count(review_score)', 3)} AS DECIMAL(10,3)) AS avg_review_score,
       CAST({q.mean('actual_delivery_days', 1, 1)} AS DECIMAL(10,1)) AS avg_delivery_days,
       CAST({q.mean('days_variance', 1, 1)} AS DECIMAL(10,1)) AS avg_days_vs_estimate,
       count(*) FILTER (WHERE review_score <= 2) AS low_score_count,
       CAST({q.pct('count(*) FILTER (WHERE review_score <= 2)', 'count(*)')} AS DECIMAL(10,2)) AS pct_low_score
FROM b GROUP BY delivery_flag ORDER BY avg_review_score DESC NULLS FIRST
"""
DELIVERY_AUDIT_SUMMARY_SQL = f"WITH b AS ({DELIVERY_AUDIT_BACKFILL_SQL})" + _SUMMARY_SQL


def refresh(t: Marketplace, store: VersionedTable, now=None) -> DataFrame:
    """Insert new orders into the stored audit, backfill scores, store the
    result as the next version and return its summary.

    The new version becomes current only once fully written, so a stopped
    run leaves the previous audit in place and a rerun repeats the work.
    """
    current = store.latest_or_empty()
    updated = backfill(insert_new(t, current, now))
    return summarise(store.write(updated))


def audit_store(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, schemas.DELIVERY_AUDIT)


def delivery_audit_refresh(
    spark: SparkSession, path: str, store_path: str | None = None, now=None
) -> DataFrame:
    """Keep the persistent audit of the tables under ``path`` current and
    report satisfaction per delivery flag.

    ``store_path`` holds the audit versions; by default a folder under the
    session's output or checkpoint folder, one per input folder.
    """
    store = audit_store(spark, store_path or output_root(spark, "delivery_audit", path))
    return refresh(Marketplace.from_path(spark, path), store, now)


def store_new_deliveries(spark: SparkSession, path: str, store_path: str | None = None, now=None) -> DataFrame:
    """Add newly delivered orders to the stored audit and return its new version."""
    store = audit_store(spark, store_path or output_root(spark, "delivery_audit_insert", path))
    return store.write(insert_new(Marketplace.from_path(spark, path), store.latest_or_empty(), now))


def store_filled_scores(spark: SparkSession, path: str, store_path: str | None = None, now=None) -> DataFrame:
    """Fill missing scores of the stored audit, brought up to date, and return its new version."""
    store = audit_store(spark, store_path or output_root(spark, "delivery_audit_backfill", path))
    return store.write(backfill(insert_new(Marketplace.from_path(spark, path), store.latest_or_empty(), now)))


DELIVERY_AUDIT_REFRESH_SQL = DELIVERY_AUDIT_SUMMARY_SQL

__all__ = [
    "delivery_audit_insert",
    "delivery_audit_backfill",
    "delivery_audit_summary",
    "delivery_audit_refresh",
]
