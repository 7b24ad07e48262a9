"""Delivery analytics: state scorecards, classification, lateness and score.

Days are elapsed seconds divided by 86,400 with fractions kept; means are
taken over exact microsecond sums and rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import dates, exact, labels
from marketlens.operators.profiling import count_where
from marketlens.plans import sqltext as q
from marketlens.plans.revenue import delivered_orders
from marketlens.sources.tables import Marketplace, query_job

_ORDER_TIMES = (
    "customer_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _delivered_with_date(t: Marketplace) -> DataFrame:
    return t.distinct(
        "market_orders",
        *_ORDER_TIMES,
        where=labels.is_delivered() & F.col("order_delivered_customer_date").isNotNull(),
    )


@query_job
def delivery_by_state(t: Marketplace) -> DataFrame:
    """Delivered orders with a delivery date per customer state: mean
    actual, estimated and early days and the late rate, worst first."""
    orders = _delivered_with_date(t).join(t.distinct("customers", "customer_state"), "customer_id")
    buy, got, est = (F.col(c) for c in _ORDER_TIMES[1:])
    grouped = orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        dates.mean_days(dates.elapsed_micros(buy, got), 1).cast("decimal(20,1)").alias("avg_actual_delivery_days"),
        dates.mean_days(dates.elapsed_micros(buy, est), 1).cast("decimal(20,1)").alias("avg_estimated_delivery_days"),
        dates.mean_days(dates.elapsed_micros(got, est), 1).cast("decimal(20,1)").alias("avg_days_early_positive"),
        count_where(labels.is_late(got, est)).alias("late_count"),
    )
    return grouped.withColumn(
        "late_pct", exact.pct("late_count", "delivered_orders", 2).cast("decimal(10,2)")
    ).orderBy(F.col("late_pct").desc(), "customer_state")


DELIVERY_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS delivered_orders,
       CAST({q.mean_days(q.micros('o.order_purchase_timestamp', 'o.order_delivered_customer_date'), 1)} AS DECIMAL(20,1)) AS avg_actual_delivery_days,
       CAST({q.mean_days(q.micros('o.order_purchase_timestamp', 'o.order_estimated_delivery_date'), 1)} AS DECIMAL(20,1)) AS avg_estimated_delivery_days,
       CAST({q.mean_days(q.micros('o.order_delivered_customer_date', 'o.order_estimated_delivery_date'), 1)} AS DECIMAL(20,1)) AS avg_days_early_positive,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_count,
       CAST({q.pct('count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)', 'count(*)')} AS DECIMAL(10,2)) AS late_pct
FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
"""


@query_job
def classify_deliveries(t: Marketplace, early_days: int = 7) -> DataFrame:
    """Every delivered-status order as ``PENDING``, ``LATE``, ``EARLY_7+``
    (estimate at least ``early_days`` after delivery) or ``ON_TIME``."""
    return delivered_orders(
        t, "order_delivered_customer_date", "order_estimated_delivery_date"
    ).select(
        "order_id",
        labels.delivery_class(
            "order_delivered_customer_date", "order_estimated_delivery_date", early_days
        ).alias("delivery_status"),
    )


CLASSIFY_DELIVERIES_SQL = f"""
SELECT order_id, CASE WHEN order_delivered_customer_date IS NULL THEN 'PENDING'
                      WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'LATE'
                      WHEN {q.micros('order_delivered_customer_date', 'order_estimated_delivery_date')} >= 7 * {q.DAY_MICROS} THEN 'EARLY_7+'
                      ELSE 'ON_TIME' END AS delivery_status
FROM {q.DISTINCT_ORDERS} WHERE order_status = 'delivered'
"""

# Per-order mean scores are kept as whole numbers of 10^-18 (the mean
# rounded half up at 18 places), so state means stay exact decimals.
_UNIT = 10**18


@query_job
def state_late_score_gap(t: Marketplace) -> DataFrame:
    """Per customer state: mean review score of late against on-time
    delivered orders (each order weighted once, by the mean of its scores)."""
    orders = t.distinct(
        "market_orders",
        *_ORDER_TIMES,
        where=labels.is_delivered()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull(),
    ).join(t.distinct("customers", "customer_state"), "customer_id")
    s = F.col("review_score")
    per_order = t.distinct("order_reviews", "review_score").groupBy("order_id").agg(
        exact.round_div(exact.whole(F.sum(s)) * F.lit(_UNIT), F.count(s), 0).alias("m")
    )
    late = labels.is_late("order_delivered_customer_date", "order_estimated_delivery_date")
    rows = orders.join(per_order, "order_id", "left").withColumn("_late", late)
    m = F.col("m")
    grouped = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_where(F.col("_late")).alias("late_orders"),
        F.sum(F.when(F.col("_late"), m)).alias("sl"),
        F.count(F.when(F.col("_late"), m)).alias("nl"),
        F.sum(F.when(~F.col("_late"), m)).alias("so"),
        F.count(F.when(~F.col("_late"), m)).alias("no"),
    )
    return score_gap(grouped)


def score_gap(sums: DataFrame) -> DataFrame:
    """Means and their difference from each state's sums and counts.

    Each mean is taken at 18 places before subtracting, so the largest number
    in between is the sum of scores itself and not a product of two sums.
    """
    unit = F.lit(_UNIT)
    late, on_time = exact.round_div("sl", "nl", 0), exact.round_div("so", "no", 0)
    return sums.select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        exact.pct("late_orders", "delivered_orders", 2).cast("decimal(10,2)").alias("late_pct"),
        exact.round_div(late, unit, 3).cast("decimal(10,3)").alias("late_avg_score"),
        exact.round_div(on_time, unit, 3).cast("decimal(10,3)").alias("on_time_avg_score"),
        exact.round_div(on_time - late, unit, 3).cast("decimal(10,3)").alias("score_gap"),
    )


STATE_LATE_SCORE_GAP_SQL = f"""
WITH m AS (SELECT order_id, CAST({q.rdiv(f'CAST(sum(review_score) AS HUGEINT) * {_UNIT}', 'count(review_score)', 0)} AS HUGEINT) AS m
           FROM {q.DISTINCT_REVIEWS} GROUP BY order_id),
r AS (
  SELECT c.customer_state, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late, m.m
  FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id
  LEFT JOIN m ON m.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
         sum(m) FILTER (WHERE late) AS sl, count(m) FILTER (WHERE late) AS nl,
         sum(m) FILTER (WHERE NOT late) AS so, count(m) FILTER (WHERE NOT late) AS no
  FROM r GROUP BY customer_state
)
SELECT customer_state, delivered_orders, late_orders,
       CAST({q.pct('late_orders', 'delivered_orders')} AS DECIMAL(10,2)) AS late_pct,
       CAST({q.rdiv('sl', f'CAST(nl AS HUGEINT) * {_UNIT}', 3)} AS DECIMAL(10,3)) AS late_avg_score,
       CAST({q.rdiv('so', f'CAST(no AS HUGEINT) * {_UNIT}', 3)} AS DECIMAL(10,3)) AS on_time_avg_score,
       CAST({q.rdiv('so * nl - sl * no', f'CAST(no AS HUGEINT) * nl * {_UNIT}', 3)} AS DECIMAL(10,3)) AS score_gap
FROM g
"""
