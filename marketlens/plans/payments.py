"""Payment analytics: methods, installment plans, reconciliation, vouchers.

Payments, items and reviews are all clustered by ``order_id`` when their
repeats are removed, so per-order sums and the joins between them reuse that
one partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import exact
from marketlens.operators.profiling import count_where
from marketlens.plans import sqltext as q
from marketlens.sources.tables import Marketplace, query_job

CREDIT_CARD = "credit_card"
VOUCHER = "voucher"

# Installment buckets of card payments, in report order; the last takes
# everything else, NULL included.
INSTALLMENT_BUCKETS = (
    ("1 (full pay)", lambda n: n == 1),
    ("2-3 installments", lambda n: n <= 3),
    ("4-6 installments", lambda n: n <= 6),
    ("7-12 installments", lambda n: n <= 12),
)
LAST_BUCKET = "12+ installments"


def _pct2(part, whole):
    return exact.pct(part, whole, 2).cast("decimal(10,2)")


def _grand(c: str):
    return F.sum(c).over(Window.partitionBy())


@query_job
def payment_method_split(t: Marketplace) -> DataFrame:
    """Distinct orders and paid value per payment method, with shares of
    orders (an order paid two ways counts in both) and of value."""
    grouped = t.clean.payments.groupBy("payment_type").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("total_payment_value"),
        exact.mean("payment_value").alias("avg_payment_value"),
    )
    return grouped.select(
        "payment_type",
        "order_count",
        F.col("total_payment_value").cast("decimal(38,2)"),
        F.col("avg_payment_value").cast("decimal(38,2)"),
        _pct2("order_count", _grand("order_count")).alias("pct_of_orders"),
        exact.round_div(
            exact.scaled("total_payment_value", 2) * F.lit(100),
            exact.scaled(_grand("total_payment_value"), 2),
            2,
        ).cast("decimal(10,2)").alias("pct_of_revenue"),
    ).orderBy(F.col("total_payment_value").desc(), "payment_type")


PAYMENT_METHOD_SPLIT_SQL = f"""
SELECT payment_type, order_count, CAST(total_payment_value AS DECIMAL(38,2)) AS total_payment_value,
       CAST(avg_payment_value AS DECIMAL(38,2)) AS avg_payment_value,
       CAST({q.pct('order_count', 'sum(order_count) OVER ()')} AS DECIMAL(10,2)) AS pct_of_orders,
       CAST({q.rdiv('total_payment_value * 10000', 'sum(total_payment_value) OVER () * 100', 2)} AS DECIMAL(10,2)) AS pct_of_revenue
FROM (SELECT payment_type, count(DISTINCT order_id) AS order_count, sum(payment_value) AS total_payment_value,
             {q.mean('payment_value')} AS avg_payment_value
      FROM {q.DISTINCT_PAYMENTS} GROUP BY payment_type)
ORDER BY total_payment_value DESC
"""


def _bucket(n):
    expr = None
    for i, (label, cond) in enumerate(INSTALLMENT_BUCKETS):
        c = cond(n)
        v = F.struct(F.lit(i).alias("ord"), F.lit(label).alias("label"))
        expr = F.when(c, v) if expr is None else expr.when(c, v)
    last = F.struct(F.lit(len(INSTALLMENT_BUCKETS)).alias("ord"), F.lit(LAST_BUCKET).alias("label"))
    return expr.otherwise(last)


@query_job
def installment_buckets(t: Marketplace) -> DataFrame:
    """Card payment rows by installment-plan bucket with order counts,
    values and share of card orders."""
    cards = t.distinct(
        "order_payments", "payment_installments", "payment_value",
        where=F.col("payment_type") == F.lit(CREDIT_CARD),
    ).withColumn("_b", _bucket(F.col("payment_installments")))
    grouped = cards.groupBy("_b").agg(
        F.countDistinct("order_id").alias("order_count"),
        exact.mean("payment_value").alias("avg_order_value"),
        F.min("payment_value").alias("min_order_value"),
        F.max("payment_value").alias("max_order_value"),
        F.sum("payment_value").alias("total_revenue"),
    )
    return grouped.select(
        F.col("_b.label").alias("installment_bucket"),
        "order_count",
        F.col("avg_order_value").cast("decimal(38,2)"),
        F.col("min_order_value").cast("decimal(38,2)"),
        F.col("max_order_value").cast("decimal(38,2)"),
        F.col("total_revenue").cast("decimal(38,2)"),
        _pct2("order_count", _grand("order_count")).alias("pct_of_cc_orders"),
        F.col("_b.ord").alias("_ord"),
    ).orderBy("_ord").drop("_ord")


INSTALLMENT_BUCKETS_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN payment_installments = 1 THEN 0 WHEN payment_installments <= 3 THEN 1
                 WHEN payment_installments <= 6 THEN 2 WHEN payment_installments <= 12 THEN 3 ELSE 4 END AS ord
  FROM {q.DISTINCT_PAYMENTS} WHERE payment_type = 'credit_card'
), g AS (
  SELECT ord, count(DISTINCT order_id) AS order_count, {q.mean('payment_value')} AS avg_order_value,
         min(payment_value) AS min_order_value, max(payment_value) AS max_order_value, sum(payment_value) AS total_revenue
  FROM b GROUP BY ord
)
SELECT ['1 (full pay)', '2-3 installments', '4-6 installments', '7-12 installments', '12+ installments'][ord + 1] AS installment_bucket,
       order_count, CAST(avg_order_value AS DECIMAL(38,2)) AS avg_order_value,
       CAST(min_order_value AS DECIMAL(38,2)) AS min_order_value, CAST(max_order_value AS DECIMAL(38,2)) AS max_order_value,
       CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
       CAST({q.pct('order_count', 'sum(order_count) OVER ()')} AS DECIMAL(10,2)) AS pct_of_cc_orders
FROM g ORDER BY ord
"""


@query_job
def payment_satisfaction(t: Marketplace, min_orders: int = 100) -> DataFrame:
    """Review scores per payment method over payment-review pairs, for
    methods with more than ``min_orders`` reviewed orders."""
    pairs = t.distinct("order_payments", "payment_type").join(
        t.distinct("order_reviews", "review_score"), "order_id"
    )
    s = F.col("review_score")
    grouped = pairs.groupBy("payment_type").agg(
        F.countDistinct("order_id").alias("reviewed_orders"),
        exact.round_div(F.sum(s), F.count(s), 3).cast("decimal(10,3)").alias("avg_review_score"),
        count_where(s >= 4).alias("positive_reviews"),
        count_where(s <= 2).alias("negative_reviews"),
        F.count(F.lit(1)).alias("_pairs"),
    )
    return (
        grouped.where(F.col("reviewed_orders") > min_orders)
        .select(
            "payment_type", "reviewed_orders", "avg_review_score", "positive_reviews",
            "negative_reviews", _pct2("negative_reviews", "_pairs").alias("pct_negative"),
        )
        .orderBy(F.col("avg_review_score").desc_nulls_last(), "payment_type")
    )


PAYMENT_SATISFACTION_SQL = f"""
SELECT payment_type, count(DISTINCT p.order_id) AS reviewed_orders,
       CAST({q.rdiv('sum(review_score)', 'count(review_score)', 3)} AS DECIMAL(10,3)) AS avg_review_score,
       count(*) FILTER (WHERE review_score >= 4) AS positive_reviews,
       count(*) FILTER (WHERE review_score <= 2) AS negative_reviews,
       CAST({q.pct('count(*) FILTER (WHERE review_score <= 2)', 'count(*)')} AS DECIMAL(10,2)) AS pct_negative
FROM {q.DISTINCT_PAYMENTS} p JOIN {q.DISTINCT_REVIEWS} r ON p.order_id = r.order_id
GROUP BY payment_type HAVING count(DISTINCT p.order_id) > 100
ORDER BY avg_review_score DESC
"""


@query_job
def payment_combinations(t: Marketplace) -> DataFrame:
    """Orders by the sorted set of payment methods they used, joined with
    ``' + '``, most common first."""
    per_order = t.clean.payments.groupBy("order_id").agg(
        F.array_sort(F.collect_set("payment_type")).alias("_types"),
        F.sum("payment_value").alias("total_paid"),
    )
    combo = F.when(F.size("_types") > 0, F.array_join("_types", " + "))
    grouped = per_order.groupBy(combo.alias("payment_combination")).agg(
        F.count(F.lit(1)).alias("order_count"),
        exact.mean("total_paid").alias("avg_order_value"),
    )
    return grouped.select(
        "payment_combination",
        "order_count",
        F.col("avg_order_value").cast("decimal(38,2)"),
        _pct2("order_count", _grand("order_count")).alias("pct_of_orders"),
    ).orderBy(F.col("order_count").desc(), F.col("payment_combination").asc_nulls_last())


PAYMENT_COMBINATIONS_SQL = f"""
SELECT payment_combination, count(*) AS order_count, CAST({q.mean('total_paid')} AS DECIMAL(38,2)) AS avg_order_value,
       CAST({q.pct('count(*)', 'sum(count(*)) OVER ()')} AS DECIMAL(10,2)) AS pct_of_orders
FROM (SELECT order_id, string_agg(DISTINCT payment_type, ' + ' ORDER BY payment_type) AS payment_combination,
             sum(payment_value) AS total_paid
      FROM {q.DISTINCT_PAYMENTS} GROUP BY order_id)
GROUP BY payment_combination ORDER BY order_count DESC
"""


def _order_balances(t: Marketplace) -> DataFrame:
    """Per order present in both items and payments: charged and paid."""
    charged = t.distinct("order_items", "price", "freight_value").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("charged")
    )
    paid = t.distinct("order_payments", "payment_value").groupBy("order_id").agg(
        F.sum("payment_value").alias("paid")
    )
    return charged.join(paid, "order_id")


@query_job
def payment_reconciliation(t: Marketplace, tolerance: str = "0.01") -> DataFrame:
    """Orders whose paid total equals, nearly equals (within
    ``tolerance``) or differs from their price plus freight."""
    gap = F.abs(F.col("paid") - F.col("charged"))
    tol = F.lit(tolerance).cast("decimal(10,2)")
    g = F.col("_gap")
    return _order_balances(t).withColumn("_gap", gap).agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_where(g == 0).alias("exact_match"),
        count_where((g > 0) & (g <= tol)).alias("rounding_diff"),
        count_where(g > tol).alias("material_mismatch"),
        exact.mean(F.when(g > 0, g)).cast("decimal(38,2)").alias("avg_mismatch_when_present"),
        F.max(g).cast("decimal(38,2)").alias("max_variance"),
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH c AS (SELECT order_id, sum(price + freight_value) AS charged FROM {q.DISTINCT_ITEMS} GROUP BY order_id),
     p AS (SELECT order_id, sum(payment_value) AS paid FROM {q.DISTINCT_PAYMENTS} GROUP BY order_id),
     g AS (SELECT abs(paid - charged) AS gap FROM c JOIN p USING (order_id))
SELECT count(*) AS total_orders, count(*) FILTER (WHERE gap = 0) AS exact_match,
       count(*) FILTER (WHERE gap > 0 AND gap <= 0.01) AS rounding_diff,
       count(*) FILTER (WHERE gap > 0.01) AS material_mismatch,
       CAST({q.mean('gap', where='gap > 0')} AS DECIMAL(38,2)) AS avg_mismatch_when_present,
       CAST(max(gap) AS DECIMAL(38,2)) AS max_variance
FROM g
"""


@query_job
def reconciliation_exceptions(t: Marketplace, tolerance: str = "0.01") -> DataFrame:
    """Each order whose paid total differs from its price plus freight by
    more than ``tolerance``, with its status, for follow-up."""
    tol = F.lit(tolerance).cast("decimal(10,2)")
    bal = _order_balances(t).withColumn("variance", F.col("paid") - F.col("charged"))
    status = t.distinct("market_orders", "order_status")
    return (
        bal.where(F.abs("variance") > tol)
        .join(status, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            F.col("charged").cast("decimal(38,2)").alias("items_total"),
            F.col("paid").cast("decimal(38,2)").alias("paid_total"),
            F.col("variance").cast("decimal(38,2)"),
        )
    )


RECONCILIATION_EXCEPTIONS_SQL = f"""
WITH c AS (SELECT order_id, sum(price + freight_value) AS charged FROM {q.DISTINCT_ITEMS} GROUP BY order_id),
     p AS (SELECT order_id, sum(payment_value) AS paid FROM {q.DISTINCT_PAYMENTS} GROUP BY order_id)
SELECT c.order_id, o.order_status, CAST(charged AS DECIMAL(38,2)) AS items_total, CAST(paid AS DECIMAL(38,2)) AS paid_total,
       CAST(paid - charged AS DECIMAL(38,2)) AS variance
FROM c JOIN p ON c.order_id = p.order_id LEFT JOIN {q.DISTINCT_ORDERS} o ON o.order_id = c.order_id
WHERE abs(paid - charged) > 0.01
"""


@query_job
def voucher_impact(t: Marketplace) -> DataFrame:
    """Reviewed orders with and without a voucher payment: order value,
    review score and mean voucher amount, over order-review pairs."""
    is_voucher = F.col("payment_type") == F.lit(VOUCHER)
    per_order = t.distinct("order_payments", "payment_type", "payment_value").groupBy("order_id").agg(
        F.coalesce(F.max(is_voucher), F.lit(False)).alias("_used"),
        F.sum(F.when(is_voucher, F.col("payment_value"))).alias("_voucher"),
        F.sum("payment_value").alias("_paid"),
    )
    pairs = per_order.join(t.distinct("order_reviews", "review_score"), "order_id")
    s = F.col("review_score")
    grouped = pairs.groupBy("_used").agg(
        F.count(F.lit(1)).alias("order_count"),
        exact.mean("_paid").cast("decimal(38,2)").alias("avg_order_value"),
        exact.round_div(F.sum(s), F.count(s), 3).cast("decimal(10,3)").alias("avg_review_score"),
        exact.mean("_voucher").cast("decimal(38,2)").alias("avg_voucher_discount"),
    )
    return grouped.select(
        F.when(F.col("_used"), F.lit("Used Voucher")).otherwise(F.lit("No Voucher")).alias("voucher_usage"),
        "order_count",
        "avg_order_value",
        "avg_review_score",
        F.when(F.col("_used"), F.col("avg_voucher_discount")).alias("avg_voucher_discount"),
    ).orderBy(F.col("voucher_usage").desc())


VOUCHER_IMPACT_SQL = f"""
WITH o AS (SELECT order_id, bool_or(payment_type = 'voucher') AS used,
                  sum(payment_value) FILTER (WHERE payment_type = 'voucher') AS voucher, sum(payment_value) AS paid
           FROM {q.DISTINCT_PAYMENTS} GROUP BY order_id)
SELECT CASE WHEN used THEN 'Used Voucher' ELSE 'No Voucher' END AS voucher_usage, count(*) AS order_count,
       CAST({q.mean('paid')} AS DECIMAL(38,2)) AS avg_order_value,
       CAST({q.rdiv('sum(review_score)', 'count(review_score)', 3)} AS DECIMAL(10,3)) AS avg_review_score,
       CASE WHEN used THEN CAST({q.mean('voucher')} AS DECIMAL(38,2)) END AS avg_voucher_discount
FROM o JOIN {q.DISTINCT_REVIEWS} r ON o.order_id = r.order_id
GROUP BY used ORDER BY voucher_usage DESC
"""


@query_job
def installment_risk(t: Marketplace, micro: int = 20, min_orders: int = 50) -> DataFrame:
    """Card plans per positive installment count with mean monthly payment
    and payments below ``micro`` a month, for counts with at least
    ``min_orders`` orders."""
    n = F.col("payment_installments")
    v = F.col("payment_value")
    cards = t.distinct(
        "order_payments", "payment_installments", "payment_value",
        where=(F.col("payment_type") == F.lit(CREDIT_CARD)) & (n > 0),
    )
    grouped = cards.groupBy("payment_installments").agg(
        F.countDistinct("order_id").alias("order_count"),
        exact.mean(v).cast("decimal(38,2)").alias("avg_total_value"),
        F.sum(v).alias("_sum"),
        F.count(v).alias("_n"),
        F.min(v).cast("decimal(38,2)").alias("min_order_value"),
        count_where(v < F.lit(micro) * n).alias("micro_installment_count"),
    )
    # Within a group every row has the same installment count k, so the mean
    # of value / k is sum(value) / (rows * k), which stays exact.
    monthly = exact.round_div(
        exact.scaled("_sum", 2), exact.whole("_n") * n * F.lit(100), 2
    ).cast("decimal(38,2)")
    return (
        grouped.where(F.col("order_count") >= min_orders)
        .select(
            "payment_installments", "order_count", "avg_total_value",
            monthly.alias("avg_monthly_payment"), "min_order_value", "micro_installment_count",
        )
        .orderBy("payment_installments")
    )


INSTALLMENT_RISK_SQL = f"""
SELECT payment_installments, count(DISTINCT order_id) AS order_count,
       CAST({q.mean('payment_value')} AS DECIMAL(38,2)) AS avg_total_value,
       CAST({q.rdiv('sum(payment_value) * 100', 'count(payment_value) * payment_installments * 100', 2)} AS DECIMAL(38,2)) AS avg_monthly_payment,
       CAST(min(payment_value) AS DECIMAL(38,2)) AS min_order_value,
       count(*) FILTER (WHERE payment_value < 20 * payment_installments) AS micro_installment_count
FROM {q.DISTINCT_PAYMENTS} WHERE payment_type = 'credit_card' AND payment_installments > 0
GROUP BY payment_installments HAVING count(DISTINCT order_id) >= 50 ORDER BY payment_installments
"""


@query_job
def payment_type_counts(t: Marketplace) -> DataFrame:
    """Distinct payment rows per method, as the dashboard counts them."""
    return t.clean.payments.groupBy("payment_type").agg(
        F.count("order_id").alias("payment_rows")
    )


PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT payment_type, count(order_id) AS payment_rows FROM {q.DISTINCT_PAYMENTS} GROUP BY payment_type
"""
