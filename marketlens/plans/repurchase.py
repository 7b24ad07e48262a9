"""How soon people buy again, with recent buyers who still may."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import dates, labels
from marketlens.functions.exact import DAY_MICROS
from marketlens.operators.profiling import count_where
from marketlens.plans import sqltext as q
from marketlens.plans.customers import PERSON, first_two_purchases
from marketlens.plans.revenue import delivered_orders
from marketlens.sources.tables import Marketplace, query_job


@query_job
def time_to_second_purchase(t: Marketplace, max_day: int = 365) -> DataFrame:
    """Estimated share of people who have bought again by each day after their first purchase.

    People who haven't are counted until the latest purchase of anyone and then
    leave the count, rather than as people who never will (the product-limit
    estimate).  People are shown together and by whether their first order came late.
    """
    delivered, estimate = "order_delivered_customer_date", "order_estimated_delivery_date"
    orders = delivered_orders(t, "customer_id", "order_purchase_timestamp", delivered, estimate)
    rows = orders.join(t.distinct("customers", PERSON), "customer_id")
    late = F.when(F.col(delivered).isNotNull(), F.coalesce(labels.is_late(delivered, estimate), F.lit(False)))
    firsts = rows.groupBy(PERSON).agg(F.min(F.struct("order_purchase_timestamp", "order_id", late.alias("late"))).alias("first"))
    people = first_two_purchases(t).join(firsts.select(PERSON, "first.late"), PERSON)
    last = rows.agg(F.max("order_purchase_timestamp").alias("last"))
    until = dates.elapsed_micros("first_purchase", F.coalesce("second_purchase", "last"))
    day = F.least(F.ceil(until / F.lit(DAY_MICROS)), F.lit(max_day + 1)).cast("int")
    side = F.when(F.col("late"), "Late").when(~F.col("late"), "On Time")
    counts = (
        people.join(F.broadcast(last))  # one row
        .select(F.explode(F.array_compact(F.array(F.lit("All"), side))).alias("first_delivery"), day.alias("day"), "second_purchase")
        .groupBy("first_delivery", "day")
        .agg(F.count(F.lit(1)).alias("people"), count_where(F.col("second_purchase").isNotNull()).alias("repeats"))
    )
    # At most max_day + 2 rows for each of three groups from here on.
    days = counts.select("first_delivery").distinct().select(
        "first_delivery", F.explode(F.sequence(F.lit(0), F.lit(max_day + 1))).alias("day")
    )
    by_day = Window.partitionBy("first_delivery").orderBy("day")
    curve = days.join(counts, ["first_delivery", "day"], "left").select(
        "first_delivery",
        "day",
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
        F.sum(F.coalesce("people", F.lit(0))).over(by_day.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
    )
    stayed = F.when(F.col("repeats") == F.col("at_risk"), F.lit(float("-inf"))).otherwise(F.log1p(-F.col("repeats") / F.col("at_risk")))
    return (
        curve.where("at_risk > 0")
        .withColumn("repeat_share", 1 - F.exp(F.sum(stayed).over(by_day)))
        .where(F.col("day") <= max_day)
        .select("first_delivery", "day", "at_risk", "repeats", "repeat_share")
    )


TIME_TO_SECOND_PURCHASE_SQL = f"""
WITH o AS (
  SELECT c.customer_unique_id AS person, o.*,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS n
  FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered'
), p AS (
  SELECT a.order_delivered_customer_date > a.order_estimated_delivery_date AS late, b.person IS NOT NULL AS repeated,
         ceil(date_diff('microsecond', a.order_purchase_timestamp,
              coalesce(b.order_purchase_timestamp, (SELECT max(order_purchase_timestamp) FROM o))) / 86400e6) AS time
  FROM o a LEFT JOIN o b ON a.person = b.person AND b.n = 2 WHERE a.n = 1
), g AS (
  SELECT 'All' AS first_delivery, * FROM p
  UNION ALL SELECT CASE WHEN late THEN 'Late' ELSE 'On Time' END, * FROM p WHERE late IS NOT NULL
), r AS (
  SELECT first_delivery, CAST(d.day AS INT) AS day, count(*) FILTER (WHERE time >= d.day) AS at_risk,
         count(*) FILTER (WHERE repeated AND time = d.day) AS repeats
  FROM g, range(366) d(day) GROUP BY ALL
)
SELECT *, 1 - product(1 - repeats / at_risk) OVER (PARTITION BY first_delivery ORDER BY day) AS repeat_share
FROM r WHERE at_risk > 0
"""
