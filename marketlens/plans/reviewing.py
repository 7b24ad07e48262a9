"""Reviews in time: a seller's rating at each purchase, and reviews written while waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import exact
from marketlens.operators.running import running_sums
from marketlens.plans import sqltext as q
from marketlens.plans.customers import PERSON
from marketlens.sources.tables import Marketplace, query_job


@query_job
def seller_rating_at_purchase(t: Marketplace) -> DataFrame:
    """Each item with the mean and number of its seller's ratings created before the purchase.

    An item and a review of its order make one rating.  Ratings and purchases are
    put in one order per seller, in which a purchase comes before the ratings of
    its own moment, and ratings are added up along it.
    """
    items = t.distinct("order_items", "seller_id")
    bought = items.join(t.distinct("market_orders", "order_purchase_timestamp"), "order_id").select(
        "seller_id", F.col("order_purchase_timestamp").alias("at"), F.lit(0).alias("rating"),
        "order_id", "order_item_id", F.lit(0).cast("long").alias("score"), F.lit(0).cast("long").alias("n"),
    )
    reviews = t.distinct("order_reviews", "review_creation_date", "review_score").where("review_score IS NOT NULL")
    ratings = items.join(reviews, "order_id").groupBy("seller_id", F.col("review_creation_date").alias("at")).agg(
        F.sum("review_score").alias("score"), F.count(F.lit(1)).alias("n")
    )
    ratings = ratings.withColumn("rating", F.lit(1))
    order = ["at", "rating", "order_id", "order_item_id"]
    found = running_sums(
        bought.unionByName(ratings, allowMissingColumns=True), "seller_id", order, {"score_sum": "score", "rating_count": "n"}
    )
    return found.where("rating = 0").select(
        "order_id",
        "order_item_id",
        "seller_id",
        F.col("at").alias("order_purchase_timestamp"),
        exact.round_div("score_sum", "rating_count", 2).cast("decimal(10,2)").alias("seller_rating"),
        "rating_count",
    )


SELLER_RATING_AT_PURCHASE_SQL = f"""
SELECT i.order_id, i.order_item_id, i.seller_id, o.order_purchase_timestamp,
       CAST(round(CAST(sum(r.review_score) AS DECIMAL(20,6)) / count(r.review_score), 2) AS DECIMAL(10,2)) AS seller_rating,
       count(r.review_score) AS rating_count
FROM {q.DISTINCT_ITEMS} i JOIN {q.DISTINCT_ORDERS} o ON i.order_id = o.order_id
LEFT JOIN (SELECT x.seller_id, y.review_creation_date, y.review_score
           FROM {q.DISTINCT_ITEMS} x JOIN (SELECT DISTINCT * FROM order_reviews) y ON x.order_id = y.order_id) r
  ON r.seller_id = i.seller_id AND r.review_creation_date < o.order_purchase_timestamp
GROUP BY ALL
"""


@query_job
def reviews_during_open_orders(t: Marketplace, bucket_days: int = 30) -> DataFrame:
    """Reviews written while another order of the same person was on its way.

    Orders and reviews meet by person and stretch of ``bucket_days`` days, so even
    a person with very many orders is spread over tasks.  An order lies in every
    stretch that it is open in, a review in one.
    """
    orders = t.distinct(
        "market_orders", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ).join(t.distinct("customers", PERSON).where(f"{PERSON} IS NOT NULL"), "customer_id")
    reviews = t.distinct("order_reviews", "review_score", "review_creation_date")
    last = reviews.agg(F.max("review_creation_date").alias("last"))

    bucket = lambda c: F.floor(F.datediff(c, F.lit("1970-01-01").cast("date")) / bucket_days)
    opened, closed = F.col("order_purchase_timestamp"), F.coalesce("order_delivered_customer_date", "last")
    waiting = (
        orders.where(~F.col("order_status").isin("canceled", "unavailable"))
        .join(F.broadcast(last))  # one row
        .where((opened <= F.col("last")) & (opened <= closed))
        .select(
            PERSON,
            F.col("order_id").alias("open_order_id"),
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            F.explode(F.sequence(bucket(opened), bucket(F.least(closed, "last")))).alias("bucket"),
        )
    )
    written = reviews.join(orders.select("order_id", PERSON), "order_id").withColumn("bucket", bucket("review_creation_date"))
    at, got = F.col("review_creation_date"), F.col("order_delivered_customer_date")
    return written.join(waiting, [PERSON, "bucket"]).where(
        (F.col("order_id") != F.col("open_order_id")) & (at >= opened) & (got.isNull() | (at < got))
    ).select(
        "review_id", "order_id", "open_order_id", PERSON, "review_score",
        F.coalesce(at > F.col("order_estimated_delivery_date"), F.lit(False)).alias("open_order_overdue"),
    )


REVIEWS_DURING_OPEN_ORDERS_SQL = f"""
WITH o AS (SELECT o.*, c.customer_unique_id FROM {q.DISTINCT_ORDERS} o JOIN {q.DISTINCT_CUSTOMERS} c ON o.customer_id = c.customer_id)
SELECT r.review_id, r.order_id, w.order_id AS open_order_id, w.customer_unique_id, r.review_score,
       r.review_creation_date > w.order_estimated_delivery_date AS open_order_overdue
FROM (SELECT DISTINCT * FROM order_reviews) r JOIN o ON r.order_id = o.order_id
JOIN o w ON w.customer_unique_id = o.customer_unique_id AND w.order_id != o.order_id
WHERE w.order_status NOT IN ('canceled', 'unavailable') AND r.review_creation_date >= w.order_purchase_timestamp
  AND (w.order_delivered_customer_date IS NULL OR r.review_creation_date < w.order_delivered_customer_date)
"""
