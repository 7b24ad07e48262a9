"""Dashboard marts: the order master, customer segments, cohort retention.

The order master joins seven tables into one row per order item and
review.  It is built from distinct rows of every table; an item of an order
with two reviews appears twice, as dashboards built on it expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import dates, labels
from marketlens.plans.customers import cohort_retention_mart, customer_segments
from marketlens.plans.audit import first_review_scores
from marketlens.plans.revenue import english_category
from marketlens.sources.tables import Marketplace, query_job

MART_COLUMNS = (
    "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "order_month", "order_year", "order_month_num", "order_dow",
    "customer_unique_id", "customer_state", "customer_city", "product_id", "seller_id", "price",
    "freight_value", "total_item_value", "product_category", "seller_state", "review_score",
    "delivery_status", "actual_delivery_days",
)


@query_job
def order_master(t: Marketplace, one_review_per_order: bool = False) -> DataFrame:
    """One row per order item and matching review, any order status, with
    customer, product category, seller and delivery status.

    With ``one_review_per_order`` each item joins only its order's earliest
    review (then lowest review id), so a second review no longer repeats the
    item's revenue.
    """
    # Join each side to its dimensions while its rows are still narrow, then
    # meet on order_id.  Repeated rows are removed where the rows are moved by
    # order_id anyway, so each table is moved once for each key it is joined by.
    items = t.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    items = items.join(english_category(t), "product_id").join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    people = t.distinct("customers", "customer_unique_id", "customer_state", "customer_city")
    orders = t.orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ).join(people, "customer_id")
    if one_review_per_order:
        reviews = first_review_scores(t)
    else:
        reviews = t.once("order_reviews", t.reviews.select("review_id", "order_id", "review_score"), "order_id")
        reviews = reviews.select("order_id", "review_score")
    items, orders = t.once("order_items", items, "order_id"), t.once("market_orders", orders, "order_id")
    rows = items.join(orders, "order_id").join(reviews, "order_id", "left")
    buy = F.col("order_purchase_timestamp")
    return rows.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        dates.month_start(buy).cast("timestamp_ntz").alias("order_month"),
        F.year(buy).alias("order_year"),
        F.month(buy).alias("order_month_num"),
        dates.weekday_number(buy).alias("order_dow"),
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).cast("decimal(11,2)").alias("total_item_value"),
        F.col("category").alias("product_category"),
        "seller_state",
        "review_score",
        labels.mart_status("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_status"),
        dates.days_double(buy, "order_delivered_customer_date").alias("actual_delivery_days"),
    )


__all__ = ["order_master", "customer_segments", "cohort_retention_mart", "MART_COLUMNS"]
