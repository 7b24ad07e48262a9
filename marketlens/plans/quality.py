"""Profiling and data-quality audits over the tables as given.

Unlike the analytics, these audits count every stored row, repeats
included, because finding repeats and broken rows is their purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import dates, exact
from marketlens.functions.exact import DAY_MICROS
from marketlens.functions.labels import is_delivered
from marketlens.operators.ordering import continuous_percentiles
from marketlens.operators.profiling import (
    count_where,
    missing_from,
    null_counts,
    one_row,
    repeated_keys,
)
from marketlens.plans import sqltext as q
from marketlens.sources.tables import Marketplace, query_job

# Data tables counted by the inventory, with the label the wide form uses.
COUNTED_TABLES = (
    ("customers", "customers"),
    ("sellers", "sellers"),
    ("products", "products"),
    ("market_orders", "orders"),
    ("order_items", "order_items"),
    ("order_payments", "order_payments"),
    ("order_reviews", "order_reviews"),
    ("geolocation", "geolocation"),
)


def _pct2(part, whole):
    return exact.pct(part, whole, 2).cast("decimal(10,2)")


def _counts(t: Marketplace, label_of=lambda name, label: name, tables=COUNTED_TABLES) -> DataFrame:
    parts = [
        t.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label_of(name, label)).alias("table_name"), "row_count"
        )
        for name, label in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@query_job
def row_counts(t: Marketplace, tables: Sequence[str] = tuple(name for name, _ in COUNTED_TABLES)) -> DataFrame:
    """Rows as stored in each of ``tables``, largest first."""
    return _counts(t, tables=[(name, name) for name in tables]).orderBy(F.col("row_count").desc(), "table_name")


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n, _ in COUNTED_TABLES
)


@query_job
def table_inventory(t: Marketplace) -> DataFrame:
    """One wide row of stored row counts, with a lookup of a table named
    ``row_counts`` (NULL when no such table exists)."""
    labels = [label for _, label in COUNTED_TABLES]
    wide = _counts(t, lambda name, label: label).groupBy().pivot("table_name", labels).agg(
        F.first("row_count")
    )
    exists = t.spark.catalog.tableExists("row_counts")
    check = F.lit("row_counts" if exists else None).cast("string")
    return wide.select(
        F.lit("row_counts").alias("table_name"), check.alias("exists_check"), *labels
    )


TABLE_INVENTORY_SQL = (
    "SELECT 'row_counts' AS table_name, CAST(NULL AS VARCHAR) AS exists_check, "
    + ", ".join(f"(SELECT count(*) FROM {n}) AS {label}" for n, label in COUNTED_TABLES)
)


@query_job
def null_audit_orders(t: Marketplace) -> DataFrame:
    """NULL counts for every order column, with shares of missing approval
    and delivery dates."""
    cols = {
        "null_order_id": "order_id",
        "null_customer_id": "customer_id",
        "null_order_status": "order_status",
        "null_purchase_ts": "order_purchase_timestamp",
        "null_approved_at": "order_approved_at",
        "null_carrier_date": "order_delivered_carrier_date",
        "null_delivered_date": "order_delivered_customer_date",
        "null_estimated_date": "order_estimated_delivery_date",
    }
    agg = t.orders.agg(F.count(F.lit(1)).alias("total_rows"), *null_counts(t.orders, cols))
    return agg.select(
        "total_rows",
        *cols,
        _pct2("null_approved_at", "total_rows").alias("pct_null_approved"),
        _pct2("null_delivered_date", "total_rows").alias("pct_null_delivered"),
    )


NULL_AUDIT_ORDERS_SQL = f"""
SELECT total_rows, null_order_id, null_customer_id, null_order_status, null_purchase_ts, null_approved_at,
       null_carrier_date, null_delivered_date, null_estimated_date,
       CAST({q.pct('null_approved_at', 'total_rows')} AS DECIMAL(10,2)) AS pct_null_approved,
       CAST({q.pct('null_delivered_date', 'total_rows')} AS DECIMAL(10,2)) AS pct_null_delivered
FROM (SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
        count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
        count(*) FILTER (WHERE order_status IS NULL) AS null_order_status,
        count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_purchase_ts,
        count(*) FILTER (WHERE order_approved_at IS NULL) AS null_approved_at,
        count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_carrier_date,
        count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_delivered_date,
        count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_estimated_date
      FROM market_orders)
"""


@query_job
def null_audit_products(t: Marketplace) -> DataFrame:
    """NULL counts for category, name and description lengths and weight."""
    cols = {
        "null_category": "product_category_name",
        "null_name_length": "product_name_length",
        "null_desc_length": "product_description_length",
        "null_weight": "product_weight_g",
    }
    agg = t.products.agg(F.count(F.lit(1)).alias("total_rows"), *null_counts(t.products, cols))
    return agg.select(
        "total_rows",
        *cols,
        _pct2("null_category", "total_rows").alias("pct_null_category"),
        _pct2("null_weight", "total_rows").alias("pct_null_weight"),
    )


NULL_AUDIT_PRODUCTS_SQL = f"""
SELECT total_rows, null_category, null_name_length, null_desc_length, null_weight,
       CAST({q.pct('null_category', 'total_rows')} AS DECIMAL(10,2)) AS pct_null_category,
       CAST({q.pct('null_weight', 'total_rows')} AS DECIMAL(10,2)) AS pct_null_weight
FROM (SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE product_category_name IS NULL) AS null_category,
        count(*) FILTER (WHERE product_name_length IS NULL) AS null_name_length,
        count(*) FILTER (WHERE product_description_length IS NULL) AS null_desc_length,
        count(*) FILTER (WHERE product_weight_g IS NULL) AS null_weight
      FROM products)
"""


@query_job
def null_audit_reviews(t: Marketplace) -> DataFrame:
    """NULL scores, titles and messages; empty strings are not NULL."""
    cols = {
        "null_score": "review_score",
        "null_title": "review_comment_title",
        "null_message": "review_comment_message",
    }
    agg = t.reviews.agg(F.count(F.lit(1)).alias("total_rows"), *null_counts(t.reviews, cols))
    return agg.select(
        "total_rows", *cols, _pct2("null_message", "total_rows").alias("pct_no_comment")
    )


NULL_AUDIT_REVIEWS_SQL = f"""
SELECT total_rows, null_score, null_title, null_message,
       CAST({q.pct('null_message', 'total_rows')} AS DECIMAL(10,2)) AS pct_no_comment
FROM (SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE review_score IS NULL) AS null_score,
        count(*) FILTER (WHERE review_comment_title IS NULL) AS null_title,
        count(*) FILTER (WHERE review_comment_message IS NULL) AS null_message
      FROM order_reviews)
"""


@query_job
def duplicate_orders(t: Marketplace) -> DataFrame:
    """Order ids stored on more than one row, most frequent first."""
    return repeated_keys(t.orders, ["order_id"]).orderBy(F.col("occurrences").desc(), "order_id")


DUPLICATE_ORDERS_SQL = """
SELECT order_id, count(*) AS occurrences FROM market_orders GROUP BY order_id HAVING count(*) > 1
"""


@query_job
def duplicate_order_items(t: Marketplace) -> DataFrame:
    """Item keys (order id, item number) stored on more than one row."""
    return repeated_keys(t.items, ["order_id", "order_item_id"])


DUPLICATE_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, count(*) AS occurrences FROM order_items
GROUP BY order_id, order_item_id HAVING count(*) > 1
"""


@query_job
def duplicate_customers(t: Marketplace, n: int = 20) -> DataFrame:
    """The ``n`` people with the most distinct customer ids, with the
    distinct states and cities those ids use (exact strings)."""
    return (
        t.customers.groupBy("customer_unique_id")
        .agg(
            F.countDistinct("customer_id").alias("id_count"),
            F.countDistinct("customer_state").alias("states_used"),
            F.countDistinct("customer_city").alias("cities_used"),
        )
        .where(F.col("id_count") > 1)
        .orderBy(F.col("id_count").desc(), F.col("customer_unique_id").asc())
        .limit(n)
    )


DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_unique_id, count(DISTINCT customer_id) AS id_count,
       count(DISTINCT customer_state) AS states_used, count(DISTINCT customer_city) AS cities_used
FROM customers GROUP BY customer_unique_id HAVING count(DISTINCT customer_id) > 1
ORDER BY id_count DESC, customer_unique_id ASC LIMIT 20
"""


@query_job
def duplicate_geolocations(t: Marketplace, n: int = 20) -> DataFrame:
    """The ``n`` zip codes with the most rows, with distinct coordinates
    after rounding to 4 places."""
    return (
        t.geolocation.groupBy("geolocation_zip_code")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.countDistinct(F.round("geolocation_lat", 4)).alias("distinct_lat"),
            F.countDistinct(F.round("geolocation_lng", 4)).alias("distinct_lng"),
        )
        .where(F.col("total_rows") > 1)
        .orderBy(F.col("total_rows").desc(), F.col("geolocation_zip_code").asc())
        .limit(n)
    )


DUPLICATE_GEOLOCATIONS_SQL = """
SELECT geolocation_zip_code, count(*) AS total_rows,
       count(DISTINCT round(geolocation_lat, 4)) AS distinct_lat,
       count(DISTINCT round(geolocation_lng, 4)) AS distinct_lng
FROM geolocation GROUP BY geolocation_zip_code HAVING count(*) > 1
ORDER BY total_rows DESC, geolocation_zip_code ASC LIMIT 20
"""


@query_job
def order_date_range(t: Marketplace) -> DataFrame:
    """First and last purchase dates, days between, months with purchases."""
    ts = F.col("order_purchase_timestamp")
    agg = t.orders.agg(
        F.to_date(F.min(ts)).alias("earliest_order"),
        F.to_date(F.max(ts)).alias("latest_order"),
        F.countDistinct(dates.month_start(ts)).alias("active_months"),
    )
    return agg.select(
        "earliest_order",
        "latest_order",
        F.datediff("latest_order", "earliest_order").alias("date_span_days"),
        "active_months",
    )


ORDER_DATE_RANGE_SQL = """
SELECT CAST(min(order_purchase_timestamp) AS DATE) AS earliest_order,
       CAST(max(order_purchase_timestamp) AS DATE) AS latest_order,
       CAST(CAST(max(order_purchase_timestamp) AS DATE) - CAST(min(order_purchase_timestamp) AS DATE) AS INTEGER) AS date_span_days,
       count(DISTINCT date_trunc('month', order_purchase_timestamp)) AS active_months
FROM market_orders
"""


@query_job
def temporal_violations(t: Marketplace) -> DataFrame:
    """Rows whose timestamps are in an impossible order, four strict checks."""
    c = F.col
    return t.orders.agg(
        count_where(c("order_approved_at") < c("order_purchase_timestamp")).alias("approved_before_purchased"),
        count_where(c("order_delivered_customer_date") < c("order_delivered_carrier_date")).alias("delivered_before_shipped"),
        count_where(c("order_delivered_customer_date") < c("order_purchase_timestamp")).alias("delivered_before_purchased"),
        count_where(c("order_estimated_delivery_date") < c("order_purchase_timestamp")).alias("estimated_before_purchased"),
    )


TEMPORAL_VIOLATIONS_SQL = """
SELECT count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS approved_before_purchased,
       count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) AS delivered_before_shipped,
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS delivered_before_purchased,
       count(*) FILTER (WHERE order_estimated_delivery_date < order_purchase_timestamp) AS estimated_before_purchased
FROM market_orders
"""


def _share_of_all(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Add ``name``: 100 * count over the sum of counts (small grouped input)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(name, _pct2(F.col(count_col), total))


@query_job
def monthly_order_volume(t: Marketplace) -> DataFrame:
    """Stored order rows per purchase month with distinct customer ids and
    the month's share of all rows."""
    monthly = t.orders.groupBy(dates.month_label("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return _share_of_all(monthly, "order_count", "pct_of_total").orderBy(F.col("month").asc_nulls_last())


MONTHLY_ORDER_VOLUME_SQL = f"""
SELECT month, order_count, unique_customers,
       CAST({q.pct('order_count', 'sum(order_count) OVER ()')} AS DECIMAL(10,2)) AS pct_of_total
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS order_count,
             count(DISTINCT customer_id) AS unique_customers
      FROM market_orders GROUP BY 1)
ORDER BY month
"""


@query_job
def order_status_distribution(t: Marketplace) -> DataFrame:
    """Stored rows per status with share, missing delivery dates and mean
    delivery days."""
    us = dates.elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date")
    grouped = t.orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"),
        count_where(F.col("order_delivered_customer_date").isNull()).alias("missing_delivery_date"),
        dates.mean_days(us, 1).cast("decimal(10,1)").alias("avg_delivery_days"),
    )
    return _share_of_all(grouped, "order_count", "pct_of_orders").select(
        "order_status", "order_count", "pct_of_orders", "missing_delivery_date", "avg_delivery_days"
    ).orderBy(F.col("order_count").desc(), "order_status")


ORDER_STATUS_DISTRIBUTION_SQL = f"""
SELECT order_status, order_count,
       CAST({q.pct('order_count', 'sum(order_count) OVER ()')} AS DECIMAL(10,2)) AS pct_of_orders,
       missing_delivery_date, avg_delivery_days
FROM (SELECT order_status, count(*) AS order_count,
             count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_delivery_date,
             CAST({q.mean_days(q.micros('order_purchase_timestamp', 'order_delivered_customer_date'), 1)} AS DECIMAL(10,1)) AS avg_delivery_days
      FROM market_orders GROUP BY order_status)
ORDER BY order_count DESC
"""


def _money(c):
    return F.round(c, 2).cast("decimal(38,2)")


_PRICE_FRACTIONS = ("0.05", "0.25", "0.5", "0.75", "0.95", "0.99")


@query_job
def price_distribution(t: Marketplace) -> DataFrame:
    """Item price summary: exact continuous percentiles, mean, sample
    standard deviation and non-positive prices, over stored rows."""
    items = t.items.select("price")
    stats = items.agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact.mean("price").alias("avg_price"),
        F.round(F.stddev_samp("price"), 2).alias("std_dev_price"),
        count_where(F.col("price") <= 0).alias("zero_or_negative_price"),
    )
    pcts = continuous_percentiles(items, "price", _PRICE_FRACTIONS)
    return one_row(stats, pcts).select(
        _money("min_price").alias("min_price"),
        _money("p0").alias("p5"),
        _money("p1").alias("p25"),
        _money("p2").alias("median_price"),
        _money("p3").alias("p75"),
        _money("p4").alias("p95"),
        _money("p5").alias("p99"),
        _money("max_price").alias("max_price"),
        _money("avg_price").alias("avg_price"),
        _money("std_dev_price").alias("std_dev_price"),
        "zero_or_negative_price",
    )


def percentile_sql(table: str, col: str, p: str) -> str:
    """Exact continuous percentile of ``col`` as a scalar subquery."""
    return f"""(SELECT CAST(lo + fr * (hi - lo) AS DECIMAL(38,6)) FROM (
       SELECT min(v) FILTER (WHERE rn = floor(pos)) AS lo, min(v) FILTER (WHERE rn = ceil(pos)) AS hi,
              min(pos) - floor(min(pos)) AS fr
       FROM (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS rn,
                    1 + CAST({p} AS DECIMAL(10,4)) * (count(*) OVER () - 1) AS pos
             FROM {table} WHERE {col} IS NOT NULL)))"""


PRICE_DISTRIBUTION_SQL = f"""
SELECT CAST(min(price) AS DECIMAL(38,2)) AS min_price,
       CAST(round({percentile_sql('order_items', 'price', '0.05')}, 2) AS DECIMAL(38,2)) AS p5,
       CAST(round({percentile_sql('order_items', 'price', '0.25')}, 2) AS DECIMAL(38,2)) AS p25,
       CAST(round({percentile_sql('order_items', 'price', '0.5')}, 2) AS DECIMAL(38,2)) AS median_price,
       CAST(round({percentile_sql('order_items', 'price', '0.75')}, 2) AS DECIMAL(38,2)) AS p75,
       CAST(round({percentile_sql('order_items', 'price', '0.95')}, 2) AS DECIMAL(38,2)) AS p95,
       CAST(round({percentile_sql('order_items', 'price', '0.99')}, 2) AS DECIMAL(38,2)) AS p99,
       CAST(max(price) AS DECIMAL(38,2)) AS max_price,
       CAST({q.mean('price')} AS DECIMAL(38,2)) AS avg_price,
       CAST(round(stddev_samp(price), 2) AS DECIMAL(38,2)) AS std_dev_price,
       count(*) FILTER (WHERE price <= 0) AS zero_or_negative_price
FROM order_items
"""


@query_job
def freight_distribution(t: Marketplace) -> DataFrame:
    """Freight summary with the count and share of free shipping (exactly 0)."""
    items = t.items.select("freight_value")
    stats = items.agg(
        F.min("freight_value").alias("min_freight"),
        F.max("freight_value").alias("max_freight"),
        exact.mean("freight_value").alias("avg_freight"),
        count_where(F.col("freight_value") == 0).alias("free_shipping_count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    pcts = continuous_percentiles(items, "freight_value", ("0.5", "0.95"))
    return one_row(stats, pcts).select(
        _money("min_freight").alias("min_freight"),
        _money("p0").alias("median_freight"),
        _money("p1").alias("p95_freight"),
        _money("max_freight").alias("max_freight"),
        _money("avg_freight").alias("avg_freight"),
        "free_shipping_count",
        _pct2("free_shipping_count", "_rows").alias("pct_free_shipping"),
    )


FREIGHT_DISTRIBUTION_SQL = f"""
SELECT CAST(min(freight_value) AS DECIMAL(38,2)) AS min_freight,
       CAST(round({percentile_sql('order_items', 'freight_value', '0.5')}, 2) AS DECIMAL(38,2)) AS median_freight,
       CAST(round({percentile_sql('order_items', 'freight_value', '0.95')}, 2) AS DECIMAL(38,2)) AS p95_freight,
       CAST(max(freight_value) AS DECIMAL(38,2)) AS max_freight,
       CAST({q.mean('freight_value')} AS DECIMAL(38,2)) AS avg_freight,
       count(*) FILTER (WHERE freight_value = 0) AS free_shipping_count,
       CAST({q.pct('count(*) FILTER (WHERE freight_value = 0)', 'count(*)')} AS DECIMAL(10,2)) AS pct_free_shipping
FROM order_items
"""


@query_job
def review_score_histogram(t: Marketplace, unit: int = 2000) -> DataFrame:
    """Stored reviews per non-NULL score, highest first, with share and a
    bar of one full block per ``unit`` reviews."""
    grouped = (
        t.reviews.where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return (
        _share_of_all(grouped, "review_count", "pct_of_reviews")
        .withColumn("bar_chart", F.expr(f"repeat('█', CAST(review_count div {int(unit)} AS INT))"))
        .select("review_score", "review_count", "pct_of_reviews", "bar_chart")
        .orderBy(F.col("review_score").desc())
    )


REVIEW_SCORE_HISTOGRAM_SQL = f"""
SELECT review_score, review_count,
       CAST({q.pct('review_count', 'sum(review_count) OVER ()')} AS DECIMAL(10,2)) AS pct_of_reviews,
       repeat('█', CAST(review_count // 2000 AS INTEGER)) AS bar_chart
FROM (SELECT review_score, count(*) AS review_count FROM order_reviews
      WHERE review_score IS NOT NULL GROUP BY review_score)
ORDER BY review_score DESC
"""


@query_job
def orphan_items(t: Marketplace) -> DataFrame:
    """Stored item rows whose order id matches no order row."""
    return missing_from(t.items, "order_id", t.orders, "order_id").agg(
        F.count(F.lit(1)).alias("orphaned_order_items")
    )


ORPHAN_ITEMS_SQL = """
SELECT count(*) AS orphaned_order_items FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = i.order_id)
"""


@query_job
def orders_without_items(t: Marketplace) -> DataFrame:
    """Stored order rows whose order id has no item row."""
    return missing_from(t.orders, "order_id", t.items, "order_id").agg(
        F.count(F.lit(1)).alias("orders_with_no_items")
    )


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT count(*) AS orders_with_no_items FROM market_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE o.order_id = i.order_id)
"""


@query_job
def orders_without_payment(t: Marketplace) -> DataFrame:
    """Stored order rows whose order id has no payment row."""
    return missing_from(t.orders, "order_id", t.payments, "order_id").agg(
        F.count(F.lit(1)).alias("orders_with_no_payment")
    )


ORDERS_WITHOUT_PAYMENT_SQL = """
SELECT count(*) AS orders_with_no_payment FROM market_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE o.order_id = p.order_id)
"""


@query_job
def unmapped_products(t: Marketplace) -> DataFrame:
    """Distinct sold product ids missing from the product table."""
    sold = t.items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return missing_from(sold, "product_id", t.products, "product_id").agg(
        F.count(F.lit(1)).alias("unmapped_products")
    )


UNMAPPED_PRODUCTS_SQL = """
SELECT count(DISTINCT product_id) AS unmapped_products FROM order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


@query_job
def untranslated_categories(t: Marketplace) -> DataFrame:
    """Sold categories with no English name (exact raw names), by distinct
    orders affected."""
    named = t.translation.where(F.col("product_category_name_english").isNotNull())
    sold = t.items.select("order_id", "product_id").join(
        t.products.select("product_id", "product_category_name")
        .where(F.col("product_category_name").isNotNull()),
        "product_id",
    )
    return (
        missing_from(sold, "product_category_name", named, "product_category_name")
        .groupBy("product_category_name")
        .agg(F.countDistinct("order_id").alias("orders_affected"))
        .orderBy(F.col("orders_affected").desc(), "product_category_name")
    )


UNTRANSLATED_CATEGORIES_SQL = """
SELECT p.product_category_name, count(DISTINCT i.order_id) AS orders_affected
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation c WHERE c.product_category_name = p.product_category_name
                  AND c.product_category_name_english IS NOT NULL)
GROUP BY 1 ORDER BY 2 DESC
"""


@query_job
def price_outliers_iqr(t: Marketplace, k: int = 3) -> DataFrame:
    """Stored item prices above the extreme fence ``q3 + k * iqr``."""
    prices = t.items.select("price").where(F.col("price").isNotNull())
    quart = continuous_percentiles(prices, "price", ("0.25", "0.75")).select(
        F.col("p0").alias("q1"), F.col("p1").alias("q3")
    )
    fence = quart.withColumn("_fence", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    counted = (
        prices.withColumn("_ml_one", F.lit(1))
        .join(F.broadcast(fence.withColumn("_ml_one", F.lit(1))), "_ml_one")
        .groupBy("q1", "q3", "_fence")
        .agg(
            count_where(F.col("price") > F.col("_fence")).alias("extreme_high_price_count"),
            F.max("price").alias("actual_max_price"),
        )
    )
    return counted.select(
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        _money(F.col("q3") - F.col("q1")).alias("iqr"),
        _money("_fence").alias("upper_extreme_fence"),
        "extreme_high_price_count",
        _money("actual_max_price").alias("actual_max_price"),
    )


PRICE_OUTLIERS_IQR_SQL = f"""
WITH b AS (SELECT {percentile_sql('order_items', 'price', '0.25')} AS q1,
                  {percentile_sql('order_items', 'price', '0.75')} AS q3)
SELECT CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3,
       CAST(round(q3 - q1, 2) AS DECIMAL(38,2)) AS iqr,
       CAST(round(q3 + 3 * (q3 - q1), 2) AS DECIMAL(38,2)) AS upper_extreme_fence,
       (SELECT count(*) FROM order_items WHERE price > q3 + 3 * (q3 - q1)) AS extreme_high_price_count,
       (SELECT CAST(max(price) AS DECIMAL(38,2)) FROM order_items) AS actual_max_price
FROM b WHERE q1 IS NOT NULL
"""


@query_job
def delivery_outliers(t: Marketplace) -> DataFrame:
    """Stored delivered rows with a delivery date: negative, zero, over-60
    and over-120 delivery days, with the extremes."""
    us = dates.elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date")
    rows = t.orders.where(
        is_delivered() & F.col("order_delivered_customer_date").isNotNull()
    ).select(us.alias("us"))
    u = F.col("us")
    return rows.agg(
        count_where(u < 0).alias("negative_delivery_days"),
        count_where(u == 0).alias("same_day_delivery"),
        count_where(u > F.lit(60 * DAY_MICROS)).alias("over_60_days"),
        count_where(u > F.lit(120 * DAY_MICROS)).alias("over_120_days"),
        exact.round_div(F.max(u), F.lit(DAY_MICROS), 0).cast("decimal(20,0)").alias("max_delivery_days"),
        exact.round_div(F.min(u), F.lit(DAY_MICROS), 1).cast("decimal(20,1)").alias("min_delivery_days"),
    )


DELIVERY_OUTLIERS_SQL = f"""
SELECT count(*) FILTER (WHERE us < 0) AS negative_delivery_days,
       count(*) FILTER (WHERE us = 0) AS same_day_delivery,
       count(*) FILTER (WHERE us > 60 * {q.DAY_MICROS}) AS over_60_days,
       count(*) FILTER (WHERE us > 120 * {q.DAY_MICROS}) AS over_120_days,
       CAST({q.rdiv('max(us)', str(q.DAY_MICROS), 0)} AS DECIMAL(20,0)) AS max_delivery_days,
       CAST({q.rdiv('min(us)', str(q.DAY_MICROS), 1)} AS DECIMAL(20,1)) AS min_delivery_days
FROM (SELECT {q.micros('order_purchase_timestamp', 'order_delivered_customer_date')} AS us
      FROM market_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
"""


@query_job
def basket_size_distribution(t: Marketplace) -> DataFrame:
    """Orders by number of stored item rows, with shares of orders that
    have items."""
    sizes = t.items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    grouped = sizes.groupBy("item_count").agg(F.count(F.lit(1)).alias("order_count"))
    return _share_of_all(grouped, "order_count", "pct_of_orders").orderBy("item_count")


BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT item_count, order_count, CAST({q.pct('order_count', 'sum(order_count) OVER ()')} AS DECIMAL(10,2)) AS pct_of_orders
FROM (SELECT item_count, count(*) AS order_count
      FROM (SELECT order_id, count(*) AS item_count FROM order_items GROUP BY order_id) GROUP BY item_count)
ORDER BY item_count
"""

CLEAN_VERDICT = "✓ CLEAN — Safe to proceed to analytics"
ISSUES_VERDICT = "⚠ ISSUES FOUND — Review above sections before analysis"


@query_job
def quality_verdict(t: Marketplace) -> DataFrame:
    """Five integrity counts and a verdict that is clean only when the
    first four are zero (the fifth is informational)."""
    c = F.col
    orders = t.orders.agg(
        count_where(c("order_id").isNull()).alias("null_order_ids"),
        count_where(c("order_delivered_customer_date") < c("order_purchase_timestamp")).alias("delivery_before_purchase"),
        count_where(c("order_approved_at") < c("order_purchase_timestamp")).alias("approved_before_purchase"),
    )
    orphans = missing_from(t.items, "order_id", t.orders, "order_id").agg(
        F.count(F.lit(1)).alias("orphaned_items")
    )
    zero = t.items.agg(count_where(c("price") <= 0).alias("zero_price_items"))
    clean = (
        (c("null_order_ids") == 0)
        & (c("orphaned_items") == 0)
        & (c("delivery_before_purchase") == 0)
        & (c("zero_price_items") == 0)
    )
    return one_row(orders, orphans, zero).select(
        "null_order_ids",
        "orphaned_items",
        "delivery_before_purchase",
        "zero_price_items",
        "approved_before_purchase",
        F.when(clean, F.lit(CLEAN_VERDICT)).otherwise(F.lit(ISSUES_VERDICT)).alias("data_quality_verdict"),
    )


QUALITY_VERDICT_SQL = f"""
WITH a AS (
  SELECT (SELECT count(*) FROM market_orders WHERE order_id IS NULL) AS null_order_ids,
         (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = i.order_id)) AS orphaned_items,
         (SELECT count(*) FROM market_orders WHERE order_delivered_customer_date < order_purchase_timestamp) AS delivery_before_purchase,
         (SELECT count(*) FROM order_items WHERE price <= 0) AS zero_price_items,
         (SELECT count(*) FROM market_orders WHERE order_approved_at < order_purchase_timestamp) AS approved_before_purchase)
SELECT *, CASE WHEN null_order_ids = 0 AND orphaned_items = 0 AND delivery_before_purchase = 0 AND zero_price_items = 0
               THEN '{CLEAN_VERDICT}' ELSE '{ISSUES_VERDICT}' END AS data_quality_verdict
FROM a
"""
