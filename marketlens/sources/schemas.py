"""Declared schemas of the nine marketplace tables and the delivery audit.

Every table is read with its schema rather than an inferred one, so a file
whose columns or types differ fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_COORD = T.DecimalType(12, 8)
_DAYS = T.DecimalType(6, 1)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _I),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("payment_value", _MONEY),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", T.ShortType()),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_length", _I),
    ("product_description_length", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _MONEY),
    ("product_length_cm", _MONEY),
    ("product_height_cm", _MONEY),
    ("product_width_cm", _MONEY),
)

SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code", _S),
    ("geolocation_lat", _COORD),
    ("geolocation_lng", _COORD),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

DELIVERY_AUDIT = _struct(
    ("order_id", _S),
    ("customer_state", _S),
    ("actual_delivery_days", _DAYS),
    ("estimated_delivery_days", _DAYS),
    ("days_variance", _DAYS),
    ("delivery_flag", _S),
    ("review_score", T.ShortType()),
    ("flagged_at", _TS),
)

# Stored file name of each table, its schema, and its key columns (None when
# the table has no key).  Keys identify a row: rows equal in the key are
# copies of one another in clean data.
TABLES: dict[str, tuple[T.StructType, tuple[str, ...] | None]] = {
    "customers": (CUSTOMERS, ("customer_id",)),
    "sellers": (SELLERS, ("seller_id",)),
    "products": (PRODUCTS, ("product_id",)),
    "category_translation": (CATEGORY_TRANSLATION, ("product_category_name",)),
    "geolocation": (GEOLOCATION, None),
    "market_orders": (ORDERS, ("order_id",)),
    "order_items": (ORDER_ITEMS, ("order_id", "order_item_id")),
    "order_payments": (ORDER_PAYMENTS, ("order_id", "payment_sequential")),
    "order_reviews": (ORDER_REVIEWS, ("review_id", "order_id")),
}
