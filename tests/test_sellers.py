"""Seller scorecard and order master over small tables computed by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.plans import delivery, marts, quality
from marketlens.sources import schemas
from marketlens.sources.tables import Marketplace

DAY = dt.datetime(2020, 5, 4)  # a Monday


@pytest.fixture(scope="module")
def small(spark):
    """Made-up orders: two sellers with equal revenue, one late delivery, and an order reviewed twice."""
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = {
        "market_orders": [
            dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp=DAY,
                 order_delivered_customer_date=day(10), order_estimated_delivery_date=day(8)),
            dict(order_id="o2", customer_id="c2", order_status="delivered", order_purchase_timestamp=DAY,
                 order_delivered_customer_date=day(4), order_estimated_delivery_date=day(8)),
            dict(order_id="o3", customer_id="c2", order_status="shipped", order_purchase_timestamp=DAY,
                 order_estimated_delivery_date=day(8)),
        ],
        "customers": [dict(customer_id=c, customer_unique_id=c, customer_state="SP", customer_city="x") for c in ("c1", "c2")],
        "order_items": [
            dict(order_id=o, order_item_id=1, product_id="p", seller_id=s, price=D(p), freight_value=D("1.50"))
            for o, s, p in (("o1", "s1", "10.00"), ("o2", "s2", "10.00"), ("o3", "s3", "99.00"), ("o2", "s4", "5.00"))
        ],
        "order_reviews": [
            dict(review_id="r1", order_id="o1", review_score=1, review_creation_date=DAY),
            dict(review_id="r2", order_id="o1", review_score=4, review_creation_date=day(1)),
            dict(review_id="r3", order_id="o2", review_score=5, review_creation_date=DAY),
        ],
        "products": [dict(product_id="p", product_category_name="livros")],
        "sellers": [dict(seller_id=s, seller_state="RJ") for s in ("s1", "s2", "s3", "s4")],
        "category_translation": [dict(product_category_name="livros", product_category_name_english="books")],
    }
    # Two items of o2 need numbers of their own.
    rows["order_items"][3]["order_item_id"] = 2
    frames = {}
    for name, (schema, _) in schemas.TABLES.items():
        names = schema.fieldNames()
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows.get(name, [])], schema)
    return Marketplace.from_frames(frames)


def test_order_master_has_a_row_for_each_item_and_review(small):
    got = sorted(marts.order_master(small).collect(), key=lambda r: (r.order_id, r.seller_id, r.review_score or 0))
    assert [(r.order_id, r.seller_id, r.review_score) for r in got] == [
        ("o1", "s1", 1), ("o1", "s1", 4), ("o2", "s2", 5), ("o2", "s4", 5), ("o3", "s3", None),
    ]
    assert [r.delivery_status for r in got] == ["Late", "Late", "On Time", "On Time", "Pending"]
    first = got[0]
    assert (first.product_category, first.total_item_value, first.actual_delivery_days) == ("books", D("11.50"), 10.0)
    assert (first.order_year, first.order_month_num, first.order_dow) == (2020, 5, 1)
    once = marts.order_master(small, one_review_per_order=True).collect()
    assert sorted((r.order_id, r.review_score or 0) for r in once) == [("o1", 1), ("o2", 5), ("o2", 5), ("o3", 0)]


def test_distributions_of_an_empty_table_have_one_row(spark):
    none = {name: spark.createDataFrame([], schema) for name, (schema, _) in schemas.TABLES.items()}
    t = Marketplace.from_frames(none)
    assert [r.zero_or_negative_price for r in quality.price_distribution(t).collect()] == [0]
    assert [r.free_shipping_count for r in quality.freight_distribution(t).collect()] == [0]


def test_score_gap_of_very_large_states(spark):
    n, unit = 10**11, 10**18
    sums = spark.createDataFrame(
        [("SP", 2 * n, n, D(2 * n * unit), n, D(5 * n * unit), n)],
        "customer_state string, delivered_orders long, late_orders long, sl decimal(38,0), nl long, so decimal(38,0), no long",
    )
    row = delivery.score_gap(sums).first()
    assert (row.late_avg_score, row.on_time_avg_score, row.score_gap) == (D("2.000"), D("5.000"), D("3.000"))
