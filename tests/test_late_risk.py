"""The risk ranks late orders first, is right on average and doesn't look ahead."""

import bisect

import pytest
from pyspark.sql import functions as F

from marketlens.plans import late_risk
from marketlens.sources import schemas
from marketlens.sources.tables import Marketplace


def share_of_pairs(late, other):
    """Share of pairs in which the late order has the higher risk, ties counting half."""
    other = sorted(other)
    wins = sum(bisect.bisect_left(other, r) + bisect.bisect_right(other, r) for r in late)
    return wins / 2 / len(late) / len(other)


def test_risk_against_what_happened(spark, sf001):
    t = Marketplace.from_path(spark, sf001)
    risk = late_risk.late_delivery_risk(t)
    orders = t.clean.orders.where(F.col("order_purchase_timestamp") >= F.lit(late_risk.CUTOFF))
    assert risk.where("late_risk BETWEEN 0 AND 1").count() == orders.count() == risk.select("order_id").distinct().count()
    known = orders.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL").join(risk, "order_id")
    rows = known.selectExpr("late_risk", "order_delivered_customer_date > order_estimated_delivery_date AS late").collect()
    late, other = ([r.late_risk for r in rows if r.late == side] for side in (True, False))
    assert len(late) >= 50
    assert share_of_pairs(late, other) >= 0.75
    assert sum(r.late_risk for r in rows) / len(rows) == pytest.approx(len(late) / len(rows), abs=0.05)


def test_later_dates_change_no_risk(spark, sf0001):
    t = Marketplace.from_path(spark, sf0001)
    new = F.col("order_purchase_timestamp") >= F.lit(late_risk.CUTOFF)
    changed = t.orders.withColumns({
        c: F.when(new, F.lit(None)).otherwise(F.col(c))
        for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    }).withColumn("order_status", F.when(new, F.lit("created")).otherwise(F.col("order_status")))
    other = Marketplace.from_frames({name: t.table(name) for name in schemas.TABLES} | {"market_orders": changed})
    found = [dict(late_risk.late_delivery_risk(x).collect()) for x in (t, other)]
    assert found[0].keys() == found[1].keys() and len(found[0]) > 0
    assert all(found[0][k] == pytest.approx(found[1][k], abs=1e-9) for k in found[0])


def test_without_earlier_deliveries_the_risk_is_even(spark, sf0001):
    t = Marketplace.from_path(spark, sf0001)
    undelivered = t.orders.withColumn("order_delivered_customer_date", F.lit(None).cast("timestamp_ntz"))
    t = Marketplace.from_frames({name: t.table(name) for name in schemas.TABLES} | {"market_orders": undelivered})
    assert {r.late_risk for r in late_risk.late_delivery_risk(t).collect()} == {0.5}
