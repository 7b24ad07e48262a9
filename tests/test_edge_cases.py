"""Hand-computed cases for boundaries and rounding, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions import exact
from marketlens.plans import delivery, payments, revenue
from marketlens.sources import schemas
from marketlens.sources.tables import Marketplace

D = Decimal
T0 = dt.datetime(2020, 3, 1, 10, 0, 0)


def _bundle(spark, **rows):
    frames = {name: spark.createDataFrame(rows.get(name, []), schema) for name, (schema, _) in schemas.TABLES.items()}
    return Marketplace.from_frames(frames)


def _order(oid, status="delivered", buy=T0, got=None, est=None, cust="c1"):
    return (oid, cust, status, buy, None, None, got, est or (buy or T0) + dt.timedelta(days=10))


def test_round_div_is_half_away_from_zero(spark):
    rows = [(1, 200), (-1, 200), (5, 1000), (-5, 1000), (1, 3), (2, 3), (0, 7), (7, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.x for r in df.select(exact.round_div("n", "d", 2).alias("x")).collect()]
    assert got == [D("0.01"), D("-0.01"), D("0.01"), D("-0.01"), D("0.33"), D("0.67"), D("0.00"), None]


def test_monthly_growth_is_null_after_a_zero_month(spark):
    # Made-up orders in three months; the middle month's only item is free.
    orders = [_order("o1", buy=dt.datetime(2020, 1, 5)), _order("o2", buy=dt.datetime(2020, 2, 5)),
              _order("o3", buy=dt.datetime(2020, 3, 5)), _order("o4", status="shipped", buy=dt.datetime(2020, 4, 5))]
    items = [("o1", 1, "p", "s", T0, D("10.00"), D("1.00")), ("o1", 1, "p", "s", T0, D("10.00"), D("1.00")),
             ("o2", 1, "p", "s", T0, D("0.00"), D("1.00")), ("o3", 1, "p", "s", T0, D("5.00"), D("1.00")),
             ("o4", 1, "p", "s", T0, D("99.00"), D("1.00"))]
    t = _bundle(spark, market_orders=orders, order_items=items)
    got = [tuple(r) for r in revenue.monthly_revenue(t).collect()]
    assert got == [
        ("2020-01", D("10.00"), 1, 1, None, None, D("10.00")),
        ("2020-02", D("0.00"), 1, 1, D("10.00"), D("-100.00"), D("5.00")),
        ("2020-03", D("5.00"), 1, 1, D("0.00"), None, D("5.00")),
    ]


def test_weekday_numbers_start_on_sunday(spark):
    sunday = dt.datetime(2021, 10, 17, 23, 59, 59)
    t = _bundle(spark, market_orders=[_order("o1", buy=sunday)],
                order_items=[("o1", 1, "p", "s", T0, D("1.00"), D("0.00"))])
    r = revenue.weekday_pattern(t).first()
    assert (r.day_of_week, r.dow_num, r.total_orders) == ("Sunday   ", 0, 1)


def test_delivery_classes_at_the_seven_day_boundary(spark):
    est = dt.datetime(2020, 3, 20)
    orders = [
        _order("pending", got=None, est=est),
        _order("late", got=est + dt.timedelta(seconds=1), est=est),
        _order("exactly7", got=est - dt.timedelta(days=7), est=est),
        _order("almost7", got=est - dt.timedelta(days=7) + dt.timedelta(seconds=1), est=est),
        _order("on_est", got=est, est=est),
        _order("other", status="Delivered", got=est, est=est),
    ]
    got = {r.order_id: r.delivery_status for r in delivery.classify_deliveries(_bundle(spark, market_orders=orders)).collect()}
    assert got == {"pending": "PENDING", "late": "LATE", "exactly7": "EARLY_7+", "almost7": "ON_TIME", "on_est": "ON_TIME"}


def test_installment_bucket_edges(spark):
    rows = [("o0", 1, "credit_card", 0, D("10")), ("o1", 1, "credit_card", 1, D("10")),
            ("o12", 1, "credit_card", 12, D("10")), ("o13", 1, "credit_card", 13, D("10")),
            ("on", 1, "credit_card", None, D("10")), ("ov", 1, "voucher", 1, D("10"))]
    got = {r.installment_bucket: r.order_count for r in payments.installment_buckets(_bundle(spark, order_payments=rows)).collect()}
    assert got == {"1 (full pay)": 1, "2-3 installments": 1, "7-12 installments": 1, "12+ installments": 2}


def test_reconciliation_tolerance_is_inclusive(spark):
    items = [("a", 1, "p", "s", T0, D("10.00"), D("0.00")), ("b", 1, "p", "s", T0, D("10.00"), D("0.00")),
             ("c", 1, "p", "s", T0, D("10.00"), D("0.00")), ("d", 1, "p", "s", T0, D("10.00"), D("0.00"))]
    pays = [("a", 1, "boleto", 1, D("10.00")), ("b", 1, "boleto", 1, D("10.01")),
            ("c", 1, "boleto", 1, D("9.98")), ("e", 1, "boleto", 1, D("3.00"))]
    r = payments.payment_reconciliation(_bundle(spark, order_items=items, order_payments=pays)).first()
    assert (r.total_orders, r.exact_match, r.rounding_diff, r.material_mismatch) == (3, 1, 1, 1)
    assert r.avg_mismatch_when_present == D("0.02") and r.max_variance == D("0.02")
    exc = payments.reconciliation_exceptions(_bundle(spark, order_items=items, order_payments=pays)).collect()
    assert [(x.order_id, x.variance, x.order_status) for x in exc] == [("c", D("-0.02"), None)]


def test_payment_combination_is_sorted_and_null_for_no_types(spark):
    rows = [("a", 1, "voucher", 1, D("5")), ("a", 2, "credit_card", 1, D("5")), ("a", 3, "voucher", 1, D("1")),
            ("b", 1, None, 1, D("2"))]
    got = {r.payment_combination: r.order_count for r in payments.payment_combinations(_bundle(spark, order_payments=rows)).collect()}
    assert got == {"credit_card + voucher": 1, None: 1}


@pytest.mark.parametrize("score,gap", [(None, None)])
def test_state_gap_skips_orders_without_scores(spark, score, gap):
    est = dt.datetime(2020, 3, 20)
    orders = [_order("late", got=est + dt.timedelta(days=1), est=est), _order("ok", got=est, est=est)]
    customers = [("c1", "u1", "01000", "x", "SP")]
    reviews = [("r1", "late", 2, None, None, T0, None), ("r2", "late", 3, None, None, T0, None),
               ("r3", "ok", score, None, None, T0, None)]
    r = delivery.state_late_score_gap(_bundle(spark, market_orders=orders, customers=customers, order_reviews=reviews)).first()
    assert (r.delivered_orders, r.late_orders, r.late_pct) == (2, 1, D("50.00"))
    assert r.late_avg_score == D("2.500") and r.on_time_avg_score is None and r.score_gap is gap


def test_copies_count_once_in_analytics_but_twice_in_audits(spark):
    from marketlens.plans import quality

    orders = [_order("o1"), _order("o1")]
    t = _bundle(spark, market_orders=orders)
    assert quality.duplicate_orders(t).collect()[0].occurrences == 2
    assert delivery.classify_deliveries(t).count() == 1
    assert t.clean.orders.where(F.col("order_id") == "o1").count() == 1


def test_null_purchase_time_has_a_null_month(spark):
    from marketlens.plans import quality

    orders = [_order("o1"), _order("o2", buy=None)]
    got = {r.month: r.order_count for r in quality.monthly_order_volume(_bundle(spark, market_orders=orders)).collect()}
    assert got == {"2020-03": 1, None: 1}


def test_retention_starts_at_100_and_classes_sum_to_total(spark, sf001):
    from marketlens.plans import customers

    t = Marketplace.from_path(spark, sf001)
    zero = customers.cohort_retention(t).where(F.col("period") == 0)
    assert zero.where(F.col("retention_rate_pct") != D("100.00")).count() == 0
    r = payments.payment_reconciliation(t).first()
    assert r.exact_match + r.rounding_diff + r.material_mismatch == r.total_orders
