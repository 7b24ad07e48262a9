"""Optional behaviours: one review per order, custom segment rules, plans."""

from pyspark.sql import functions as F

from marketlens.plans import customers, marts, measures, payments, revenue
from marketlens.sources.tables import Marketplace


def test_one_review_per_order_counts_each_item_once(spark, sf001):
    t = Marketplace.from_path(spark, sf001)
    all_rows = marts.order_master(t)
    one = marts.order_master(t, one_review_per_order=True)
    items = all_rows.select("order_id", "product_id", "seller_id", "price").count()
    assert one.count() <= all_rows.count()
    keys = one.groupBy("order_id").count().join(
        t.distinct("order_items").groupBy("order_id").count().withColumnRenamed("count", "items"), "order_id"
    )
    assert keys.where(F.col("count") != F.col("items")).count() == 0
    assert items == all_rows.count()
    pareto = revenue.category_pareto(t, one_review_per_order=True)
    total = pareto.agg(F.sum("gross_revenue")).first()[0]
    delivered = revenue.delivered_orders(t).select("order_id")
    want = (
        t.distinct("order_items", "product_id", "price").join(delivered, "order_id")
        .join(t.products.select("product_id"), "product_id").agg(F.sum("price")).first()[0]
    )
    assert total == want


def test_custom_segment_rules(spark, sf0001):
    t = Marketplace.from_path(spark, sf0001)
    rules = (("Top", lambda r, f, m: r + f + m >= 12),)
    out = customers.rfm_scores(t, as_of="2022-01-01", rules=rules)
    labels = {r.customer_segment for r in out.select("customer_segment").distinct().collect()}
    assert labels <= {"Top", "Lost"}
    bad = out.where(((F.col("rfm_total") >= 12) & (F.col("customer_segment") != "Top"))
                    | ((F.col("rfm_total") < 12) & (F.col("customer_segment") != "Lost")))
    assert bad.count() == 0


def test_recency_moves_with_as_of_but_scores_do_not(spark, sf0001):
    t = Marketplace.from_path(spark, sf0001)
    a = {r.customer_unique_id + r.customer_state: r for r in customers.rfm_scores(t, as_of="2022-01-01").collect()}
    b = {r.customer_unique_id + r.customer_state: r for r in customers.rfm_scores(t, as_of="2022-01-11").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k].recency_days == a[k].recency_days + 10
        assert (a[k].r_score, a[k].f_score, a[k].m_score) == (b[k].r_score, b[k].f_score, b[k].m_score)


def test_slicers_filter_and_reject_unknown_columns(spark, sf0001):
    t = Marketplace.from_path(spark, sf0001)
    m = marts.order_master(t)
    full = measures.revenue_kpis_of(m).first()
    sliced = measures.sliced_revenue_kpis(t, statuses=["delivered"]).first()
    want = measures.revenue_kpis_of(m.where(F.col("order_status") == "delivered")).first()
    assert sliced == want and sliced.gross_revenue <= full.gross_revenue
    empty = measures.sliced_revenue_kpis(t, states=["no such state"]).first()
    assert empty.gross_revenue is None and empty.total_orders == 0
    import pytest

    with pytest.raises(ValueError):
        measures.slice_mart(m.drop("order_year"), years=[2020])


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    """The delivered-status filter is pushed into the Parquet scan, and
    scans read only the columns a query uses."""
    df = revenue.monthly_revenue.job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    orders_scan = [line for line in plan.splitlines() if "market_orders" in line and "FileScan" in line]
    assert orders_scan and all("EqualTo(order_status,delivered)" in line for line in orders_scan)
    assert all("order_approved_at" not in line for line in orders_scan)
    items_scan = [line for line in plan.splitlines() if "order_items" in line and "FileScan" in line]
    assert items_scan and all("shipping_limit_date" not in line for line in items_scan)
