import math

import pytest

from marketlens.plans import sketches
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_people_within_two_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.month: r for r in sketches.monthly_unique_customers_approx.job(spark, path).collect()}
    exact = duck(path).execute("""
        SELECT strftime(o.order_purchase_timestamp, '%Y-%m'), count(DISTINCT o.order_id), count(DISTINCT c.customer_unique_id)
        FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for month, orders, people in exact:
        assert got[month].delivered_orders == orders
        assert abs(got[month].approx_people - people) <= 0.02 * people


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_percentiles_rank_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    row = sketches.price_percentiles_approx.job(spark, path).first()
    prices = sorted(p for (p,) in duck(path).execute(
        "SELECT price FROM order_items WHERE price IS NOT NULL").fetchall())
    n = len(prices)
    assert row.n == n
    import bisect

    for name, p in zip(["p5", "p25", "p50", "p75", "p95", "p99"], sketches.PRICE_FRACTIONS):
        v = getattr(row, name)
        lo = bisect.bisect_left(prices, v) + 1
        hi = bisect.bisect_right(prices, v)
        assert hi >= lo, f"{name}={v} is not a price in the data"
        target = math.ceil(p * n)
        dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert dist <= 0.01 * n
