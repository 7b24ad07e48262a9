import pytest

from marketlens.plans import marts, measures
from tests.oracle import assert_matches, duck

CASES = [
    (measures, "revenue_kpis", False),
    (measures, "sliced_revenue_kpis", False),
    (measures, "revenue_trend_calendar", True),
    (measures, "top_categories", True),
    (measures, "revenue_by_state", False),
    (measures, "delivery_status_split", False),
    (measures, "operations_kpis", False),
    (measures, "seller_revenue_vs_review", False),
    (measures, "state_delivery_kpis", True),
    (measures, "mart_review_distribution", False),
    (measures, "customer_kpis", False),
    (measures, "segment_profile", False),
    (measures, "customers_by_state", False),
    (measures, "new_vs_returning", False),
    (measures, "cohort_matrix", True),
]


@pytest.mark.parametrize("module,name,ordered", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_marts_match_sql(spark, request, folder, module, name, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(module, name).job(spark, path)
    sql = getattr(module, name.upper() + "_SQL")
    con = duck(path)
    con.register("order_master", marts.order_master.job(spark, path).toArrow())
    assert_matches(df, con, sql, ordered=ordered, rel=1e-9)
