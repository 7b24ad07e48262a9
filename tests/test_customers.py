import pytest

from marketlens.plans import customers
from tests.oracle import assert_matches, duck

CASES = [
    ("rfm_scores", False),
    ("customer_segments", False),
    ("rfm_segment_summary", True),
    ("rfm_skew_corrected", False),
    ("ltv_deciles", True),
    ("cohort_retention", True),
    ("cohort_retention_mart", False),
    ("repeat_purchase_windows", False),
    ("order_frequency_distribution", True),
    ("customer_360", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customers_match_sql(spark, request, folder, name, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(customers, name).job(spark, path)
    sql = getattr(customers, name.upper() + "_SQL")
    assert_matches(df, duck(path), sql, ordered=ordered)
