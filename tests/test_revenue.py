import pytest

from marketlens.plans import revenue
from tests.oracle import assert_matches, duck

CASES = [
    ("monthly_revenue", True),
    ("weekday_pattern", True),
    ("category_pareto", True),
    ("review_score_value", True),
    ("category_monthly_revenue", False),
    ("revenue_snapshot", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_matches_sql(spark, request, folder, name, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(revenue, name).job(spark, path)
    sql = getattr(revenue, name.upper() + "_SQL")
    assert_matches(df, duck(path), sql, ordered=ordered)
