import pytest

from marketlens.plans import delivery
from tests.oracle import assert_matches, duck

CASES = [
    ("delivery_by_state", False),
    ("classify_deliveries", False),
    ("state_late_score_gap", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delivery_matches_sql(spark, request, folder, name, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(delivery, name).job(spark, path)
    sql = getattr(delivery, name.upper() + "_SQL")
    assert_matches(df, duck(path), sql, ordered=ordered)
