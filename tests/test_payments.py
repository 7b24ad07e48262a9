import pytest

from marketlens.plans import payments
from tests.oracle import assert_matches, duck

CASES = [
    ("payment_method_split", False),
    ("installment_buckets", True),
    ("payment_satisfaction", False),
    ("payment_combinations", False),
    ("payment_reconciliation", False),
    ("reconciliation_exceptions", False),
    ("voucher_impact", True),
    ("installment_risk", True),
    ("payment_type_counts", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payments_match_sql(spark, request, folder, name, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(payments, name).job(spark, path)
    sql = getattr(payments, name.upper() + "_SQL")
    assert_matches(df, duck(path), sql, ordered=ordered)
