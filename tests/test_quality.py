import pytest

from marketlens.plans import quality
from tests.oracle import assert_matches, duck

CASES = [
    ("row_counts", False),
    ("table_inventory", False),
    ("null_audit_orders", False),
    ("null_audit_products", False),
    ("null_audit_reviews", False),
    ("duplicate_orders", False),
    ("duplicate_order_items", False),
    ("duplicate_customers", True),
    ("duplicate_geolocations", True),
    ("order_date_range", False),
    ("temporal_violations", False),
    ("monthly_order_volume", True),
    ("order_status_distribution", False),
    ("price_distribution", False),
    ("freight_distribution", False),
    ("review_score_histogram", True),
    ("orphan_items", False),
    ("orders_without_items", False),
    ("orders_without_payment", False),
    ("unmapped_products", False),
    ("untranslated_categories", False),
    ("price_outliers_iqr", False),
    ("delivery_outliers", False),
    ("basket_size_distribution", True),
    ("quality_verdict", False),
]


@pytest.mark.parametrize("name,ordered", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, folder, name, ordered):
    path = request.getfixturevalue(folder)
    df = getattr(quality, name).job(spark, path)
    sql = getattr(quality, name.upper() + "_SQL")
    assert_matches(df, duck(path), sql, ordered=ordered)
