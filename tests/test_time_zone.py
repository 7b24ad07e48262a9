"""Results do not depend on the session time zone: timestamps carry none."""

import pytest

from marketlens.plans import customers, marts, quality, revenue
from tests.oracle import assert_matches, duck

CASES = [
    (revenue, "monthly_revenue"),
    (revenue, "weekday_pattern"),
    (quality, "order_date_range"),
    (customers, "cohort_retention"),
]


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Pacific/Kiritimati"])
@pytest.mark.parametrize("module,name", CASES)
def test_same_result_in_any_session_zone(spark, sf001, zone, module, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = getattr(module, name).job(spark, sf001)
        assert_matches(df, duck(sf001), getattr(module, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_order_master_is_the_same_in_any_session_zone(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(sorted(map(repr, marts.order_master.job(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] and found[0] == found[1] == found[2]
