"""Business labels as column expressions: delivery flags and RFM segments."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import elapsed_micros
from marketlens.functions.exact import DAY_MICROS

DELIVERED = "delivered"

# Label texts of the delivery audit flags.
LATE = "LATE"
EARLY = "EARLY_7+"
ON_TIME = "ON_TIME"
PENDING = "PENDING"

# Delivery status labels of the order master mart.
MART_LATE = "Late"
MART_PENDING = "Pending"
MART_ON_TIME = "On Time"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status: Column | str = "order_status") -> Column:
    """Order status exactly ``delivered`` (case and spaces matter)."""
    return _col(status) == F.lit(DELIVERED)


def is_late(delivered: Column | str, estimated: Column | str) -> Column:
    """Delivery strictly after the estimate (NULL when either is NULL)."""
    return _col(delivered) > _col(estimated)


def audit_flag(delivered: Column | str, estimated: Column | str, early_days: int = 7) -> Column:
    """``LATE``, ``EARLY_7+`` (estimate at least ``early_days`` after delivery)
    or ``ON_TIME`` (also when the estimate is NULL); compares exact times."""
    gap = elapsed_micros(delivered, estimated)
    return (
        F.when(is_late(delivered, estimated), F.lit(LATE))
        .when(gap >= F.lit(early_days * DAY_MICROS), F.lit(EARLY))
        .otherwise(F.lit(ON_TIME))
    )


def delivery_class(delivered: Column | str, estimated: Column | str, early_days: int = 7) -> Column:
    """``PENDING`` without a delivery date, else the audit flag."""
    return F.when(_col(delivered).isNull(), F.lit(PENDING)).otherwise(
        audit_flag(delivered, estimated, early_days)
    )


def register_delivery_class(spark: SparkSession) -> None:
    """Make ``delivery_class(delivered, estimated)`` available in the session's SQL."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION delivery_class(delivered TIMESTAMP_NTZ, estimated TIMESTAMP_NTZ)
        RETURNS STRING
        RETURN CASE WHEN delivered IS NULL THEN '{PENDING}'
                    WHEN delivered > estimated THEN '{LATE}'
                    WHEN delivered + INTERVAL 7 DAYS <= estimated THEN '{EARLY}'
                    ELSE '{ON_TIME}' END
    """)


def mart_status(delivered: Column | str, estimated: Column | str) -> Column:
    """The mart's status: ``Late``, else ``Pending`` without delivery, else ``On Time``."""
    return (
        F.when(is_late(delivered, estimated), F.lit(MART_LATE))
        .when(_col(delivered).isNull(), F.lit(MART_PENDING))
        .otherwise(F.lit(MART_ON_TIME))
    )


SegmentRule = tuple[str, Callable[[Column, Column, Column], Column]]

# RFM segment rules, first match wins; the last label applies otherwise.
# Arguments are the recency, frequency and monetary scores (1..5, 5 best).
SEGMENT_RULES: tuple[SegmentRule, ...] = (
    ("Champions", lambda r, f, m: (r + f + m) >= 13),
    ("Loyal Customers", lambda r, f, m: (r + f + m) >= 10),
    ("Potential Loyalists", lambda r, f, m: (r + f + m) >= 7),
    ("New Customers", lambda r, f, m: (r >= 4) & ((f + m) <= 4)),
    ("At Risk", lambda r, f, m: (r <= 2) & ((f + m) >= 8)),
    ("Cant Lose Them", lambda r, f, m: (r <= 2) & ((f + m) >= 5)),
)
OTHER_SEGMENT = "Lost"


def rfm_segment(
    r: Column | str,
    f: Column | str,
    m: Column | str,
    rules: Sequence[SegmentRule] = SEGMENT_RULES,
    otherwise: str = OTHER_SEGMENT,
) -> Column:
    """Label a score triple with the first matching segment rule."""
    r, f, m = _col(r), _col(f), _col(m)
    expr = None
    for label, cond in rules:
        c = cond(r, f, m)
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
