"""Text builders for the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns in plain SQL over the stored
tables, registered as views under their table names.  Tests run it in DuckDB
and compare its rows with the Spark result.  These helpers spell the exact
rounding rules the same way every time.
"""

from __future__ import annotations

from decimal import Decimal


def _h(x: str) -> str:
    return f"CAST(({x}) AS HUGEINT)"


def rdiv(num: str, den: str, scale: int) -> str:
    """``num / den`` (whole numbers) rounded half away from zero."""
    n, d = _h(num), _h(den)
    unit = Decimal(1).scaleb(-scale) if scale else Decimal(1)
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) "
        f"* CAST({unit} AS DECIMAL({scale + 1},{scale})) END)"
    )


def pct(part: str, whole: str, scale: int = 2) -> str:
    """``100 * part / whole`` rounded half away from zero."""
    return rdiv(f"100 * ({part})", whole, scale)


def mean(col: str, in_scale: int = 2, scale: int = 2, where: str | None = None) -> str:
    """Exact mean of a decimal column, rounded; optional FILTER condition."""
    f = f" FILTER (WHERE {where})" if where else ""
    return rdiv(
        f"sum({col}){f} * {10**in_scale}", f"count({col}){f} * {10**in_scale}", scale
    )


def micros(start: str, end: str) -> str:
    """Elapsed microseconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


DAY_MICROS = 86_400_000_000


def days(start: str, end: str, scale: int) -> str:
    """Elapsed days rounded half away from zero."""
    return rdiv(micros(start, end), str(DAY_MICROS), scale)


def mean_days(us: str, scale: int, where: str | None = None) -> str:
    """Mean of elapsed microseconds in days, rounded."""
    f = f" FILTER (WHERE {where})" if where else ""
    return rdiv(f"sum({us}){f}", f"count({us}){f} * {DAY_MICROS}", scale)


# Distinct rows of each table: rows equal in the key are copies, so
# DISTINCT over all columns keeps one copy.
DISTINCT_ORDERS = "(SELECT DISTINCT * FROM market_orders)"
DISTINCT_CUSTOMERS = "(SELECT DISTINCT * FROM customers)"
DISTINCT_ITEMS = "(SELECT DISTINCT * FROM order_items)"
DISTINCT_PAYMENTS = "(SELECT DISTINCT * FROM order_payments)"
DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM order_reviews)"
