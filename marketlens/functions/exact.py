"""Exact decimal arithmetic with half-away-from-zero rounding.

Reported money, means, day counts and percentages are rounded half away
from zero from their exact values.  Rounding a value that was already
rounded to a finite number of places can round twice (0.004999999 becomes
0.005 and then 0.01), so ratios are not divided in floating point or at a
fixed decimal scale.  ``round_div`` works on whole numbers instead: for
``n / d`` rounded to ``s`` places it takes the integer quotient
``(2 |n| 10^s + |d|) div (2 |d|)`` and restores the sign.  Decimal remainder
(``%``) is exact, so the quotient is exact too.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds in one day; elapsed days are elapsed microseconds over this.
DAY_MICROS = 86_400_000_000

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(c: Column | str) -> Column:
    """Cast an integer-valued column to a wide decimal whole number."""
    return _col(c).cast(_WHOLE)


def round_div(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Both operands must hold whole numbers.  The result is a
    ``decimal(38, scale)``; it is NULL when either side is NULL or the
    divisor is 0.
    """
    n = whole(num)
    d = whole(den)
    a = F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - a % b) / b).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1)
    return F.when(d != 0, (signed * unit).cast(f"decimal(38,{scale})"))


def scaled(c: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` places as a whole number (times 10^scale)."""
    return whole(_col(c) * F.lit(10**scale))


def pct(part: Column | str, whole_: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, NULL on 0."""
    return round_div(whole(part) * F.lit(100), whole_, scale)


def mean(c: Column | str, in_scale: int = 2, scale: int = 2) -> Column:
    """Exact mean of a decimal column with ``in_scale`` places, rounded.

    An aggregate: the sum over the count of non-NULL values.
    """
    c = _col(c)
    return round_div(scaled(F.sum(c), in_scale), whole(F.count(c)) * F.lit(10**in_scale), scale)


def ratio(num: Column | str, den: Column | str, num_scale: int, den_scale: int, scale: int) -> Column:
    """``num / den`` for two decimals with the given places, rounded."""
    return round_div(
        scaled(num, num_scale) * F.lit(10**den_scale),
        scaled(den, den_scale) * F.lit(10**num_scale),
        scale,
    )


def fraction(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double, NULL when ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
