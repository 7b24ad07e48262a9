"""Time expressions on zone-less timestamps.

Timestamps are ``timestamp_ntz``: no session time zone is applied to them.
Elapsed time is measured in microseconds with ``timestamp_diff`` and turned
into days by dividing by 86,400 seconds, keeping fractions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.exact import DAY_MICROS, round_div, whole


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is first)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def days_between(start: Column | str, end: Column | str, scale: int) -> Column:
    """Elapsed days rounded half away from zero to ``scale`` places."""
    return round_div(elapsed_micros(start, end), F.lit(DAY_MICROS), scale)


def days_double(start: Column | str, end: Column | str) -> Column:
    """Unrounded elapsed days as a double."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(DAY_MICROS))


def mean_days(micros: Column | str, scale: int) -> Column:
    """Aggregate: mean of elapsed microseconds in days, rounded."""
    m = _col(micros)
    return round_div(F.sum(whole(m)), whole(F.count(m)) * F.lit(DAY_MICROS), scale)


def month_label(ts: Column | str) -> Column:
    """Calendar month as text ``YYYY-MM``, read from the wall-clock fields
    (no time zone conversion)."""
    c = _col(ts)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", F.year(c), F.month(c)))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(ts), "month")


def weekday_number(ts: Column | str) -> Column:
    """Day of the week, 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_col(ts)) - 1


# English day names, Sunday first, as ``dayofweek`` numbers them (1..7).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def weekday_name(ts: Column | str) -> Column:
    """English day name right-padded with spaces to 9 characters."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.rpad(F.element_at(names, F.dayofweek(_col(ts))), 9, " ")
