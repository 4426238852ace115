"""Column expressions shared by the jobs.

Everything here is a composition of ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw timestamps are text of exactly this shape, local time without a zone.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Strict parse to timestamp_ntz; any other non-null text becomes NULL.

    The shape check rejects dates without a time, 'T' separators and single
    digit fields; ``try_cast`` then rejects impossible dates and times.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole days truncated toward zero: -36 h -> -1, 23 h -> 0."""
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("int")


def floor_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days floored: -36 h -> -2, 23 h -> 0."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def money(c: Column | str, precision: int = 20, scale: int = 2) -> Column:
    """Round half up and cast to ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def mean_amount(c: Column | str) -> Column:
    """Mean of a decimal column, exact enough to be rounded afterwards: ``avg``
    rounds to six places itself, which can turn 10.00499975 into 10.01."""
    return F.try_divide(F.sum(c), F.count(c))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def local_time(value) -> Column:
    """A ``timestamp_ntz`` literal of a Python datetime, built from its text so
    that no session or machine time zone is applied."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_name(d: Column | str) -> Column:
    """English month name right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(_col(d), "MMMM"), 9, " ")


def weekday_name(d: Column | str) -> Column:
    """English weekday name right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(_col(d), "EEEE"), 9, " ")
