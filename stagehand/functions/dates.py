"""Run-date arithmetic as Column expressions.

Job steps describe date values with strftime-style patterns (``%Y``, ``%m``,
``%d`` and literal text).  These helpers evaluate them inside Spark, so the
same expression works on a run-date literal or on a date column of any size,
and stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DAY_FORMAT = "%Y-%m-%d"
DEFAULT_MONTH_FORMAT = "%Y-%m"
# Days subtracted from the run date before taking its month: runs on the 1st
# and 2nd of a month still report on the month before.
REPORTING_LAG_DAYS = 2

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _lit_or_col(value: Column | str | int) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def strftime(date: Column, fmt: Column | str = DEFAULT_DAY_FORMAT) -> Column:
    """Write a date with a strftime-style pattern; a null date gives null.

    ``%Y`` is the four-digit year and ``%m`` / ``%d`` two-digit month and day.
    Any other text in the pattern is copied as it is.
    """
    pattern = _lit_or_col(fmt)
    year = F.lpad(F.year(date).cast("string"), 4, "0")
    month = F.lpad(F.month(date).cast("string"), 2, "0")
    day = F.lpad(F.dayofmonth(date).cast("string"), 2, "0")
    text = F.replace(F.replace(F.replace(pattern, F.lit("%Y"), year), F.lit("%m"), month), F.lit("%d"), day)
    return F.when(date.isNotNull(), text)


def shift_months(date: Column, months: Column | int = 0) -> Column:
    """Add signed calendar months, clamping to the end of a shorter month."""
    return F.add_months(date, _lit_or_col(months))


def shift_days(date: Column, days: Column | int = 0) -> Column:
    """Add signed days on the proleptic Gregorian calendar."""
    return F.date_add(date, _lit_or_col(days))


def yyyymm(date: Column) -> Column:
    """Six-digit month stamp of a date or timestamp."""
    return F.date_format(date, "yyyyMM")


def reporting_period(run_date: Column, lag_days: int = REPORTING_LAG_DAYS) -> Column:
    """The month a run reports on: ``yyyyMM`` of the run date minus the lag."""
    return yyyymm(F.date_sub(run_date, lag_days))


def previous_period(period: Column) -> Column:
    """``yyyyMM`` of the month before a ``yyyyMM`` text."""
    return yyyymm(F.add_months(period_start(period), -1))


def period_start(period: Column) -> Column:
    """First day of a ``yyyyMM`` month; null when the text is not a real month."""
    return F.try_to_date(F.concat(period, F.lit("01")), "yyyyMMdd")


def months_between_periods(start: Column, end: Column) -> Column:
    """Whole months from one ``yyyyMM`` to another (negative if earlier)."""
    def index(p: Column) -> Column:
        return F.substr(p, F.lit(1), F.lit(4)).cast("int") * 12 + F.substr(p, F.lit(5), F.lit(2)).cast("int")
    return index(end) - index(start)


def parse_run_date(text: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD`` after trimming white space, else null."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(_DATE_PATTERN), F.try_to_date(stripped, "yyyy-MM-dd"))
