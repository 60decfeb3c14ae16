"""Calendar helpers: text dates, Sunday-based week numbers and month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(text: Column | str, pivot: int = 70) -> Column:
    """Parse ``day/month/year`` text without padding, such as ``7/6/21`` or ``7/6/2021``.

    A two-digit year ``yy`` is read as ``20yy`` when ``yy < pivot`` and as ``19yy`` otherwise.
    Anything that is not three numeric fields forming a real date gives NULL.
    """
    text = F.trim(_col(text))
    ok = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$")
    parts = F.split(text, "/")
    year = parts.getItem(2)
    full_year = F.when(
        F.length(year) == 2,
        F.when(year.cast("int") < pivot, year.cast("int") + 2000).otherwise(year.cast("int") + 1900),
    ).otherwise(year.cast("int"))
    iso = F.concat_ws("-", full_year.cast("string"), parts.getItem(1), parts.getItem(0))
    return F.when(ok, F.try_to_date(iso, "y-M-d"))


def sunday_week(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday, numbered 0-53.

    ``floor((day_of_year + 7 - weekday) / 7)`` with Sunday as weekday 1: the days before the
    year's first Sunday are week 0.
    """
    d = _col(d)
    k = F.dayofyear(d) + 7 - F.dayofweek(d)
    return ((k - k % 7) / 7).cast("int")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of ``month`` of ``year``; NULL when either is NULL or the month is not 1-12."""
    year, month = _col(year), _col(month)
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def to_month(ts: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def with_calendar(df, col: str, out: str = "week_date"):
    """Replace day/month/year text ``col`` by a date ``out`` plus week number, month and year."""
    parsed = df.withColumn(out, parse_dmy(col))
    if col != out:
        parsed = parsed.drop(col)
    return parsed.withColumns(
        {
            "week_number": sunday_week(out),
            "month_number": F.month(out),
            "calendar_year": F.year(out),
        }
    )
