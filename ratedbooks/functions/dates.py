"""Column expressions for yyyyMMdd date keys and fiscal years."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_format, explode, lit, trunc, when

# Fiscal years outside this range are typos. The range also bounds the size of per-year collections.
FIRST_YEAR, LAST_YEAR = 1000, 9999


def format_date_key(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyyMMdd."""
    return date_format(timestamp.cast("date"), "yyyyMMdd")


def explode_dates(dates: Iterable[date]) -> Column:
    """Explode ``dates`` into one row per distinct date.

    Dates are passed as strings because date literals fail for years before 1000.
    """
    return explode(lit(sorted({day.isoformat() for day in dates})).cast("array<date>"))


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def date_key_to_string(date_key: Column) -> Column:
    """Cast an integer date key to a string, or null if not a valid eight-digit yyyyMMdd date."""
    text = date_key.cast("string")
    # Unlike parsing by pattern, a cast does not depend on the session's time parser policy.
    parsed = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")
    return when(date_key.between(10_000_000, 99_999_999) & parsed.isNotNull(), text)


def is_fiscal_year(year: Column) -> Column:
    """Return whether ``year`` has four digits."""
    return year.between(FIRST_YEAR, LAST_YEAR)
