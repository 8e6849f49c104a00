"""Timezone-naive date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, when

from tallyhouse.functions.columns import as_column

_DAY = r"(?<day>\d{1,2})"
_MONTH = r"(?<month>\d{1,2})"
_YEAR = r"(?<year>(?!0000)\d{4})"
_TIME = r"(?<clock> \d{1,2}:\d{1,2}:\d{1,2})"

# Date and timestamp formats used by the feeds. Years must have four digits; other zero-padding is optional.
DOTTED_DATE = rf"\A{_DAY}\.{_MONTH}\.{_YEAR}(?<clock>)\z"
SLASHED_TIMESTAMP = rf"\A{_DAY}/{_MONTH}/{_YEAR}{_TIME}\z"
ISO_TIMESTAMP = rf"\A{_YEAR}-{_MONTH}-{_DAY}{_TIME}\z"


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def start_of_day(day: date, days_later: int = 0) -> Column:
    """Return the start of ``day``, offset by ``days_later`` days (which may be negative)."""
    return timestamp_lit(datetime.combine(day, time.min) + timedelta(days=days_later))


def parse_timestamp(text: Column | str, pattern: str) -> Column:
    """Parse text as ``timestamp_ntz``, returning null unless it is a valid timestamp that fully matches ``pattern``."""
    text = as_column(text)
    iso = regexp_replace(text, pattern, "${year}-${month}-${day}${clock}")
    return when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def parse_date(text: Column | str, pattern: str = DOTTED_DATE) -> Column:
    """Parse text with :func:`parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text, pattern).cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")
