"""Strict date parsing and UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    try_to_date,
    unix_seconds,
    when,
)

from billsieve.functions.text import strip

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_MONTH_NAME_DATE_PATTERN = rf"\A[0-9]{{1,2}}-[A-Za-z]{{3}}-{_YEAR}\z"


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def invoice_date(text: Column | str) -> Column:
    """Parse a d-MMM-yyyy or yyyy-MM-dd date after trimming whitespace, returning null if invalid."""
    trimmed = strip(text)
    return when(
        trimmed.rlike(_MONTH_NAME_DATE_PATTERN), try_to_date(trimmed, "d-MMM-yyyy")
    ).otherwise(iso_date(trimmed))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)
