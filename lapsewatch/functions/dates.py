"""Date and `timestamp_ntz` expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    lit,
    make_dt_interval,
    month,
    regexp_extract,
    replace,
    substring,
    try_to_date,
    when,
    year,
)

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN


def parse_time(text: Column) -> Column:
    """Parse a timestamp formatted exactly as yyyy-MM-dd or yyyy-MM-dd HH:mm:ss; null if invalid.

    A plain cast would parse a fee misplaced in a date cell, such as 20000, as a year.
    """
    return when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}(?: {_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of `text` as a date; null if missing or invalid."""
    return when(
        text.rlike(f"^{_ISO_DATE_PATTERN}"), substring(text, 1, 10).try_cast("date")
    )


def period_start(period: Column) -> Column:
    """Parse the start date of a billing period like "01/02/2023 - 28/2/2023"; null if invalid."""
    return _parse_period_bound(period, preceded_by="")


def period_end(period: Column) -> Column:
    """Parse the end date of a billing period; null if invalid."""
    return _parse_period_bound(period, preceded_by="[^-]*-")


def _parse_period_bound(period: Column, preceded_by: str) -> Column:
    cleaned = replace(replace(period, lit(" ")), lit("\\"))
    date_str = regexp_extract(
        cleaned, rf"^{preceded_by}({_DAY_FIRST_DATE_PATTERN})(?:-|\z)", 1
    )
    return try_to_date(date_str, "d/M/yyyy")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from `start` to `end`, floored so that minus one hour gives -1."""
    calendar_days = datediff(end, start)
    is_last_day_partial = start + make_dt_interval(calendar_days) > end
    return calendar_days - is_last_day_partial.cast("bigint")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries crossed from `start` to `end`."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
