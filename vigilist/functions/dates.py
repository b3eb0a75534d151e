"""Helpers for partial dates and TIMESTAMP_NTZ values, all independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    ceil,
    coalesce,
    hour,
    isnull,
    lit,
    lower,
    make_dt_interval,
    pmod,
    regexp_extract,
    replace,
    split,
    timestamp_micros,
    trim,
    try_make_timestamp_ntz,
    when,
)

from vigilist.functions.text import ColumnOrName, as_column, null_if_too_long

DATE_KEY_WIDTH = 8
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal with the exact wall-clock time of a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value.isoformat()}")
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds for two TIMESTAMP_NTZ columns."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def utc_to_instant(timestamp_utc: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP, as required for watermarks."""
    return timestamp_micros(
        micros_between(timestamp_ntz_literal(_EPOCH), timestamp_utc)
    )


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. Adjacent buckets have consecutive indices."""
    epoch_micros = micros_between(timestamp_ntz_literal(_EPOCH), timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def _number(text: ColumnOrName, digit_pattern: str) -> Column:
    return regexp_extract(text, rf"\A *({digit_pattern}) *\z", 1).try_cast("int")


def parse_date_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Parse year, month and day strings into a date, or null if they are invalid.

    The year must have four digits. The month can be a number, an English name or its three-letter abbreviation.
    """
    month_spellings = split(
        lit(" ".join(f"{name} {name[:3]}" for name in MONTH_NAMES)), " "
    )
    month_from_name = ceil(
        array_position(month_spellings, lower(trim(month))) / 2
    ).cast("int")
    zero = lit(0)
    midnight = try_make_timestamp_ntz(
        _number(year, "[1-9][0-9]{3}"),
        coalesce(_number(month, "[0-9]{1,2}"), month_from_name),
        _number(day, "[0-9]{1,2}"),
        zero,
        zero,
        zero,
    )
    return truncate_to_day(midnight)


def format_date_key(date: ColumnOrName) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(as_column(date).cast("string"), lit("-"))


def format_partial_date(
    year: ColumnOrName = "year_part",
    month: ColumnOrName = "month_part",
    day: ColumnOrName = "day_part",
) -> Column:
    """Format a date for list entries: the year string if month or day is null, otherwise yyyyMMdd.

    If all three parts are present but form an invalid date, return null rather than the year,
    because the year cannot be trusted either.
    """
    is_year_only = isnull(month) | isnull(day)
    full_date = format_date_key(parse_date_parts(year, month, day))
    return when(is_year_only, null_if_too_long(year, DATE_KEY_WIDTH)).otherwise(
        full_date
    )
