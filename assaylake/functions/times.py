"""Date and timestamp functions that use UTC regardless of the session time zone. Invalid input parses to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    rpad,
    timestamp_add,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from assaylake.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# (pattern, replacement) pairs that normalize the alternative order timestamp formats found in source feeds.
_KNOWN_TIMESTAMP_FORMATS = (
    (rf"({_DATE_PATTERN})", "$1 00:00:00"),
    (rf"({_DATE_PATTERN})[ T]({_TIME_PATTERN})(?:\.\d+)?Z?", "$1 $2"),
    (r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", "$3-$2-$1 $4:00"),
)


def parse_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp in strict `yyyy-MM-dd HH:mm:ss` format."""
    return when(
        is_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def parse_known_formats(text: Column) -> Column:
    """Parse a date-only string, an ISO timestamp with optional fractional seconds and `Z`, or `dd/MM/yyyy HH:mm`."""
    normalized = trim(text)
    for pattern, replacement in _KNOWN_TIMESTAMP_FORMATS:
        normalized = regexp_replace(normalized, rf"\A{pattern}\z", replacement)
    return parse_timestamp(normalized)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_run_id(timestamp: Column | str) -> Column:
    """Format a start timestamp as a run ID: `run_yyyyMMdd_HHmmss_<microseconds>`."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    # Avoid `date_format`: it converts through the session time zone, which shifts times that fall in a DST gap.
    digits = rpad(regexp_replace(utc_ntz.cast("string"), r"\D", ""), 20, "0")
    return regexp_replace(digits, r"(\d{8})(\d{6})(\d{6})", "run_$1_$2_$3")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")
