"""Column expressions for mixed-precision dates, calendar quarters and time zone conversion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    length,
    lit,
    make_date,
    make_dt_interval,
    quarter,
    regexp_like,
    timestamp_seconds,
    to_date,
    trunc,
    try_subtract,
    try_to_date,
    unix_micros,
    when,
    year,
)

# Supported report date formats: day precision and month precision.
DAY_FORMAT = "yyyyMMdd"
MONTH_FORMAT = "yyyyMM"


def parse_date(
    text: Column | str, formats: Sequence[str] = (DAY_FORMAT, MONTH_FORMAT)
) -> Column:
    """Parse a date with the first matching all-digit format, or return null. A missing day defaults to 1.

    The text must match the format's length exactly, so a value with a missing digit isn't parsed as another date.
    """
    has_valid_digits = regexp_like(text, lit(r"\A(?!0000)[0-9]+\z"))
    parsed_dates = [
        when(length(text) == len(pattern), try_to_date(text, pattern))
        for pattern in formats
    ]
    return when(has_valid_digits, coalesce(*parsed_dates))


def quarter_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar quarter."""
    return trunc(to_date(date_col), "quarter")


def quarter_number(date_col: Column | str) -> Column:
    """Return the number of quarters since year 0, so consecutive quarters differ by one."""
    return year(date_col) * 4 + quarter(date_col) - 1


def quarter_from_number(number: Column) -> Column:
    """Return the first day of the quarter with the given `quarter_number`."""
    return make_date(floor(number / 4).cast("int"), number % 4 * 3 + 1, lit(1))


def ntz_to_timestamp(timestamp_ntz: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a TIMESTAMP, regardless of the session time zone."""
    since_epoch = try_subtract(timestamp_ntz, _epoch())
    return timestamp_seconds(since_epoch.cast("interval second").cast("decimal(18,6)"))


def timestamp_to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ, so its day and quarter don't depend on the session time zone."""
    seconds = unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000
    return _epoch() + make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
