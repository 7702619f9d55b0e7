"""Parsing, arithmetic and formatting for local timestamps and durations.

Timestamps are ``timestamp_ntz``. Nothing here depends on the session time zone or locale, so
results are the same on every cluster.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    explode,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    rint,
    sequence,
    timestamp_add,
    when,
)

from funnelscope.functions.columns import ColumnOrName, as_column
from funnelscope.functions.text import trim_whitespace
from funnelscope.settings import UTC_OFFSET, Period

SECONDS_PER_DAY = 86_400

_LOCAL_EPOCH = datetime(1970, 1, 1) + UTC_OFFSET

# Epoch for spreadsheet date serials; valid serials run from 1 to the end of year 9999.
_SERIAL_EPOCH = datetime(1899, 12, 30)

_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?(?: \d\d?:\d\d?:\d\d?)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})( \d\d?:\d\d?(?::\d\d?)?|)\z"


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def is_at_or_before(time: ColumnOrName, cutoff: datetime | None) -> Column:
    """Return whether the timestamp is non-null and at or before the cutoff, if one is given."""
    time = as_column(time)
    return time.isNotNull() if cutoff is None else time <= timestamp_literal(cutoff)


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    return timestamp_add("SECOND", lit(seconds), time)


def _try_add_seconds(origin: datetime, seconds: Column) -> Column:
    """Add seconds to ``origin``, returning null if the result is outside years 1 to 9999."""
    one_second = timedelta(seconds=1)
    lower = (datetime.min - origin) // one_second
    upper = (datetime.max - origin) // one_second
    return when(
        seconds.between(lower, upper),
        add_seconds(timestamp_literal(origin), seconds.cast("long")),
    )


def epoch_to_local_time(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds, which may be negative, to a local timestamp."""
    return _try_add_seconds(_LOCAL_EPOCH, as_column(epoch_seconds))


def serial_to_timestamp(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet date serial to a timestamp, to the nearest second; null if invalid."""
    days = as_column(serial).try_cast("double")
    return when(
        days >= 1, _try_add_seconds(_SERIAL_EPOCH, rint(days * SECONDS_PER_DAY))
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy [H:m[:s]]`` or ``yyyy-M-d [H:m:s]``, returning null for anything else."""
    text = trim_whitespace(text)
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_DAY_FIRST_PATTERN),
        regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1$4"),
    )
    return year_first.try_cast("timestamp_ntz")


def as_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def in_period(day: ColumnOrName, period: Period) -> Column:
    return as_column(day).between(lit(period.start), lit(period.end or date.max))


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end))


def end_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp at 23:59:59 on the given day."""
    return add_seconds(as_column(day).cast("timestamp_ntz"), SECONDS_PER_DAY - 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket_start(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Floor a timestamp to its fixed-width bucket. Buckets align with local midnight."""
    seconds_since_epoch = seconds_between(timestamp_literal(datetime(1970, 1, 1)), time)
    return add_seconds(time, -pmod(seconds_since_epoch, lit(bucket_seconds)))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from start to end, rounded half to even to two decimal places."""
    return rint(seconds_between(start, end) / SECONDS_PER_DAY * 100) / 100


def format_duration(days: ColumnOrName) -> Column:
    """Format fractional days as whole days and hours: 12.4 becomes '12 d 10 h'."""
    hours = rint(as_column(days) * 24).cast("long")
    return concat(floor(hours / 24), lit(" d "), pmod(hours, lit(24)), lit(" h"))


def format_date(day: ColumnOrName) -> Column:
    """Format a date or timestamp as ``dd/MM/yyyy``."""
    return regexp_replace(
        as_column(day).cast("string"), r"^(\d+)-(\d+)-(\d+).*", "$3/$2/$1"
    )


def format_datetime(time: ColumnOrName) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm``.

    ``date_format`` would shift timestamps that fall in a DST gap of the session time zone.
    """
    pattern = r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*"
    return regexp_replace(as_column(time).cast("string"), pattern, "$3/$2/$1 $4")
