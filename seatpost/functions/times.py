"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to the timestamp ``ts``."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_start(ts: Column | str, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its UTC period of length ``interval``."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as YYYY-MM-DD, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
