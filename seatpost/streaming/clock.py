"""Track a log's event-time progress so that a single outlier timestamp cannot advance it."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, unix_micros

from seatpost.functions.times import to_micros
from seatpost.sources.store import CommitMarker, Store

# Timestamps more than this far ahead of the time confirmed by other rows are treated as outliers.
MAX_LEAD = timedelta(minutes=15)

# Maximum number of latest rows checked per batch. The top one plus another 1% may be outliers.
_NEWEST_ROWS = 1000

_CLOCK_FIELDS = ("passed", "now", "newest")


@dataclass(frozen=True)
class EventTimeClock:
    """Event-time progress in epoch microseconds. Values are None until enough data has arrived.

    ``passed`` advances to a timestamp once a later one is seen in the same or an adjacent batch.
    It never decreases and is used to fire timers. ``now`` is the latest timestamp within
    ``MAX_LEAD`` of it, and ``newest`` is the last batch's maximum, including outliers.
    Unlike a watermark, the clock never drops rows.
    """

    log: str
    passed: int | None = None
    now: int | None = None
    newest: int | None = None

    @classmethod
    def of(cls, store: Store, log: str) -> EventTimeClock:
        """Restore a log's clock from the last commit."""
        return cls(log, *(store.marks.get(f"{log}.{field}") for field in _CLOCK_FIELDS))

    @property
    def marks(self) -> list[CommitMarker]:
        """The commit markers that ``of`` needs to restore this clock."""
        return [
            CommitMarker(f"{self.log}.{field}", getattr(self, field))
            for field in _CLOCK_FIELDS
        ]

    def after(self, batch_df: DataFrame, time_column: str) -> EventTimeClock:
        """Return the clock advanced by the batch's ``time_column``, ignoring nulls."""
        times_df = batch_df.select(unix_micros(time_column).alias("at")).dropna()
        latest_times = [
            row.at for row in times_df.orderBy(desc("at")).take(_NEWEST_ROWS)
        ]
        if not latest_times:
            return self
        distinct_times = sorted({*latest_times, self.newest} - {None}, reverse=True)
        passed = max(
            {self.passed, *distinct_times[1 + len(latest_times) // 100 :]} - {None},
            default=None,
        )
        max_valid_time = (latest_times[0] if passed is None else passed) + to_micros(
            MAX_LEAD
        )
        now = max(
            ts for ts in {*distinct_times, self.now} - {None} if ts <= max_valid_time
        )
        return EventTimeClock(self.log, passed, now, latest_times[0])

    def ended(self) -> EventTimeClock:
        """Return an end-of-input clock, for which every timestamp has passed."""
        return replace(self, passed=2**63 - 1)

    def has_passed(self, timestamp: Column | str) -> Column:
        """Return a non-null boolean column that is true if the clock has passed ``timestamp``."""
        return (unix_micros(timestamp) < lit(self.passed)).eqNullSafe(True)
