"""Keyed streaming state with a bounded working set, and event-time timers built on it.

A *case* is all the rows for one key, such as an order and its payments. Spark's state store
would have to retain every key indefinitely to drop a duplicate that arrives weeks later. Here a
batch processes only its own keys and the cases with pending timers. Everything else is kept in a
sorted, append-only history table, from which each batch reads only the part with its keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    greatest,
    lit,
    timestamp_micros,
)

from seatpost.functions.times import add_duration
from seatpost.operators.keyed import BatchKeys, lookup_join, union_by_name, anti_join
from seatpost.sources.store import Store, Table
from seatpost.sources.workspace import checkpointed
from seatpost.streaming.clock import EventTimeClock
from seatpost.streaming.job import Changes, StreamJob

OPEN_CASES = Table("open_cases")
CASE_HISTORY = "case_history"


@dataclass(frozen=True)
class CaseStore:
    """Case state persisted in a store. ``key`` must start with an integer column.

    A case is *open* while it has a pending timer, *parked* while only a new row can advance it,
    and *closed* once complete, after which only its key is retained as a tombstone.
    """

    store: Store
    key: Sequence[str]

    def gather(self, batch_df: DataFrame | None) -> DataFrame:
        """Return the distinct rows of all open cases and of any non-closed cases in the batch."""
        if CASE_HISTORY not in self.store:
            return batch_df.withColumn("_parked", lit(False))
        cases_df = self.store.read(OPEN_CASES.name)
        if batch_df is None:
            return cases_df
        history_df = self.store.read(
            CASE_HISTORY, BatchKeys(batch_df, self.key[0]).narrow
        )
        cases_df = union_by_name(batch_df, cases_df, history_df.where("NOT _closed"))
        cases_df = anti_join(cases_df, history_df.where("_closed"), self.key)
        is_parked = bool_or("_parked").eqNullSafe(True).alias("_parked")
        return checkpointed(
            cases_df.groupBy(cases_df.drop("_parked", "_closed").columns).agg(is_parked)
        )

    def settle(self, cases_df: DataFrame, statuses_df: DataFrame) -> Changes:
        """Build the writes that persist the rows from ``gather``, plus any added since.

        A case is closed if all its rows in ``statuses_df`` have ``closed`` true, open if any has
        it false, and parked if it has no status rows.
        """
        statuses_df = statuses_df.groupBy(*self.key).agg(
            bool_and("closed").alias("_closed")
        )
        is_closed = col("_closed")
        unresolved_df = checkpointed(
            lookup_join(cases_df, statuses_df, self.key).where("_closed IS NOT TRUE")
        )
        newly_parked_df = unresolved_df.where("_closed IS NULL AND _parked IS NOT TRUE")
        newly_parked_df = newly_parked_df.withColumns(
            {"_parked": lit(True), "_closed": lit(False)}
        )
        history_table = Table(
            CASE_HISTORY, tuple(self.key), tidy=self._without_closed_rows
        )
        return [
            OPEN_CASES.replace(unresolved_df.where(~is_closed).drop("_closed")),
            history_table.append(
                union_by_name(newly_parked_df, statuses_df.where(is_closed))
            ),
        ]

    def _without_closed_rows(self, history_df: DataFrame) -> DataFrame:
        tombstones_df = history_df.where("_closed")
        return tombstones_df.unionByName(
            anti_join(history_df.where("NOT _closed"), tombstones_df, self.key)
        )


def deadline_monitor(
    store: Store,
    events_df: DataFrame,
    time_column: str,
    aggregate_progress: Callable[..., DataFrame],
    find_missed_deadlines: Callable[[DataFrame, timedelta], DataFrame],
    timeout: timedelta,
    overdue_table: Table,
) -> StreamJob:
    """Append each case that misses its deadline to ``overdue_table`` exactly once.

    ``aggregate_progress`` summarizes the events of each started case and accepts extra aggregates.
    ``find_missed_deadlines`` selects cases not resolved in time and adds their ``deadline``.
    ``time_column`` advances the clock. A late-arriving case still gets a full ``timeout`` from its
    arrival, since the event that resolves it may be equally late.
    """
    case_store = CaseStore(store, overdue_table.key)

    def check_deadlines(batch_df: DataFrame | None, clock: EventTimeClock) -> Changes:
        cases_df = case_store.gather(batch_df)
        started_df = checkpointed(
            aggregate_progress(cases_df, arrived_at=F.min("arrived_at"))
        )
        is_overdue = clock.has_passed(
            greatest("deadline", add_duration("arrived_at", timeout))
        )
        unresolved_df = find_missed_deadlines(started_df, timeout).withColumn(
            "closed", is_overdue
        )
        statuses_df = union_by_name(
            started_df.withColumn("closed", lit(True)), unresolved_df
        )
        overdue_df = unresolved_df.where("closed").drop("closed", "arrived_at")
        return [
            overdue_table.append(overdue_df),
            *case_store.settle(cases_df, statuses_df),
        ]

    def process_batch(batch_df: DataFrame) -> Changes:
        previous_clock = EventTimeClock.of(store, time_column)
        clock = previous_clock.after(batch_df, time_column)
        arrived_at = lit(previous_clock.passed).cast("bigint")
        batch_df = batch_df.withColumn("arrived_at", timestamp_micros(arrived_at))
        return [*check_deadlines(batch_df, clock), *clock.marks]

    return StreamJob(
        store,
        events_df,
        process_batch,
        lambda: check_deadlines(None, EventTimeClock(time_column).ended()),
    )
