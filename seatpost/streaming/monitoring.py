"""Streaming metrics and alerts over event-time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from seatpost.functions.times import HOUR, MINUTE, period_start, add_duration
from seatpost.operators.delivery.outages import (
    ALERT_SLIDE,
    ALERT_WINDOW,
    find_failing_windows,
)
from seatpost.operators.keyed import lookup_join, union_by_name, anti_join
from seatpost.sources.store import Store, Table, Write
from seatpost.sources.workspace import checkpointed
from seatpost.streaming.clock import EventTimeClock
from seatpost.streaming.job import Changes, StreamJob, deduplicate_against_seen

THROUGHPUT = Table("throughput", key=("window_start", "kind"))
COUNTED_REQUESTS = Table("counted_requests", key=("notification_id",))

ALERTS = Table("alerts", key=("window_start", "provider"))
SEEN_REPORTS = Table("seen_reports", key=("seq",))
RECENT_REPORTS = Table("recent_reports")
LATE_REPORTS = Table("late_reports", key=("seq",))

# How long an alert window stays open after its end to accept late-arriving reports.
ALLOWED_LATENESS = HOUR


def throughput_monitor(
    store: Store, notifications: DataFrame, window_duration: timedelta = MINUTE
) -> StreamJob:
    """Build a job that upserts distinct request counts per kind and window into ``throughput``.

    Windows never close: each request is counted once in its window, however late it arrives.
    """

    def read_existing_counts(windows: DataFrame) -> DataFrame:
        start_micros = unix_micros("window_start")
        bounds_micros = windows.agg(F.min(start_micros), F.max(start_micros)).first()
        bounds = [
            timestamp_micros(lit(bound).cast("bigint")) for bound in bounds_micros
        ]
        in_range = col("window_start").between(*bounds)
        stored_counts = store.read(THROUGHPUT.name, lambda df: df.where(in_range))
        return lookup_join(
            stored_counts,
            windows.distinct(),
            THROUGHPUT.key,
            "left_semi",
            match_nulls=True,
        )

    def process_batch(batch: DataFrame) -> Changes:
        new_requests = checkpointed(
            deduplicate_against_seen(store, COUNTED_REQUESTS, batch)
        )
        counts = new_requests.select(
            period_start("received_at", window_duration).alias("window_start"),
            "kind",
            lit(1).alias("requests"),
            (~col("accepted")).cast("int").alias("refused"),
        )
        if THROUGHPUT.name in store:
            counts = union_by_name(
                counts, read_existing_counts(counts.select(*THROUGHPUT.key))
            )
        totals = [F.sum(name).alias(name) for name in ("requests", "refused")]
        counts = counts.groupBy(*THROUGHPUT.key).agg(*totals)
        rate = col("requests") / window_duration.total_seconds()
        return [
            THROUGHPUT.upsert(counts.withColumn("per_second", rate)),
            COUNTED_REQUESTS.append(new_requests.select(*COUNTED_REQUESTS.key)),
        ]

    requests = notifications.select(
        "notification_id", "received_at", "kind", "accepted"
    )
    return StreamJob(store, requests, process_batch)


def provider_monitor(
    store: Store, results: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> StreamJob:
    """Build a job that appends each window from ``find_failing_windows`` to ``alerts`` once.

    A window is finalized ``lateness`` after its end, and its alert is never updated. A report
    that arrives after one of its windows is finalized still counts in those that remain open,
    and is recorded in ``late_reports``.
    """

    def is_finalized(clock: EventTimeClock, window_start: Column | str) -> Column:
        return clock.has_passed(add_duration(window_start, ALERT_WINDOW + lateness))

    def append_new_alerts(reports: DataFrame, clock: EventTimeClock) -> Write:
        was_open = ~is_finalized(EventTimeClock.of(store, "ts"), "window_start")
        alerts = find_failing_windows(reports).where(
            was_open & is_finalized(clock, "window_start")
        )
        if ALERTS.name in store:
            alerts = anti_join(
                alerts, store.read(ALERTS.name).where(was_open), ALERTS.key
            )
        return ALERTS.append(alerts)

    def process_batch(batch: DataFrame) -> Changes:
        reports = new_reports = checkpointed(
            deduplicate_against_seen(store, SEEN_REPORTS, batch)
        )
        if RECENT_REPORTS.name in store:
            reports = union_by_name(new_reports, store.read(RECENT_REPORTS.name))
        previous_clock = EventTimeClock.of(store, "ts")
        last_window_start = period_start("ts", ALERT_SLIDE)
        first_window_start = add_duration(last_window_start, ALERT_SLIDE - ALERT_WINDOW)
        clock = previous_clock.after(new_reports, "ts")
        return [
            append_new_alerts(reports, clock),
            RECENT_REPORTS.replace(
                reports.where(~is_finalized(clock, last_window_start))
            ),
            LATE_REPORTS.append(
                new_reports.where(is_finalized(previous_clock, first_window_start))
            ),
            SEEN_REPORTS.append(new_reports.select(*SEEN_REPORTS.key)),
            *clock.marks,
        ]

    def flush_open_windows() -> Changes:
        return [
            append_new_alerts(
                store.read(RECENT_REPORTS.name), EventTimeClock("ts").ended()
            )
        ]

    return StreamJob(
        store, results.dropna(subset="provider"), process_batch, flush_open_windows
    )
