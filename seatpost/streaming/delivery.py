"""Streaming jobs for notification delivery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from seatpost.operators.delivery import attempts, campaigns, intake, journal, state
from seatpost.operators.delivery.policy import (
    ATTEMPT_KEY,
    DEFAULT_POLICY,
    RetryPolicy,
    channel_topic,
)
from seatpost.operators.delivery.preferences import get_settings_for_batch
from seatpost.operators.keyed import BatchKeys, union_by_name
from seatpost.sources import outputs
from seatpost.sources.store import Store, Table
from seatpost.sources.workspace import run_concurrently, checkpointed
from seatpost.streaming.cases import CASE_HISTORY, CaseStore, deadline_monitor
from seatpost.streaming.clock import EventTimeClock
from seatpost.streaming.job import Changes, StreamJob, deduplicate_against_seen

DECISIONS = Table("decisions", key=("notification_id",))
ANNOUNCEMENTS = Table("announcements", key=("notification_id",))
TIMEOUTS = Table("timeouts", key=ATTEMPT_KEY)
JOURNAL = Table("journal", key=("notification_id", "entry"))

_REPORT_COLUMNS = [*ATTEMPT_KEY, "seq", "ts", "result", "retryable"]

# Returns the current preference log. Called for every batch, so opt-outs apply immediately.
ReadPreferences = Callable[[], DataFrame]


def deduplicate_stream(
    store: Store,
    stream_df: DataFrame,
    table: Table,
    time_column: str,
    horizon: str | None = None,
) -> StreamJob:
    """Deduplicate a stream by the key of ``table`` and append the result to it.

    By default, keys are checked against the table, so no duplicates pass and no late rows are
    lost. A ``horizon`` such as ``"7 days"`` uses a watermark and Spark's state store instead of
    table lookups, so both guarantees hold only within that delay.
    """

    def process_batch(batch_df: DataFrame) -> Changes:
        return [
            table.append(
                batch_df
                if horizon
                else deduplicate_against_seen(store, table, batch_df)
            )
        ]

    if horizon:
        stream_df = stream_df.withWatermark(
            time_column, horizon
        ).dropDuplicatesWithinWatermark(list(table.key))
    return StreamJob(store, stream_df, process_batch)


def report_deduplicator(
    store: Store, results_df: DataFrame, horizon: str | None = None
) -> StreamJob:
    """Append one worker report per attempt to ``attempts``."""
    return deduplicate_stream(store, results_df, outputs.ATTEMPTS, "ts", horizon)


def campaign_deduplicator(
    store: Store, notifications_df: DataFrame, horizon: str | None = None
) -> StreamJob:
    """Append one marketing message per campaign and user to ``send_queue``."""
    requests_df = campaigns.filter_campaign_requests(notifications_df)
    return deduplicate_stream(
        store, requests_df, outputs.SEND_QUEUE, "received_at", horizon
    )


def notification_intake(
    store: Store, notifications_df: DataFrame, read_preferences: ReadPreferences
) -> StreamJob:
    """Screen each request once, record accepted ones as PENDING and enqueue their first task."""

    def process_batch(batch_df: DataFrame) -> Changes:
        new_requests_df = deduplicate_against_seen(store, DECISIONS, batch_df)
        screened_df = checkpointed(
            intake.screen_notifications(
                new_requests_df, get_settings_for_batch(batch_df, read_preferences())
            )
        )
        decisions_df = intake.build_intake_decisions(screened_df)
        tasks_df = state.build_first_tasks(decisions_df, "first_channel", "priority")
        invalid_df = screened_df.where(col("outcome") == "INVALID").select(
            batch_df.columns
        )
        return [
            DECISIONS.append(decisions_df),
            outputs.QUARANTINE.append(invalid_df),
            outputs.DELIVERY_STATE.append(state.build_initial_state(screened_df)),
            outputs.LANED_TASKS.append(outputs.with_priority_lane(tasks_df)),
        ]

    return StreamJob(store, notifications_df, process_batch)


def state_tracker(
    store: Store,
    results_df: DataFrame,
    planned_df: DataFrame,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> StreamJob:
    """Update ``delivery_state`` for the notifications in ``planned_df`` as reports arrive.

    Each delivery is appended once to ``announcements``, and each retry or failover task once to
    ``tasks``. On every startup, planned notifications missing from the table are backfilled,
    either as PENDING or with the state implied by reports that arrived before them.
    """
    case_store = CaseStore(store, ["notification_id"])
    state_table = outputs.DELIVERY_STATE

    def process_batch(batch_df: DataFrame) -> Changes:
        reports_df = case_store.gather(batch_df)
        candidates_df = BatchKeys(batch_df, "notification_id").narrow(planned_df)
        affected_df = candidates_df.join(reports_df, "notification_id", "left_semi")
        progress_df = state.aggregate_delivery_progress(reports_df)
        delivery_status_df = checkpointed(
            state.compute_delivery_status(affected_df, progress_df, policy)
        )
        delivered_df = state.delivery_state(
            delivery_status_df.where(col("state") == "DELIVERED")
        )
        after_failure_df = delivery_status_df.where(
            "state != 'PENDING' OR backoff_ms > 0"
        )
        case_statuses_df = delivered_df.withColumn("closed", lit(True))
        return [
            state_table.upsert(state.delivery_state(delivery_status_df)),
            ANNOUNCEMENTS.append(delivered_df),
            outputs.TASKS.add_new(state.build_next_commands(after_failure_df)),
            *case_store.settle(reports_df.dropna(subset="seq"), case_statuses_df),
        ]

    if CASE_HISTORY not in store:
        store.commit(state_table.add_new(state.build_initial_state(planned_df)))
    else:
        missing_df = store.unseen(
            state_table, state.build_initial_state(planned_df).select("notification_id")
        )
        store.commit(*process_batch(checkpointed(missing_df)))
    return StreamJob(store, results_df.select(_REPORT_COLUMNS), process_batch)


def timeout_monitor(
    store: Store,
    commands_df: DataFrame,
    results_df: DataFrame,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> StreamJob:
    """Append each task that has no report by its deadline to ``timeouts``.

    Only reports advance the clock, so report lag delays timeouts without causing false ones.
    """
    events_df = attempts.build_task_events(commands_df, results_df)
    find_timeouts = attempts.attempt_timeouts
    return deadline_monitor(
        store,
        events_df,
        "answered",
        attempts.task_times,
        find_timeouts,
        policy.timeout,
        TIMEOUTS,
    )


def orchestrator(
    store: Store,
    notifications_df: DataFrame,
    results_df: DataFrame,
    read_preferences: ReadPreferences,
    policy: RetryPolicy = DEFAULT_POLICY,
    live: bool = True,
) -> StreamJob:
    """Run the full delivery lifecycle: intake, dispatch, waiting, retry, failover and completion.

    Each batch recomputes the remaining schedule of every open notification. Entries are appended
    to ``journal`` when due, and task entries also to ``tasks``. Regardless of the order in which
    requests and reports arrive, no task is issued twice, and nothing more is emitted once a
    notification is declined or delivered.

    Only the report log's clock can time out a worker. If ``live`` is true, a timeout starts when
    its task was actually published, however late. Otherwise the logs are treated as a synchronized
    historical replay, and every task is considered published at its due time.
    """
    case_store = CaseStore(store, ["notification_id"])
    event = col("event")

    def advance_deliveries(
        cases_df: DataFrame,
        preferences_df: DataFrame,
        report_clock: EventTimeClock,
        request_clock: EventTimeClock,
    ) -> Changes:
        requests_df = cases_df.dropna(subset="received_at")
        reports_df = cases_df.dropna(subset="seq").select(_REPORT_COLUMNS)
        published_df = cases_df.dropna(subset="entry").select(
            *ATTEMPT_KEY, "entry", "published_at"
        )
        evidence_df = journal.aggregate_delivery_evidence(
            requests_df, reports_df, policy, published_df
        )

        now = (
            max({report_clock.now, request_clock.now} - {None}, default=None)
            if live
            else None
        )
        is_due = report_clock.has_passed("due_at") | event.isin("FIRST_TRY", "DECLINED")
        if now is not None:
            is_follow_up_due = event.isin("RETRY", "FAILOVER") & (
                unix_micros("due_at") <= now
            )
            is_due |= is_follow_up_due | (event == "DELIVERED")
        settings = get_settings_for_batch(requests_df, preferences_df)
        schedule_df = checkpointed(
            journal.build_delivery_journal(evidence_df, settings, policy, now)
        )

        due_entries_df = schedule_df.where(is_due)
        tasks_df = due_entries_df.where(event.isin(*journal.TASK_EVENTS)).select(
            *ATTEMPT_KEY,
            channel_topic(col("channel")).alias("topic"),
            "due_at",
            "priority"
        )
        newly_published_df = due_entries_df.select(
            *ATTEMPT_KEY, "entry", lit(now).cast("bigint").alias("published_at")
        )
        case_statuses_df = schedule_df.where(
            ~is_due | event.isin("DECLINED", "DELIVERED")
        ).withColumn("closed", is_due)
        return [
            JOURNAL.append(due_entries_df),
            outputs.LANED_TASKS.append(outputs.with_priority_lane(tasks_df)),
            *case_store.settle(
                union_by_name(cases_df, newly_published_df), case_statuses_df
            ),
        ]

    def process_batch(batch_df: DataFrame) -> Changes:
        cases_df, preferences_df, report_clock, request_clock = run_concurrently(
            store.spark,
            lambda: case_store.gather(batch_df),
            read_preferences,
            lambda: EventTimeClock.of(store, "ts").after(batch_df, "ts"),
            lambda: EventTimeClock.of(store, "received_at").after(
                batch_df, "received_at"
            ),
        )
        return [
            *advance_deliveries(cases_df, preferences_df, report_clock, request_clock),
            *report_clock.marks,
            *request_clock.marks,
        ]

    def flush() -> Changes:
        clocks = EventTimeClock.of(store, "ts").ended(), EventTimeClock.of(
            store, "received_at"
        )
        return advance_deliveries(case_store.gather(None), read_preferences(), *clocks)

    events_df = union_by_name(
        notifications_df.select(*intake.REQUEST_COLUMNS, "received_at"),
        results_df.select(_REPORT_COLUMNS),
    )
    return StreamJob(
        store, journal.with_null_release_columns(events_df), process_batch, flush
    )
