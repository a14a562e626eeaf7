"""Delivery timelines: tasks, timeouts, retries, failovers and terminal events.

A notification has at most one task per channel and allowed attempt, so its state fits in one
fixed-size row and its whole timeline is an expression over that row. Each entry depends only on
reports received by its due time. The same code can therefore replay a complete log and drive
the live orchestrator, which releases entries as they become due.
The large expressions are cached per policy because every micro-batch reuses them.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    flatten,
    greatest,
    inline_outer,
    lit,
    max_by,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    upper,
    when,
)

from seatpost.functions.codes import translate
from seatpost.functions.times import to_micros
from seatpost.operators.delivery.intake import REQUEST_COLUMNS, screen_notifications
from seatpost.operators.delivery.policy import (
    CHANNELS,
    DEFAULT_POLICY,
    RetryPolicy,
    failed,
    is_permanent_failure,
    priority,
    is_success,
)
from seatpost.operators.keyed import union_by_name

TASK_EVENTS = ("FIRST_TRY", "RETRY", "FAILOVER", "TIMEOUT_FAILOVER")

_TERMINAL_EVENTS = ("DECLINED", "EXHAUSTED", "DELIVERED")
_ENTRY_SCHEMA = "struct<at: bigint, event: string, state: string, channel: string, attempt_num: int>"


def with_null_release_columns(events: DataFrame) -> DataFrame:
    """Add the released-entry columns to request and report events as typed nulls."""
    dtypes = {"entry": "string", "published_at": "bigint"}
    return events.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


def aggregate_delivery_evidence(
    notifications: DataFrame,
    results: DataFrame,
    policy: RetryPolicy = DEFAULT_POLICY,
    released: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each notification's request, earliest success and per-attempt failure times.

    Duplicate rows do not affect the result. Times are in microseconds. ``released`` contains the
    journal entries already emitted, with their ``published_at`` time where applicable.
    """
    requests = notifications.select(
        "notification_id",
        struct(*REQUEST_COLUMNS[1:]).alias("request"),
        col("received_at").alias("ts"),
    )
    events = union_by_name(requests, results)
    events = (
        with_null_release_columns(events)
        if released is None
        else union_by_name(events, released)
    )
    return events.groupBy("notification_id").agg(*_evidence_aggregates(policy))


@cache
def _evidence_aggregates(policy: RetryPolicy) -> tuple[Column, ...]:
    ts_micros = unix_micros("ts")

    def aggregate_attempt_times(channel: str) -> Column:
        times = []
        for attempt_num in range(1, policy.max_attempts + 1):
            matches_attempt = (col("channel") == channel) & (
                col("attempt_num") == attempt_num
            )
            times.append(
                struct(
                    lit(channel).alias("channel"),
                    lit(attempt_num).alias("attempt_num"),
                    F.min(when(matches_attempt & failed(), ts_micros)).alias(
                        "failed_at"
                    ),
                    F.min(
                        when(matches_attempt & is_permanent_failure(), ts_micros)
                    ).alias("given_up_at"),
                    F.min(when(matches_attempt, col("published_at"))).alias(
                        "published_at"
                    ),
                )
            )
        return array(*times).alias(channel)

    success = struct(ts_micros.alias("at"), "seq", "channel", "attempt_num")
    return (
        F.min("request").alias("request"),
        F.min(when(col("request").isNotNull(), ts_micros)).alias("received"),
        F.min(when(is_success(), success)).alias("success"),
        collect_set("entry").alias("released"),
        *map(aggregate_attempt_times, CHANNELS),
    )


def build_delivery_journal(
    evidence: DataFrame,
    settings: DataFrame,
    policy: RetryPolicy = DEFAULT_POLICY,
    now: int | None = None,
) -> DataFrame:
    """Return each notification's unreleased journal entries, assuming no more reports arrive.

    A notification rejected at intake has a single DECLINED event. All others have tasks
    (``TASK_EVENTS``) until DELIVERED or EXHAUSTED; a late success adds DELIVERED after EXHAUSTED.
    A retryable failure within the timeout is retried after a backoff. A permanent failure, a
    failure of the last allowed attempt or a timeout fails over to the next planned channel.

    ``step`` orders a notification's entries. ``entry`` is a stable identifier, such as ``push 2``
    or ``DELIVERED``, that is unaffected by later reports or settings changes.

    If ``now`` is given, tasks are published no earlier than that time. Timeouts then run from the
    actual publish time, and retries and failovers are dropped for already delivered notifications.
    """
    now_col = lit(now).cast("bigint").alias("now")
    requests = evidence.dropna(subset="received").select("*", "request.*", now_col)
    declined = array(_build_entry(col("received"), "DECLINED", col("outcome")))
    entries = when(
        col("outcome") == "PENDING", _build_delivery_timeline(policy)
    ).otherwise(declined)
    screened = screen_notifications(requests, settings)
    passthrough_columns = ["notification_id", "kind", "plan", "success", "released"]
    exploded = screened.select(*passthrough_columns, inline_outer(entries))
    max_task_steps = len(CHANNELS) * policy.max_attempts
    channel_index = array_position("plan", col("channel")) - 1
    step = translate(
        col("event"),
        {
            event: max_task_steps + offset
            for offset, event in enumerate(_TERMINAL_EVENTS, 1)
        },
    ).otherwise(channel_index * policy.max_attempts + col("attempt_num"))
    task_name = when(step <= max_task_steps, concat_ws(" ", "channel", "attempt_num"))
    entry = coalesce(task_name, "event")
    event = col("event")
    is_required = (event == "DELIVERED") | ~array_contains("released", "EXHAUSTED")
    if now is not None:
        is_required &= col("success").isNull() | event.isin(
            "FIRST_TRY", "DECLINED", "DELIVERED"
        )
    return exploded.where(is_required & ~array_contains("released", entry)).select(
        "notification_id",
        step.cast("int").alias("step"),
        entry.alias("entry"),
        timestamp_micros("at").alias("due_at"),
        "event",
        "state",
        "channel",
        "attempt_num",
        priority(col("kind")).alias("priority"),
    )


def summarize_journal(journal: DataFrame) -> DataFrame:
    """Return each notification's latest state with its task, retry and failover counts."""
    event = col("event")
    return journal.groupBy("notification_id").agg(
        max_by("state", "step").alias("state"),
        max_by("channel", "step").alias("channel"),
        count_if(event.isin(*TASK_EVENTS)).alias("tasks"),
        count_if(event == "RETRY").alias("retries"),
        count_if(event == "FAILOVER").alias("failovers"),
        count_if(event == "TIMEOUT_FAILOVER").alias("timeout_failovers"),
        F.min("due_at").alias("received_at"),
        F.max("due_at").alias("settled_at"),
    )


def _build_entry(
    due_at: Column,
    event: Column | str,
    state: Column | str,
    channel: Column | None = None,
    attempt_num: Column | None = None,
) -> Column:
    return struct(*map(lit, (due_at, event, state, channel, attempt_num))).cast(
        _ENTRY_SCHEMA
    )


@cache
def _build_delivery_timeline(policy: RetryPolicy) -> Column:
    """Fold the plan's possible attempts into journal entries, skipping any the reports rule out."""
    attempts_by_channel = {name: col(name) for name in CHANNELS}
    attempts = flatten(
        transform("plan", lambda name: translate(name, attempts_by_channel))
    )
    success = col("success")

    def is_undelivered_at(entry: Column) -> Column:
        return success.isNull() | (entry["at"] < success["at"])

    def build_accumulator(entries: Column, next_task: Column) -> Column:
        return struct(entries.alias("entries"), next_task.alias("upcoming"))

    def merge_attempt(acc: Column, attempt: Column) -> Column:
        task = acc["upcoming"]
        attempt_num = attempt["attempt_num"]
        published_at = coalesce(attempt["published_at"], "now")
        deadline = greatest(task["at"], published_at) + to_micros(policy.timeout)
        failure_known_at = greatest(attempt["failed_at"], task["at"])
        failed_by_deadline = attempt["failed_at"] <= deadline
        is_retryable = attempt["given_up_at"].isNull() | (
            attempt["given_up_at"] > failure_known_at
        )
        retry_at = (
            failure_known_at + policy.backoff_ms(attempt_num).cast("bigint") * 1000
        )
        failed_state = concat(upper(attempt["channel"]), lit("_FAILED"))
        next_task = (
            when(
                failed_by_deadline & is_retryable & (attempt_num < policy.max_attempts),
                _build_entry(
                    retry_at, "RETRY", task["state"], attempt_num=attempt_num + 1
                ),
            )
            .when(
                failed_by_deadline,
                _build_entry(
                    failure_known_at, "FAILOVER", failed_state, attempt_num=lit(1)
                ),
            )
            .otherwise(
                _build_entry(
                    deadline, "TIMEOUT_FAILOVER", failed_state, attempt_num=lit(1)
                )
            )
        )
        entries = array_append(
            acc["entries"], task.withField("channel", attempt["channel"])
        )
        is_required = is_undelivered_at(task) | (task["event"] == "FIRST_TRY")
        is_next = is_required & (attempt_num == task["attempt_num"])
        return when(is_next, build_accumulator(entries, next_task)).otherwise(acc)

    def append_terminal_entries(acc: Column) -> Column:
        exhausted = _build_entry(acc["upcoming"]["at"], "EXHAUSTED", "EXHAUSTED")
        delivered_at = greatest(success["at"], "received")
        delivered = _build_entry(
            delivered_at,
            "DELIVERED",
            "DELIVERED",
            success["channel"],
            success["attempt_num"],
        )
        terminal_entries = when(is_undelivered_at(acc["upcoming"]), exhausted), when(
            success.isNotNull(), delivered
        )
        return concat(acc["entries"], array_compact(array(*terminal_entries)))

    first_task = _build_entry(
        col("received"), "FIRST_TRY", "PENDING", attempt_num=lit(1)
    )
    initial_acc = build_accumulator(array().cast(f"array<{_ENTRY_SCHEMA}>"), first_task)
    return aggregate(attempts, initial_acc, merge_attempt, append_terminal_entries)
