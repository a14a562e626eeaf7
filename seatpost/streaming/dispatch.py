"""Dispatch first-attempt tasks subject to per-sender quotas and the SMS rate limit."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, unix_micros, when

from seatpost.functions.times import MINUTE, to_micros
from seatpost.operators.delivery import intake, state, traffic
from seatpost.operators.delivery.policy import priority
from seatpost.operators.delivery.preferences import get_settings_for_batch
from seatpost.operators.keyed import lookup_join, union_by_name
from seatpost.sources import outputs
from seatpost.sources.store import CommitMarker, Store, Table
from seatpost.sources.workspace import checkpointed
from seatpost.streaming.clock import EventTimeClock
from seatpost.streaming.delivery import ReadPreferences
from seatpost.streaming.job import Changes, StreamJob, deduplicate_against_seen

SEEN_REQUESTS = Table("seen_requests", key=("notification_id",))
USED_QUOTAS = Table("used_quotas", key=("sender", "kind"))
WAITING_MESSAGES = Table("waiting_messages")
DISPATCHED = Table("dispatched", key=("notification_id",))

_TIME_COLUMN = "received_at"
_SMS_FREE_AT_MARKER = "sms_line_free_at"


def dispatcher(
    store: Store,
    notifications_df: DataFrame,
    read_preferences: ReadPreferences,
    quotas: Mapping[str, int],
    sms_interval: timedelta,
) -> StreamJob:
    """Defer messages over a sender's per-kind, per-minute ``quotas`` and rate-limit all SMS.

    Throttled messages are never dropped. A message stays in the store until the request clock
    passes its send time, so a higher-priority SMS arriving in the meantime can still go first.
    Late requests queue behind the sender's existing messages. Future-dated requests consume no
    quota until the clock reaches them.
    """

    def build_messages(requests_df: DataFrame) -> DataFrame:
        screened_df = intake.screen_notifications(
            requests_df, get_settings_for_batch(requests_df, read_preferences())
        )
        return screened_df.where(col("outcome") == "PENDING").select(
            "notification_id",
            "sender",
            "kind",
            _TIME_COLUMN,
            priority(col("kind")).alias("priority"),
            get("plan", 0).alias("first_channel"),
            when(~col("kind").isin(*quotas), col(_TIME_COLUMN)).alias("admitted_at"),
        )

    def apply_quotas(messages_df: DataFrame, is_eligible: Column) -> DataFrame:
        needs_slot = col("admitted_at").isNull() & is_eligible
        if USED_QUOTAS.name in store:
            candidates_df = lookup_join(
                messages_df.where(needs_slot),
                store.read(USED_QUOTAS.name),
                USED_QUOTAS.key,
            )
        else:
            candidates_df = messages_df.where(needs_slot).withColumn(
                "last_slot", lit(None).cast("bigint")
            )
        admitted_df = traffic.defer_over_quota(candidates_df, quotas, MINUTE).drop(
            "last_slot"
        )
        return checkpointed(union_by_name(messages_df.where(~needs_slot), admitted_df))

    def dispatch_messages(
        messages_df: DataFrame, clock: EventTimeClock, is_eligible: Column
    ) -> Changes:
        with_slots_df = apply_quotas(messages_df, is_eligible)
        slots_by_quota_key = with_slots_df.dropna(subset="slot").groupBy(
            *USED_QUOTAS.key
        )
        messages_df = with_slots_df.drop("slot")

        is_queued_sms = (col("first_channel") == "sms") & col("admitted_at").isNotNull()
        lower_bounds = {
            store.marks.get(_SMS_FREE_AT_MARKER),
            EventTimeClock.of(store, _TIME_COLUMN).passed,
        } - {None}
        sms_free_at = max(lower_bounds, default=None)
        scheduled_sms_df = traffic.schedule_by_priority(
            messages_df.where(is_queued_sms), sms_interval, sms_free_at
        )
        scheduled_df = union_by_name(
            messages_df.where(~is_queued_sms).withColumn("send_at", col("admitted_at")),
            scheduled_sms_df,
        )

        is_due = clock.has_passed("send_at") | (
            ~is_queued_sms & col("send_at").eqNullSafe(col(_TIME_COLUMN))
        )
        next_send_at = F.max(unix_micros("send_at")) + to_micros(sms_interval)
        sms_free_at = (
            scheduled_sms_df.where(is_due)
            .agg(coalesce(next_send_at, lit(sms_free_at)))
            .first()[0]
        )
        dispatched_df = scheduled_df.where(is_due).drop("sender", "kind", _TIME_COLUMN)
        tasks_df = state.build_first_tasks(
            dispatched_df, "first_channel", "priority", "send_at"
        )
        return [
            DISPATCHED.append(dispatched_df),
            outputs.LANED_TASKS.append(outputs.with_priority_lane(tasks_df)),
            WAITING_MESSAGES.replace(scheduled_df.where(~is_due).drop("send_at")),
            USED_QUOTAS.upsert(
                slots_by_quota_key.agg(F.max("slot").alias("last_slot"))
            ),
            CommitMarker(_SMS_FREE_AT_MARKER, sms_free_at),
        ]

    def process_batch(batch_df: DataFrame) -> Changes:
        new_requests_df = checkpointed(
            deduplicate_against_seen(store, SEEN_REQUESTS, batch_df)
        )
        clock = EventTimeClock.of(store, _TIME_COLUMN).after(
            new_requests_df, _TIME_COLUMN
        )
        messages_df = build_messages(new_requests_df)
        if WAITING_MESSAGES.name in store:
            messages_df = union_by_name(messages_df, store.read(WAITING_MESSAGES.name))
        is_eligible = unix_micros(_TIME_COLUMN) <= lit(clock.now)
        seen_keys_write = SEEN_REQUESTS.append(
            new_requests_df.select(*SEEN_REQUESTS.key)
        )
        return [
            *dispatch_messages(checkpointed(messages_df), clock, is_eligible),
            seen_keys_write,
            *clock.marks,
        ]

    def flush() -> Changes:
        return dispatch_messages(
            store.read(WAITING_MESSAGES.name),
            EventTimeClock(_TIME_COLUMN).ended(),
            lit(True),
        )

    return StreamJob(
        store,
        notifications_df.select(*intake.REQUEST_COLUMNS, "sender", _TIME_COLUMN),
        process_batch,
        flush,
    )
