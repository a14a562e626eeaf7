"""Batch jobs for filtering, routing and scheduling notifications.

Task and message writes are idempotent: only new keys are inserted, so rerunning a job with the
same ``out_dir`` publishes no duplicates.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seatpost.functions.times import MINUTE, SECOND
from seatpost.operators.delivery import (
    attempts,
    campaigns,
    intake,
    journal,
    outages,
    state,
    traffic,
)
from seatpost.operators.delivery.preferences import (
    get_current_settings,
    get_newer_settings,
)
from seatpost.plans import DEFAULT_AS_OF
from seatpost.plans.delivery.inputs import read_planned, read_settings
from seatpost.sources import outputs
from seatpost.sources.store import Store, Table
from seatpost.sources.tables import read_table, read_tables
from seatpost.sources.workspace import checkpointed
from seatpost.streaming.job import Changes
from seatpost.streaming.runner import DEFAULT_BATCHES, catch_up

SETTINGS = Table("settings", key=("user_id",))
PILOT_NOTIFICATIONS = Table("pilot_notifications", key=("notification_id",))
CAMPAIGN_QUEUES = replace(
    outputs.SEND_QUEUE, partition_by=("campaign_id",), cluster_by=("user_id",)
)


def merge_preferences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert current user settings; late-arriving changes never overwrite newer ones."""
    store = Store(spark, out_dir)

    def merge_batch(batch_df: DataFrame) -> Changes:
        if SETTINGS.name not in store:
            return [SETTINGS.replace(get_current_settings(batch_df))]
        return [
            SETTINGS.upsert(get_newer_settings(batch_df, store.read(SETTINGS.name)))
        ]

    catch_up(
        store, read_table(spark, data_dir, "preference_changes"), merge_batch, batches
    )
    return store.read(SETTINGS.name)


def apply_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out notifications of a kind the user has opted out of."""
    notifications = read_table(spark, data_dir, "notifications")
    return intake.apply_opt_outs(notifications, read_settings(spark, data_dir))


def channel_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each notification's allowed channels by user settings and cost."""
    return intake.explode_channel_plan(read_planned(spark, data_dir))


def route_around_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Issue each first task on a planned channel whose primary provider has no active alert."""
    notifications, results = read_tables(
        spark, data_dir, "notifications", "delivery_results"
    )
    settings = read_settings(spark, data_dir)
    outages_df = outages.find_channel_outages(results)
    routed_df = checkpointed(
        outages.route_around_outages(notifications, settings, outages_df)
    )
    tasks = state.build_first_tasks(routed_df, "channel", "routing", "down_provider")
    Store(spark, out_dir).commit(outputs.TASKS.add_new(tasks))
    return routed_df


def dedup_attempts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store reports deduplicated by attempt and return them with their report counts."""
    deduped_df = checkpointed(
        attempts.dedup_attempts(read_table(spark, data_dir, "delivery_results"))
    )
    Store(spark, out_dir).commit(
        outputs.ATTEMPTS.add_new(deduped_df.drop("reports", "conflicting"))
    )
    return deduped_df


def first_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each notification's first successful delivery and count duplicate successes."""
    return attempts.summarize_successes(read_table(spark, data_dir, "delivery_results"))


def delivery_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every notification's delivery state from its channel plan and all its reports."""
    store = Store(spark, out_dir)
    table = outputs.DELIVERY_STATE
    store.commit(
        table.replace(state.delivery_state(_read_delivery_status(spark, data_dir)))
    )
    return store.read(table.name)


def next_commands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Issue the next task for each undelivered notification: first attempt, retry or failover."""
    tasks = checkpointed(
        state.build_next_commands(_read_delivery_status(spark, data_dir))
    )
    Store(spark, out_dir).commit(outputs.TASKS.add_new(tasks))
    return tasks


def failover_on_timeout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fail over to the next channel for notifications whose latest task timed out."""
    log_dfs = read_tables(spark, data_dir, "delivery_commands", "delivery_results")
    timed_out_df = checkpointed(
        state.failover_on_timeout(read_planned(spark, data_dir), *log_dfs, as_of)
    )
    Store(spark, out_dir).commit(
        outputs.TASKS.add_new(state.build_first_tasks(timed_out_df, "next_channel"))
    )
    return timed_out_df


def delivery_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs to derive all tasks, timeouts and final outcomes under the retry policy."""
    log_dfs = read_tables(spark, data_dir, "notifications", "delivery_results")
    evidence = journal.aggregate_delivery_evidence(*log_dfs)
    return journal.build_delivery_journal(evidence, read_settings(spark, data_dir))


def campaign_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enqueue pending marketing messages, deduplicated by user and campaign."""
    notifications, results = read_tables(
        spark, data_dir, "notifications", "delivery_results"
    )
    settings = read_settings(spark, data_dir)
    due_messages = checkpointed(
        campaigns.get_due_messages(notifications, settings, results)
    )
    Store(spark, out_dir).commit(CAMPAIGN_QUEUES.add_new(due_messages))
    return due_messages


def apply_rate_limits(
    spark: SparkSession,
    data_dir: str,
    service_quota: int = 100,
    marketing_quota: int = 20,
) -> DataFrame:
    """Assign priorities and flag messages that exceed their sender's per-minute quota."""
    quotas = {"service": service_quota, "marketing": marketing_quota}
    return traffic.apply_rate_limits(
        read_table(spark, data_dir, "notifications"), quotas, MINUTE
    )


def shape_sms_traffic(
    spark: SparkSession, data_dir: str, per_second: float = 1.0
) -> DataFrame:
    """Schedule SMS tasks within the channel's rate limit; bursts are delayed, never dropped."""
    commands = read_table(spark, data_dir, "delivery_commands")
    return traffic.shape_traffic(commands, "sms", spacing=SECOND / per_second)


def pilot_traffic_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, share: float = 0.05
) -> DataFrame:
    """Deterministically sample users for a pilot rollout and store their notifications."""
    notifications = read_table(spark, data_dir, "notifications")
    pilot_df = notifications.where(traffic.in_pilot(col("user_id"), share)).distinct()
    Store(spark, out_dir).commit(PILOT_NOTIFICATIONS.replace(pilot_df))
    return traffic.assign_pilot_users(notifications, share)


def _read_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    progress = state.aggregate_delivery_progress(
        read_table(spark, data_dir, "delivery_results")
    )
    return state.compute_delivery_status(read_planned(spark, data_dir), progress)
