"""Delivery state tracking, retries and channel failover."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    get,
    lit,
    min_by,
    size,
    struct,
    upper,
    when,
    zeroifnull,
)

from seatpost.functions.codes import translate
from seatpost.functions.times import add_duration
from seatpost.operators.delivery.policy import (
    ATTEMPT_KEY,
    CHANNELS,
    DEFAULT_POLICY,
    RetryPolicy,
    failed,
    is_permanent_failure,
    is_success,
    channel_topic,
)
from seatpost.operators.keyed import last_per_key


def aggregate_delivery_progress(results: DataFrame) -> DataFrame:
    """Aggregate worker reports into one fixed-size row per notification.

    ``delivered_by`` is the channel of the first logged success. Each channel has a struct column
    with its count of distinct ``failures``, whether any was ``permanent``, and the
    ``last_attempt`` that failed.
    """
    outcomes = results.select(
        *ATTEMPT_KEY,
        failed().alias("failed"),
        is_permanent_failure().alias("permanent"),
        when(is_success(), col("seq")).alias("success_seq"),
    )

    def aggregate_failures(channel: str) -> Column:
        is_failure = col("failed") & (col("channel") == channel)
        return struct(
            count_if(is_failure).alias("failures"),
            bool_or(is_failure & col("permanent")).alias("permanent"),
            F.max(when(is_failure, col("attempt_num"))).alias("last_attempt"),
        ).alias(channel)

    delivered_by = min_by("channel", "success_seq").alias("delivered_by")
    return (
        outcomes.distinct()
        .groupBy("notification_id")
        .agg(delivered_by, *map(aggregate_failures, CHANNELS))
    )


def compute_delivery_status(
    planned: DataFrame, progress: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each planned notification's ``state`` and its successful or next channel.

    A channel is exhausted after a permanent failure or ``max_attempts`` failures. Any success
    counts as a delivery, even if it is late or on an unplanned channel. While delivery is still
    in progress, ``attempt_num`` and ``backoff_ms`` describe the next attempt.
    """
    exhausted_channels = [
        when(
            col(name)["permanent"] | (col(name)["failures"] >= policy.max_attempts),
            name,
        )
        for name in CHANNELS
    ]
    is_delivered = col("delivered_by").isNotNull()
    next_channel = col("upcoming")
    deliveries = (
        planned.where(size("plan") > 0)
        .join(progress, "notification_id", "left")
        .withColumn("upcoming", get(array_except("plan", array(exhausted_channels)), 0))
        .withColumn("turn", array_position("plan", next_channel).cast("int"))
        .withColumn(
            "tried", translate(next_channel, {name: col(name) for name in CHANNELS})
        )
    )
    state = (
        when(is_delivered, "DELIVERED")
        .when(next_channel.isNull(), "EXHAUSTED")
        .when(col("turn") == 1, "PENDING")
        .otherwise(concat(upper(element_at("plan", col("turn") - 1)), lit("_FAILED")))
    )
    in_progress = ~is_delivered & next_channel.isNotNull()
    return deliveries.select(
        "notification_id",
        state.alias("state"),
        coalesce("delivered_by", next_channel).alias("channel"),
        when(in_progress, zeroifnull("tried.last_attempt").cast("bigint") + 1).alias(
            "attempt_num"
        ),
        when(in_progress, policy.backoff_ms(col("tried.failures"))).alias("backoff_ms"),
    )


def build_initial_state(planned: DataFrame) -> DataFrame:
    """Build the initial state table rows: PENDING on the first planned channel."""
    first_channel = get("plan", 0).alias("channel")
    pending = planned.where(size("plan") > 0)
    return pending.select(
        "notification_id", lit("PENDING").alias("state"), first_channel
    )


def delivery_state(delivery_status: DataFrame) -> DataFrame:
    """Select the state table columns from the output of ``compute_delivery_status``."""
    return delivery_status.select("notification_id", "state", "channel")


def build_next_commands(delivery_status: DataFrame) -> DataFrame:
    """Build the next task for each delivery in progress: a first attempt, retry or failover."""
    return delivery_status.dropna(subset="attempt_num").select(
        "notification_id",
        "channel",
        channel_topic(col("channel")).alias("topic"),
        "attempt_num",
        "backoff_ms",
    )


def failover_on_timeout(
    planned: DataFrame,
    commands: DataFrame,
    results: DataFrame,
    as_of: datetime,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find undelivered notifications whose latest task timed out by ``as_of`` with no report.

    ``next_channel`` is the first planned channel with no issued command, or null if none remains.
    """
    known_channel = when(col("channel").isin(*CHANNELS), col("channel"))
    latest_commands = last_per_key(
        commands,
        ["notification_id"],
        ["ts", "attempt_num", "channel"],
        commanded=collect_set(known_channel),
    ).withColumn("timed_out_at", add_duration("ts", policy.timeout))
    delivered_ids = results.where(is_success()).select("notification_id").distinct()
    timed_out = (
        latest_commands.where(col("timed_out_at") <= lit(as_of))
        .join(delivered_ids, "notification_id", "left_anti")
        .join(planned, "notification_id")
        .join(results.select(*ATTEMPT_KEY).distinct(), list(ATTEMPT_KEY), "left_anti")
    )
    return timed_out.select(
        "notification_id",
        col("channel").alias("silent_channel"),
        "timed_out_at",
        get(array_except("plan", "commanded"), 0).alias("next_channel"),
    )


def build_first_tasks(
    df: DataFrame, channel_col: str, *passthrough_cols: str
) -> DataFrame:
    """Build a first-attempt task for each row with a non-null channel in ``channel_col``."""
    return df.dropna(subset=channel_col).select(
        "notification_id",
        col(channel_col).alias("channel"),
        channel_topic(col(channel_col)).alias("topic"),
        lit(1).cast("bigint").alias("attempt_num"),
        lit(0).alias("backoff_ms"),
        *passthrough_cols,
    )
