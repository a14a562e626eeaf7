"""Detect provider outages and route first attempts around them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    struct,
    when,
)

from seatpost.functions.codes import translate
from seatpost.functions.times import HOUR, period_start, add_duration
from seatpost.operators.delivery.intake import REQUEST_COLUMNS, screen_notifications
from seatpost.operators.delivery.policy import ATTEMPT_KEY, CHANNELS, is_success
from seatpost.operators.keyed import lookup_join

# Alerts use a 1-hour window sliding every 15 minutes and fire when both thresholds are reached.
ALERT_WINDOW = HOUR
ALERT_SLIDE = timedelta(minutes=15)
ALERT_MIN_ATTEMPTS = 5
ALERT_FAILURE_SHARE = 0.5


def _count_attempts_per_window(results: DataFrame) -> DataFrame:
    """Count total and unsuccessful attempts per sliding window, provider and channel."""
    slide_start = period_start("ts", ALERT_SLIDE)
    window_starts = [
        add_duration(slide_start, -offset * ALERT_SLIDE)
        for offset in range(ALERT_WINDOW // ALERT_SLIDE)
    ]
    return (
        results.dropna(subset="provider")
        .withColumn("window_start", explode(array(window_starts)))
        .groupBy("window_start", "provider", *ATTEMPT_KEY)
        .agg(bool_or(is_success()).alias("succeeded"))
        .groupBy("window_start", "provider", "channel")
        .agg(
            count("*").alias("attempts"), count_if(~col("succeeded")).alias("failures")
        )
    )


def _is_failing(attempts: Column, failures: Column) -> Column:
    return (attempts >= ALERT_MIN_ATTEMPTS) & (
        failures >= attempts * ALERT_FAILURE_SHARE
    )


def find_failing_windows(results: DataFrame) -> DataFrame:
    """Find the sliding windows in which a provider reaches the failure alert thresholds."""
    totals = [F.sum(name).alias(name) for name in ("attempts", "failures")]
    windows = (
        _count_attempts_per_window(results)
        .groupBy("window_start", "provider")
        .agg(*totals)
    )
    return windows.where(_is_failing(col("attempts"), col("failures")))


def find_channel_outages(results: DataFrame) -> DataFrame:
    """Find the windows in which a channel's busiest provider is failing, breaking ties by name.

    The result has one column per channel, containing that provider or null if the channel is up.
    """
    provider_window = Window.partitionBy("window_start", "provider")
    failing = _is_failing(
        F.sum("attempts").over(provider_window), F.sum("failures").over(provider_window)
    )
    sort_key = struct((-col("attempts")).alias("idleness"), "provider", "failing")

    def get_failing_provider(channel: str) -> Column:
        busiest = F.min(when(col("channel") == channel, sort_key))
        return when(busiest["failing"], busiest["provider"]).alias(channel)

    windows = (
        _count_attempts_per_window(results)
        .withColumn("failing", failing)
        .groupBy("window_start")
    )
    return windows.agg(*map(get_failing_provider, CHANNELS)).dropna(
        "all", subset=list(CHANNELS)
    )


def route_around_outages(
    notifications: DataFrame, settings: DataFrame, outages: DataFrame
) -> DataFrame:
    """Choose each pending notification's first ``channel`` using the last window closed at receipt.

    If the planned channel is down, fail over to the next healthy channel in the plan. Only
    transactional notifications can fail over to SMS. With no fallback, keep the planned channel.
    """
    requests = (
        notifications.where("accepted")
        .select(*REQUEST_COLUMNS, "received_at")
        .distinct()
    )
    last_window_start = add_duration(
        period_start("received_at", ALERT_SLIDE), -ALERT_WINDOW
    )
    pending = screen_notifications(requests, settings).where(
        col("outcome") == "PENDING"
    )
    joined = lookup_join(
        pending.withColumn("window_start", last_window_start), outages, ["window_start"]
    )

    def get_failing_provider(channel: Column) -> Column:
        return translate(channel, {name: col(name) for name in CHANNELS})

    def is_usable(channel: Column) -> Column:
        return get_failing_provider(channel).isNull() & (
            (channel != "sms") | (col("kind") == "transactional")
        )

    planned_channel = get("plan", 0)
    is_down = get_failing_provider(planned_channel).isNotNull()
    fallback_channel = when(is_down, get(F.filter("plan", is_usable), 0))
    routing = when(~is_down, "PLANNED").when(fallback_channel.isNotNull(), "REROUTED")
    return joined.select(
        "notification_id",
        planned_channel.alias("planned_channel"),
        coalesce(fallback_channel, planned_channel).alias("channel"),
        routing.otherwise("NO_ALTERNATIVE").alias("routing"),
        get_failing_provider(planned_channel).alias("down_provider"),
    )
