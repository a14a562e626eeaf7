"""Deduplicate commands and reports into attempts and deliveries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    max_by,
    sort_array,
    struct,
    when,
)

from seatpost.functions.times import add_duration
from seatpost.operators.delivery.policy import ATTEMPT_KEY, is_success
from seatpost.operators.keyed import first_per_key, lookup_join, union_by_name
from seatpost.operators.ordered import (
    WindowFrame,
    with_running_totals,
    running_count,
    running_max,
)


def get_first_reports(results: DataFrame, *columns: str) -> DataFrame:
    """Return the key, ``seq`` and ``columns`` of each attempt's first logged report."""
    return first_per_key(
        results.select(*ATTEMPT_KEY, "seq", *columns), ATTEMPT_KEY, ["seq"]
    )


def dedup_attempts(results: DataFrame) -> DataFrame:
    """Keep each attempt's first report, adding a ``reports`` count and a ``conflicting`` flag."""
    return first_per_key(
        results,
        ATTEMPT_KEY,
        ["seq"],
        reports=count("*"),
        conflicting=F.min("result") != F.max("result"),
    )


def get_issued_tasks(commands: DataFrame) -> DataFrame:
    """Return one row per issued attempt, with its earliest command timestamp as ``issued_at``."""
    return commands.groupBy(*ATTEMPT_KEY).agg(F.min("ts").alias("issued_at"))


def build_task_events(commands: DataFrame, results: DataFrame) -> DataFrame:
    """Union commands and results into ``issued`` and ``answered`` events. Supports streaming."""
    return union_by_name(
        commands.select(*ATTEMPT_KEY, col("ts").alias("issued")),
        results.select(*ATTEMPT_KEY, col("ts").alias("answered")),
    )


def task_times(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each issued attempt's first issue and reply times from ``build_task_events`` rows."""
    aggregates = {
        "issued_at": F.min("issued"),
        "answered_at": F.min("answered"),
    } | aggregates
    times = events.groupBy(*ATTEMPT_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return times.dropna(subset="issued_at")


def attempt_timeouts(times: DataFrame, timeout: timedelta) -> DataFrame:
    """Filter ``task_times`` output to the attempts with no reply by their ``deadline``."""
    tasks = times.withColumn("deadline", add_duration("issued_at", timeout))
    return tasks.where("answered_at IS NULL OR answered_at > deadline").drop(
        "answered_at"
    )


def get_deliveries(results: DataFrame, *columns: str) -> DataFrame:
    """Return each delivered notification with ``columns`` from its first logged success."""
    successes = results.where(is_success()).select("notification_id", "seq", *columns)
    return first_per_key(successes, ["notification_id"], ["seq"]).drop("seq")


def summarize_successes(results: DataFrame) -> DataFrame:
    """Return each notification's first logged success and its count of other successful attempts."""
    successful_attempts = get_first_reports(
        results.where(is_success()), "provider", "ts"
    )
    first_successes = first_per_key(
        successful_attempts,
        ["notification_id"],
        ["seq"],
        surplus_successes=count("*") - 1,
    )
    return first_successes.drop("seq").withColumnRenamed("ts", "delivered_at")


def build_attempt_trace(notifications: DataFrame, results: DataFrame) -> DataFrame:
    """Number the attempts per ``correlation_id`` in log order and add the ``reason`` for each."""
    detail_columns = ["provider", "result", "return_code"]
    correlation_ids = (
        notifications.select("notification_id", "correlation_id").dropna().distinct()
    )
    attempts = with_running_totals(
        lookup_join(
            get_first_reports(results, *detail_columns),
            correlation_ids,
            ["notification_id"],
            "inner",
        ),
        ["notification_id"],
        ["seq"],
        stand_in=results,
        previous=running_max(struct("seq", "channel"), WindowFrame.BEFORE),
        successes=running_count(is_success(), WindowFrame.BEFORE),
    )
    reason = (
        when(col("previous").isNull(), "FIRST")
        .when(col("successes") > 0, "AFTER_SUCCESS")
        .when(col("previous.channel") == col("channel"), "RETRY")
        .otherwise("FAILOVER")
    )
    classified = attempts.withColumn("reason", reason).drop("previous", "successes")
    steps = with_running_totals(
        classified, ["correlation_id"], ["seq"], step_num=running_count()
    )
    return steps.select(
        "correlation_id", "step_num", *ATTEMPT_KEY, *detail_columns, "reason"
    )


def summarize_channel_attempts(results: DataFrame) -> DataFrame:
    """Aggregate the attempt count, outcome and ``seq`` range per notification and channel."""
    return results.groupBy("notification_id", "channel").agg(
        count_distinct("attempt_num").alias("attempts"),
        bool_or(is_success()).alias("delivered"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        max_by("return_code", "seq").alias("last_return_code"),
    )


def summarize_failover_paths(results: DataFrame) -> DataFrame:
    """Aggregate notification counts and delivery outcomes per sequence of attempted channels."""
    # The array is bounded at one element per channel, regardless of the number of reports.
    ordered_channels = sort_array(collect_list(struct("first_seq", "channel")))[
        "channel"
    ]
    paths = (
        summarize_channel_attempts(results)
        .groupBy("notification_id")
        .agg(
            array_join(ordered_channels, ">").alias("channel_path"),
            count_if("delivered").alias("delivering_channels"),
            F.sum("attempts").alias("attempts"),
        )
    )
    return paths.groupBy("channel_path").agg(
        count("*").alias("notification_count"),
        count_if(col("delivering_channels") > 0).alias("delivered"),
        count_if(col("delivering_channels") > 1).alias("multi_channel"),
        avg("attempts").alias("mean_attempts"),
    )
