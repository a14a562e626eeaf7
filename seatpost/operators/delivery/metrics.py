"""Performance metrics for channels, providers and workers.

Window functions here run over one row per hour or day, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    percentile_approx,
    posexplode,
    unix_date,
    when,
)

from seatpost.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_start,
    utc_day,
)
from seatpost.operators.delivery.attempts import (
    get_deliveries,
    get_first_reports,
    get_issued_tasks,
    build_task_events,
    task_times,
)
from seatpost.operators.delivery.policy import (
    ATTEMPT_KEY,
    DEFAULT_POLICY,
    RetryPolicy,
    failed,
)
from seatpost.operators.keyed import rollup_subtotals

# Approximate percentiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def compute_channel_metrics(results: DataFrame) -> DataFrame:
    """Count attempts by channel, result and return code, with subtotals."""
    attempts = get_first_reports(results, "result", "return_code", "retryable")
    return rollup_subtotals(
        attempts.withColumn("worth_retrying", failed() & col("retryable")),
        [["channel", "result", "return_code"], ["channel", "result"], ["channel"]],
        attempts=count("notification_id"),
        notification_count=count_distinct("notification_id"),
        retryable_failures=count_if("worth_retrying"),
    )


def compute_sms_share(results: DataFrame, alert_threshold_percent: float) -> DataFrame:
    """Compute the daily share of deliveries sent by SMS, the most expensive channel."""
    total_count = count("*")
    sms_count = count_if(col("channel") == "sms")
    return (
        get_deliveries(results, "ts", "channel")
        .groupBy(utc_day("ts").alias("utc_day"))
        .agg(
            total_count.alias("deliveries"),
            sms_count.alias("sms_deliveries"),
            (sms_count / total_count).alias("sms_share"),
            (sms_count * 100 > total_count * alert_threshold_percent).alias("alert"),
        )
    )


def build_provider_scorecard(
    commands: DataFrame, results: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report each provider's daily failures and slow replies, with a rolling 7-day failure rate."""
    daily_counts = (
        _get_attempt_latencies(commands, results)
        .groupBy(utc_day("ts").alias("utc_day"), "channel", "provider")
        .agg(
            count("*").alias("attempts"),
            count_if(failed()).alias("failures"),
            count_if(col("reply_us") > to_micros(policy.timeout)).alias("slow_replies"),
        )
    )
    provider_window = Window.partitionBy("channel", "provider").orderBy(
        unix_date("utc_day")
    )
    trailing_week = provider_window.rangeBetween(-6, 0)
    return daily_counts.withColumns(
        {
            "failure_rate": col("failures") / col("attempts"),
            "week_failure_rate": F.sum("failures").over(trailing_week)
            / F.sum("attempts").over(trailing_week),
        }
    )


def approx_reply_latency(commands: DataFrame, results: DataFrame) -> DataFrame:
    """Estimate each provider's reply latency percentiles using a mergeable sketch."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles_us = percentile_approx(
        "reply_us", list(quantiles.values()), _SKETCH_ACCURACY
    )
    return (
        _get_attempt_latencies(commands, results)
        .where(col("reply_us") >= 0)
        .groupBy("channel", "provider")
        .agg(
            count("*").alias("measured"),
            *(
                (percentiles_us[index] / 1000).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def compute_topic_backlog(commands: DataFrame, results: DataFrame) -> DataFrame:
    """Count issued and answered tasks per channel and hour, with the end-of-hour backlog."""
    tasks = task_times(build_task_events(commands, results))
    closed_at = when(
        col("answered_at").isNotNull(), greatest("answered_at", "issued_at")
    )
    steps = posexplode(array("issued_at", closed_at)).alias("step", "ts")
    hourly_counts = (
        tasks.select("channel", steps)
        .dropna(subset="ts")
        .groupBy("channel", period_start("ts", HOUR).alias("hour_start"))
        .agg(
            count_if(col("step") == 0).alias("issued"),
            count_if(col("step") == 1).alias("answered"),
        )
    )
    cumulative_window = Window.partitionBy("channel").orderBy("hour_start")
    return hourly_counts.withColumn(
        "backlog", F.sum(col("issued") - col("answered")).over(cumulative_window)
    )


def _get_attempt_latencies(commands: DataFrame, results: DataFrame) -> DataFrame:
    """Return each attempt's first report with its latency ``reply_us``, null without a command."""
    attempts = get_first_reports(results, "ts", "provider", "result")
    joined = attempts.join(get_issued_tasks(commands), list(ATTEMPT_KEY), "left")
    return joined.withColumn("reply_us", micros_between("issued_at", "ts"))
