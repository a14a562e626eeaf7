"""Audits for missed deliveries, consent violations and retry policy violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, max_by, when

from seatpost.functions.codes import translate
from seatpost.functions.findings import explode_matching_checks
from seatpost.operators.delivery.attempts import summarize_channel_attempts
from seatpost.operators.delivery.intake import is_push_forced, is_opted_out
from seatpost.operators.delivery.policy import (
    ATTEMPT_KEY,
    CHANNELS,
    DEFAULT_POLICY,
    RetryPolicy,
    is_permanent_failure,
    is_success,
)
from seatpost.operators.delivery.preferences import with_flags_at_receipt
from seatpost.operators.keyed import lookup_join, union_by_name, top_per_key
from seatpost.operators.ordered import OrderedGroups, WindowFrame, running_min


def find_undelivered_critical(
    notifications: DataFrame, results: DataFrame
) -> DataFrame:
    """Find accepted but undelivered transactional notifications, with their last attempt."""
    critical = notifications.where(col("accepted") & (col("kind") == "transactional"))
    critical = critical.select(
        "notification_id", "correlation_id", "user_id", "received_at"
    )
    attempt_summary = (
        summarize_channel_attempts(results)
        .groupBy("notification_id")
        .agg(
            bool_or("delivered").alias("delivered"),
            F.sum("attempts").alias("attempts"),
            count("*").alias("channels_tried"),
            max_by("channel", "last_seq").alias("last_channel"),
            max_by("last_return_code", "last_seq").alias("last_return_code"),
        )
    )
    return (
        critical.distinct()
        .join(attempt_summary, "notification_id", "left")
        .where("delivered IS NOT TRUE")
        .drop("delivered")
        .fillna(0, ["attempts", "channels_tried"])
    )


def find_consent_violations(
    notifications: DataFrame, preference_changes: DataFrame, commands: DataFrame
) -> DataFrame:
    """Find channels used in violation of the user's settings as of the request's receipt."""
    requests = notifications.select("notification_id", "user_id", "kind", "received_at")
    requests = with_flags_at_receipt(
        requests.dropna(subset="user_id").distinct(), preference_changes
    )

    channel = col("channel")
    cheaper_channels = CHANNELS[:-1]
    cheaper_start_times = commands.groupBy("notification_id").agg(
        *(
            F.min(when(channel == name, col("ts"))).alias(f"{name}_at")
            for name in cheaper_channels
        )
    )
    start_times = commands.groupBy("notification_id", "channel").agg(
        F.min("ts").alias("first_issued_at")
    )
    enriched_requests = requests.join(cheaper_start_times, "notification_id")

    def was_skipped(name: str) -> Column:
        tried_first = col(f"{name}_at") <= col("first_issued_at")
        return col(f"{name}_on") & ~tried_first.eqNullSafe(True)

    forced_push = (channel == "push") & is_push_forced()
    channel_enabled = translate(channel, {name: col(f"{name}_on") for name in CHANNELS})
    violation = explode_matching_checks(
        KIND_OFF=is_opted_out(),
        CHANNEL_OFF=~channel_enabled & ~forced_push,
        SMS_TOO_EARLY=(channel == "sms") & (was_skipped("push") | was_skipped("email")),
    )
    return lookup_join(
        start_times, enriched_requests, ["notification_id"], "inner"
    ).select(
        "notification_id",
        "channel",
        violation.alias("violation"),
        "user_id",
        "first_issued_at",
    )


def find_retry_violations(
    commands: DataFrame, results: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find tasks issued after a success, after their channel failed permanently, or over the cap."""
    is_command = col("result").isNull()
    attempts = (
        union_by_name(commands, results)
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.min(when(is_command, col("ts"))).alias("issued_at"),
            F.min(when(is_success(), col("ts"))).alias("succeeded_at"),
            F.min(when(is_permanent_failure(), col("ts"))).alias("given_up_at"),
        )
    )
    by_channel = OrderedGroups.of(
        attempts, ["notification_id", "channel"], ["attempt_num"]
    )
    tasks = by_channel.add(
        closed_at=running_min("given_up_at", WindowFrame.BEFORE)
    ).rows

    # The two earliest successes are enough, since at most one can be the task's own attempt.
    successes = by_channel.rows.dropna(subset="succeeded_at")
    earliest_successes = (
        top_per_key(successes, ["notification_id"], ["succeeded_at"], 2)
        .groupBy("notification_id")
        .agg(
            F.min("succeeded_at").alias("first_success"),
            F.min(when(col("position") == 2, col("succeeded_at"))).alias(
                "second_success"
            ),
        )
    )
    other_success_at = expr(
        "if(succeeded_at <=> first_success, second_success, first_success)"
    )
    violation = explode_matching_checks(
        AFTER_SUCCESS=other_success_at < col("issued_at"),
        AFTER_PERMANENT_FAIL=col("closed_at") < col("issued_at"),
        OVER_CAP=col("attempt_num") > policy.max_attempts,
    )
    issued_tasks = lookup_join(
        tasks.dropna(subset="issued_at"), earliest_successes, ["notification_id"]
    )
    return issued_tasks.select(*ATTEMPT_KEY, violation.alias("violation"), "issued_at")
