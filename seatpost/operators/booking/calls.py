"""Analyze the log of calls from the booking service to the inventory service, including retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, min_by, when

from seatpost.functions import codes
from seatpost.functions.times import HOUR, period_start
from seatpost.operators.keyed import first_per_key, top_per_key
from seatpost.operators.ordered import WindowFrame, with_running_totals, running_min

MAX_ATTEMPTS = 3
FIRST_BACKOFF_MS = 100
OUTAGE_THRESHOLD = 5

# Codes that the booking service propagates to its caller; all others become internal errors.
_PASSTHROUGH_CODES = [codes.OK, codes.UNAVAILABLE, codes.RESOURCE_EXHAUSTED]


def _is_transient() -> Column:
    return col("code").isin(codes.UNAVAILABLE, codes.DEADLINE_EXCEEDED)


def get_final_attempts(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each call's first attempt with a non-transient result, or else its last attempt.

    Only the first ``max_attempts`` count. ``attempts_used`` is the selected attempt's position.
    """
    allowed_attempts = top_per_key(
        attempts.distinct(), ["call_id"], ["attempt_num", "seq"], max_attempts
    )
    position = col("position")
    precedence = when(_is_transient(), 2 * max_attempts + 1 - position).otherwise(
        position
    )
    ranked_attempts = allowed_attempts.withColumn("precedence", precedence)
    final_attempts = first_per_key(ranked_attempts, ["call_id"], ["precedence"])
    return final_attempts.drop("precedence").withColumnRenamed(
        "position", "attempts_used"
    )


def collapse_retries(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per call with its final code, attempt count and total nominal backoff."""
    operation = when(col("rpc") == "ReserveSeats", "create_booking")
    passthrough_code = when(col("code").isin(_PASSTHROUGH_CODES), col("code"))
    backoff_factor = F.pow(2, col("attempts_used") - 1)
    return get_final_attempts(attempts, max_attempts).select(
        "call_id",
        "client_id",
        "rpc",
        col("code").alias("final_code"),
        col("ts").alias("finished_at"),
        "attempts_used",
        ((backoff_factor - 1) * FIRST_BACKOFF_MS).cast("int").alias("backoff_ms"),
        codes.http_status(operation, passthrough_code).alias("http_status"),
    )


def find_failure_streaks(
    attempts: DataFrame, threshold: int = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find streaks of ``threshold`` or more transient call failures that would trip a circuit breaker.

    A success ends a client's streak. Other errors neither count toward the streak nor end it.
    """
    is_success = col("code") == codes.OK
    calls = get_final_attempts(attempts).where(is_success | _is_transient())
    calls = with_running_totals(
        calls.select("client_id", "seq", "ts", "code"),
        ["client_id"],
        ["seq"],
        next_success=running_min(when(is_success, col("seq")), WindowFrame.AFTER),
    )
    streaks = (
        calls.where(~is_success)
        .groupBy("client_id", "next_success")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            min_by("ts", "seq").alias("started_at"),
            max_by("ts", "seq").alias("ended_at"),
            count("*").alias("failures"),
            col("next_success").isNotNull().alias("recovered"),
        )
    )
    return streaks.where(col("failures") >= threshold).drop("next_success")


def summarize_call_reliability(attempts: DataFrame) -> DataFrame:
    """Count successes, successes after a retry and failures per RPC and hour."""
    is_success = col("code") == codes.OK
    return (
        get_final_attempts(attempts)
        .groupBy("rpc", period_start("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(is_success).alias("ok_calls"),
            count_if(is_success & (col("attempts_used") > 1)).alias("saved_by_retry"),
            count_if(_is_transient()).alias("transient_failures"),
            count_if(~is_success & ~_is_transient()).alias("other_errors"),
            avg("attempts_used").alias("mean_attempts"),
        )
    )
