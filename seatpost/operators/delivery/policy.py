"""Delivery constants, the retry policy and shared column expressions."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from seatpost.functions.codes import translate

# Channels are ordered by increasing cost, and notification kinds by decreasing urgency.
CHANNELS = ("push", "email", "sms")
KINDS = ("transactional", "service", "marketing")

# Composite key of a delivery attempt, shared by commands and results.
ATTEMPT_KEY = ("notification_id", "channel", "attempt_num")


@dataclass(frozen=True)
class RetryPolicy:
    """Per-channel attempt limit, initial backoff and attempt timeout."""

    max_attempts: int = 3
    first_backoff_ms: int = 100
    timeout: timedelta = timedelta(seconds=30)

    def backoff_ms(self, failure_count: Column) -> Column:
        """Return the exponential backoff for a channel, or 0 if it has not failed yet."""
        delay_ms = (F.pow(2, failure_count - 1) * self.first_backoff_ms).cast("int")
        return when(failure_count > 0, delay_ms).otherwise(0)


DEFAULT_POLICY = RetryPolicy()


def priority(kind: Column) -> Column:
    """Map a notification kind to its priority (1 is highest), or null if the kind is unknown."""
    return translate(kind, {name: rank for rank, name in enumerate(KINDS, start=1)})


def channel_topic(channel: Column) -> Column:
    """Return the topic that a channel's workers consume tasks from."""
    return concat(lit("delivery."), channel)


def is_success() -> Column:
    """Return whether a worker report indicates success."""
    return col("result") == "SUCCESS"


def failed() -> Column:
    """Return whether a worker report indicates failure."""
    return col("result") == "FAIL"


def is_permanent_failure() -> Column:
    """Return whether a worker report is a failure not explicitly marked as retryable."""
    return failed() & ~col("retryable").eqNullSafe(True)
