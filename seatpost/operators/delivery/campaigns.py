"""Marketing campaigns, which should reach each user exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    zeroifnull,
)

from seatpost.operators.delivery.policy import is_success
from seatpost.operators.delivery.preferences import with_settings

RECIPIENT_KEY = ("campaign_id", "user_id")


def filter_campaign_requests(notifications: DataFrame) -> DataFrame:
    """Keep accepted marketing requests with non-null campaign and user ids. Supports streaming."""
    marketing = notifications.where(col("accepted") & (col("kind") == "marketing"))
    valid_requests = marketing.where("campaign_id IS NOT NULL AND user_id IS NOT NULL")
    return valid_requests.select(*RECIPIENT_KEY, "notification_id", "received_at")


def _summarize_recipients(notifications: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate requests and successful deliveries per campaign and user."""
    delivery_counts = (
        results.where(is_success())
        .groupBy("notification_id")
        .agg(count_distinct("channel", "attempt_num").alias("deliveries"))
    )
    return (
        filter_campaign_requests(notifications)
        .distinct()
        .join(delivery_counts, "notification_id", "left")
        .groupBy(*RECIPIENT_KEY)
        .agg(
            count("*").alias("requests"),
            zeroifnull(F.sum("deliveries")).alias("deliveries"),
            F.min(struct("received_at", "notification_id")).alias("earliest"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def get_due_messages(
    notifications: DataFrame, settings: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the earliest request for each unreached campaign recipient with marketing enabled."""
    unreached = _summarize_recipients(notifications, results).where(
        col("deliveries") == 0
    )
    opted_in = with_settings(unreached, settings).where("marketing_on")
    return opted_in.select(*RECIPIENT_KEY, "earliest.notification_id", "requests")


def build_campaign_report(notifications: DataFrame, results: DataFrame) -> DataFrame:
    """Count the users each campaign missed, reached once and reached more than once."""
    deliveries = col("deliveries")
    return (
        _summarize_recipients(notifications, results)
        .groupBy("campaign_id")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("audience"),
            count_if(deliveries == 0).alias("missed"),
            count_if(deliveries == 1).alias("reached_once"),
            count_if(deliveries > 1).alias("reached_again"),
            F.min("earliest.received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
