"""User notification preferences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from seatpost.operators.delivery.policy import CHANNELS
from seatpost.operators.keyed import BatchKeys, last_per_key, lookup_join, union_by_name
from seatpost.operators.ordered import with_running_totals, running_max

FLAG_COLUMNS = ["push_on", "email_on", "sms_on", "service_on", "marketing_on"]

_RECENCY_ORDER = ["changed_at", "seq"]


def get_current_settings(changes: DataFrame) -> DataFrame:
    """Return the latest settings for each user.

    Each change is a full snapshot, so a null flag defaults to true rather than its previous value.
    """
    latest = last_per_key(changes, ["user_id"], _RECENCY_ORDER).fillna(
        True, FLAG_COLUMNS
    )
    preferred = col("preferred_channel")
    return latest.withColumn(
        "preferred_channel", when(preferred.isin(*CHANNELS), preferred)
    )


def get_settings_for_batch(batch: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the current settings needed for the users in a batch."""
    return get_current_settings(BatchKeys(batch, "user_id").narrow(changes))


def get_newer_settings(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest settings in ``changes`` that are missing from or newer than ``stored``."""
    affected = BatchKeys(changes, "user_id").narrow(stored)
    stored_versions = affected.select("user_id", struct(*_RECENCY_ORDER).alias("saved"))
    joined = get_current_settings(changes).join(stored_versions, "user_id", "left")
    is_newer = col("saved").isNull() | (struct(*_RECENCY_ORDER) > col("saved"))
    return joined.where(is_newer).drop("saved")


def with_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each row to its user's current settings, defaulting missing flags to true."""
    preferences = settings.select("user_id", "preferred_channel", *FLAG_COLUMNS)
    return lookup_join(df, preferences, ["user_id"]).fillna(True, FLAG_COLUMNS)


def with_flags_at_receipt(notifications: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the user's preference flags as of ``received_at`` to each distinct notification."""
    snapshots = changes.select(
        "user_id", struct(*_RECENCY_ORDER, *FLAG_COLUMNS).alias("save")
    ).distinct()
    is_notification = col("save").isNull()
    timeline = with_running_totals(
        union_by_name(notifications, snapshots),
        ["user_id"],
        [
            unix_micros(coalesce("received_at", "save.changed_at")),
            is_notification.cast("int"),
            coalesce("notification_id", "save.seq"),
        ],
        in_force=running_max("save"),
    )
    flags = [
        coalesce(f"in_force.{flag}", lit(True)).alias(flag) for flag in FLAG_COLUMNS
    ]
    return timeline.where(is_notification).select(*notifications.columns, *flags)
