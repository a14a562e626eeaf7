"""Derived inputs shared by the delivery jobs."""

from pyspark.sql import DataFrame, SparkSession

from seatpost.operators.delivery.intake import plan_notifications
from seatpost.operators.delivery.preferences import get_current_settings
from seatpost.sources.tables import read_table


def read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current settings."""
    return get_current_settings(read_table(spark, data_dir, "preference_changes"))


def read_planned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel plan for each notification eligible for delivery."""
    notifications = read_table(spark, data_dir, "notifications")
    return plan_notifications(notifications, read_settings(spark, data_dir))
