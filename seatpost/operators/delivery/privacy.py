"""Personal data retention and data subject access exports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, unix_micros

from seatpost.functions.codes import status_code
from seatpost.functions.times import utc_day
from seatpost.operators.keyed import lookup_join, union_by_name
from seatpost.operators.ordered import with_running_totals, running_count

# Exported record types, in tie-break order for equal timestamps.
RECORD_TYPES = ("notification", "report", "settings")


def mark_expired(
    notifications: DataFrame, logs: dict[str, DataFrame], cutoff: datetime
) -> dict[str, DataFrame]:
    """Add ``utc_day`` and a ``purged`` flag to the notifications and each named log table.

    A log row inherits its notification's flag, falling back to its own timestamp if that is unknown.
    """
    is_expired = col("received_at") < lit(cutoff)
    purge_flags = notifications.select(
        "notification_id", is_expired.alias("purged")
    ).distinct()
    marked_logs = {
        name: lookup_join(log, purge_flags, ["notification_id"]).withColumns(
            {
                "purged": coalesce("purged", col("ts") < lit(cutoff)),
                "utc_day": utc_day("ts"),
            }
        )
        for name, log in logs.items()
    }
    marked_notifications = notifications.withColumns(
        {"purged": is_expired, "utc_day": utc_day("received_at")}
    )
    return {"notifications": marked_notifications, **marked_logs}


def filter_retained(marked_table: DataFrame) -> DataFrame:
    """Return the unexpired rows of a ``mark_expired`` table with their original schema."""
    return marked_table.where("NOT purged").drop("purged", "utc_day")


def summarize_purge(marked_tables: dict[str, DataFrame]) -> DataFrame:
    """Count retained and purged rows per table and day in the output of ``mark_expired``."""
    purge_flags = union_by_name(
        *(
            table.select(lit(name).alias("table_name"), "utc_day", "purged")
            for name, table in marked_tables.items()
        )
    )
    return purge_flags.groupBy("table_name", "utc_day").agg(
        count_if(~col("purged")).alias("kept_rows"),
        count_if("purged").alias("purged_rows"),
    )


def get_subject_records(
    notifications: DataFrame,
    changes: DataFrame,
    results: DataFrame,
    cutoff: datetime,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each user's retained records, numbered by time and optionally filtered to ``users``.

    Each record holds its full source row in a struct column named after its ``record_type``.
    Numbering leaves a user's records in one partition, or in a few contiguous ranges for a hot key.
    """
    retained = notifications.dropna(subset="user_id").where(
        col("received_at") >= lit(cutoff)
    )
    if users is not None:
        user_ids = users.select("user_id").distinct()
        retained = lookup_join(retained, user_ids, ["user_id"], "left_semi")
        changes = lookup_join(changes, user_ids, ["user_id"], "left_semi")
    recipients = retained.select("notification_id", "user_id").distinct()
    reports = lookup_join(results, recipients, ["notification_id"], "inner")
    records = union_by_name(
        _to_subject_records(changes.distinct(), "settings", "seq", "changed_at"),
        _to_subject_records(
            retained.distinct(), "notification", "notification_id", "received_at"
        ),
        _to_subject_records(reports, "report", "seq", "ts"),
    )
    type_rank = status_code(col("record_type"), RECORD_TYPES)
    order = [unix_micros("recorded_at"), type_rank, "record_id"]
    return with_running_totals(records, ["user_id"], order, record_num=running_count())


def build_record_index(records: DataFrame) -> DataFrame:
    """Replace the source rows in ``get_subject_records`` output with a summary ``detail`` column."""
    detail = coalesce(
        "settings.preferred_channel", "notification.message", "report.channel"
    )
    return records.select(
        "user_id",
        "record_num",
        "record_type",
        "record_id",
        "recorded_at",
        detail.alias("detail"),
    )


def _to_subject_records(
    df: DataFrame, record_type: str, key: str, timestamp_col: str
) -> DataFrame:
    return df.select(
        "user_id",
        lit(record_type).alias("record_type"),
        col(key).alias("record_id"),
        col(timestamp_col).alias("recorded_at"),
        struct(*df.columns).alias(record_type),
    )
