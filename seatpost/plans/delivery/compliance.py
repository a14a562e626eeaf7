"""Delivery tracing, compliance audits and personal data management jobs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from seatpost.operators.delivery import attempts, audits, privacy
from seatpost.plans import DEFAULT_AS_OF
from seatpost.sources.documents import json_table
from seatpost.sources.store import Store, Table
from seatpost.sources.tables import read_tables
from seatpost.sources.workspace import checkpointed

RETENTION_DAYS = 60

SUBJECT_RECORDS = replace(
    json_table("subject_records", keep_nulls=True), cluster_by=("user_id", "record_num")
)


def attempt_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the delivery attempts of each business operation, with the reason for each channel."""
    input_dfs = read_tables(spark, data_dir, "notifications", "delivery_results")
    return attempts.build_attempt_trace(*input_dfs)


def undelivered_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted transactional notifications that were not delivered on any channel."""
    input_dfs = read_tables(spark, data_dir, "notifications", "delivery_results")
    return audits.find_undelivered_critical(*input_dfs)


def consent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit issued tasks against each user's point-in-time settings."""
    table_names = "notifications", "preference_changes", "delivery_commands"
    return audits.find_consent_violations(*read_tables(spark, data_dir, *table_names))


def retry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit issued tasks against the retry and deduplication rules."""
    log_dfs = read_tables(spark, data_dir, "delivery_commands", "delivery_results")
    return audits.find_retry_violations(*log_dfs)


def purge_personal_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write notifications, tasks and reports, excluding rows past the retention period.

    Purged rows are never written, even to a checkpoint. The input is not modified; its owner is
    responsible for deleting it.
    """
    log_names = "delivery_commands", "delivery_results"
    notifications, *log_dfs = read_tables(spark, data_dir, "notifications", *log_names)
    cutoff = as_of - timedelta(days=retention_days)
    flagged_dfs = privacy.mark_expired(
        notifications, dict(zip(log_names, log_dfs)), cutoff
    )
    Store(spark, out_dir).commit(
        *(
            Table(name).replace(privacy.filter_retained(df))
            for name, df in flagged_dfs.items()
        )
    )
    return privacy.summarize_purge(flagged_dfs)


def export_subject_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    users: Sequence[int] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Export each user's retained data as JSON, optionally filtered to ``users``."""
    input_dfs = read_tables(
        spark, data_dir, "notifications", "preference_changes", "delivery_results"
    )
    users_df = (
        None if users is None else spark.createDataFrame(zip(users), "user_id bigint")
    )
    cutoff = as_of - timedelta(days=retention_days)
    records = checkpointed(privacy.get_subject_records(*input_dfs, cutoff, users_df))
    Store(spark, out_dir).commit(SUBJECT_RECORDS.replace(records))
    return privacy.build_record_index(records)
