"""Validate and load the schedule feed."""

from pyspark.sql import DataFrame, SparkSession

from seatpost.operators.booking import schedule
from seatpost.sources.outputs import QUARANTINE
from seatpost.sources.snapshots import FLIGHTS
from seatpost.sources.store import Store
from seatpost.sources.tables import read_table, read_tables


class RejectedLinesError(ValueError):
    """Raised when a strict load rejects one or more feed lines."""


def load_flight_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the feed's new flights to the flights table and quarantine the other lines.

    With ``strict``, a single rejected line fails the job before anything is written.
    """
    flights = read_table(spark, snapshot_dir or data_dir, "flights")
    load_result = schedule.load_flights(
        flights, read_table(spark, data_dir, "schedule_feed")
    )
    if strict and (rejected_count := load_result.rejects.count()):
        raise RejectedLinesError(
            f"{rejected_count} lines of the schedule feed cannot be loaded"
        )
    return _publish(Store(spark, out_dir, source=snapshot_dir or data_dir), load_result)


def upsert_flight_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Upsert revised and new feed lines into the flights table, preserving seat counts."""
    flights = read_table(spark, snapshot_dir or data_dir, "flights")
    load_result = schedule.upsert_flights(
        flights, read_table(spark, data_dir, "schedule_feed")
    )
    return _publish(Store(spark, out_dir, source=snapshot_dir or data_dir), load_result)


def check_schedule_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights table constraints that each feed line violates."""
    return schedule.find_feed_violations(read_table(spark, data_dir, "schedule_feed"))


def schedule_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (flight number, date) keys that appending the feed as is would duplicate."""
    return schedule.find_conflicting_keys(
        *read_tables(spark, data_dir, "flights", "schedule_feed")
    )


def _publish(store: Store, load_result: schedule.ScheduleLoadResult) -> DataFrame:
    store.commit(
        FLIGHTS.replace(load_result.flights), QUARANTINE.replace(load_result.rejects)
    )
    return load_result.report
