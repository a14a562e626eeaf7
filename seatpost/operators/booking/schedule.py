"""Load a schedule feed into the flights table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, struct, when

from seatpost.functions import codes
from seatpost.operators.booking.constraints import (
    FLIGHT_KEY,
    check_constraints,
    is_valid,
)
from seatpost.operators.booking.state import build_insert_rows
from seatpost.operators.keyed import last_per_key, union_by_name
from seatpost.operators.ordered import assign_ids, highest_id
from seatpost.sources.schemas import FLIGHT_FIELDS
from seatpost.sources.workspace import checkpointed

# Columns an upsert may update. Seat counts are managed by the inventory once a flight is stored.
UPDATABLE_COLUMNS = [
    "airline",
    "origin",
    "destination",
    "departure_time",
    "arrival_time",
    "price",
    "status",
]


class ScheduleLoadResult(NamedTuple):
    """The load report, the full updated flights table and the rejected feed lines."""

    report: DataFrame
    flights: DataFrame
    rejects: DataFrame


def load_flights(flights: DataFrame, feed: DataFrame) -> ScheduleLoadResult:
    """Append the first valid line for each new flight number and date, with consecutive ids."""
    valid_lines = feed.where(is_valid("flights"))
    first_lines = valid_lines.groupBy(FLIGHT_KEY).agg(F.min("line_id").alias("line_id"))
    new_lines = first_lines.join(flights, FLIGHT_KEY, "left_anti").select("line_id")
    ids = assign_ids(new_lines, ["line_id"], after=highest_id(flights))

    outcome = (
        when(col("id").isNotNull(), codes.OK)
        .when(is_valid("flights"), codes.ALREADY_EXISTS)
        .otherwise(codes.CONSTRAINT_VIOLATION)
    )
    lines = checkpointed(
        feed.join(ids, "line_id", "left").withColumn("outcome", outcome)
    )
    is_loaded = col("outcome") == codes.OK
    return ScheduleLoadResult(
        report=lines.select("line_id", "outcome", col("id").alias("flight_id")),
        flights=flights.unionByName(
            build_insert_rows(flights, lines.where(is_loaded), "received_at")
        ),
        rejects=check_constraints(lines.where(~is_loaded).drop("id"), "flights"),
    )


def upsert_flights(flights: DataFrame, feed: DataFrame) -> ScheduleLoadResult:
    """Upsert the latest valid line for each flight number and date into the flights table."""
    latest_lines = checkpointed(
        last_per_key(feed.where(is_valid("flights")), FLIGHT_KEY, ["line_id"])
    )

    updates = latest_lines.select(
        *FLIGHT_KEY, struct(*UPDATABLE_COLUMNS).alias("revision")
    )
    has_changed = col("revision") != struct(*UPDATABLE_COLUMNS)
    existing = flights.join(updates, FLIGHT_KEY, "left").withColumns(
        {
            "merge_action": when(has_changed, "UPDATED").otherwise("UNCHANGED"),
            "stored_id": col("id"),
            **{
                column: coalesce(f"revision.{column}", column)
                for column in UPDATABLE_COLUMNS
            },
        }
    )
    new_lines = latest_lines.join(flights, FLIGHT_KEY, "left_anti")
    inserts = build_insert_rows(
        flights, assign_ids(new_lines, ["line_id"], highest_id(flights)), "received_at"
    )
    merged = union_by_name(
        existing, inserts.withColumn("merge_action", lit("INSERTED"))
    )

    non_key_columns = [column for column in FLIGHT_FIELDS if column not in FLIGHT_KEY]
    rejects = feed.where(~is_valid("flights"))
    return ScheduleLoadResult(
        report=merged.select(
            *FLIGHT_KEY, "merge_action", "stored_id", *non_key_columns
        ),
        flights=merged.select(flights.columns),
        rejects=check_constraints(
            rejects.withColumn("outcome", lit(codes.CONSTRAINT_VIOLATION)), "flights"
        ),
    )


def find_feed_violations(feed: DataFrame) -> DataFrame:
    """Return one row per feed line and column that violates a flights table constraint."""
    checked = check_constraints(feed.where(~is_valid("flights")), "flights")
    return checked.select("line_id", inline("broken_rules"))


def find_conflicting_keys(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Find the keys (flight number and date) that appending the raw feed would duplicate.

    ``versions`` counts the distinct feed records per key, so 1 means its lines are identical.
    """
    versions = (
        feed.dropna(subset=FLIGHT_KEY)
        .groupBy(*FLIGHT_FIELDS)
        .agg(
            count("*").alias("lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    key_stats = (
        union_by_name(versions, flights.select(*FLIGHT_KEY, "id"))
        .groupBy(FLIGHT_KEY)
        .agg(
            F.min("id").alias("stored_id"),
            F.sum("lines").alias("feed_lines"),
            F.min("first_line_id").alias("first_line_id"),
            F.max("last_line_id").alias("last_line_id"),
            count("lines").alias("versions"),
        )
    )
    return key_stats.where(
        col("feed_lines") + col("stored_id").isNotNull().cast("int") > 1
    )
