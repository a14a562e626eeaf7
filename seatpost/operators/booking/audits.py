"""Data quality checks and cross-table reconciliation for the booking tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    unix_micros,
    when,
)

from seatpost.functions.findings import explode_matching_checks
from seatpost.functions.times import to_micros, utc_day
from seatpost.operators.booking.state import (
    Snapshot,
    is_active,
    is_confirmed,
    lookup_flights,
    aggregate_per_flight,
    with_flight_key,
)
from seatpost.operators.keyed import union_by_name
from seatpost.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    with_running_totals,
    running_count,
    running_max,
    running_sum,
)


def reconcile_bookings(snapshot: Snapshot) -> DataFrame:
    """Find violations of the rule that a CONFIRMED booking has exactly one matching ACTIVE hold."""
    bookings = snapshot.bookings.where(is_confirmed()).select(
        col("id").cast("string").alias("booking_id"), "flight_id", "seats"
    )
    holds = snapshot.holds.where(is_active()).select(
        "booking_id",
        "flight_id",
        col("seat_count").alias("seats"),
        col("id").alias("hold_id"),
    )
    flight_key = coalesce(col("flight").cast("string"), "flight_id")
    booking_summary = (
        lookup_flights(union_by_name(bookings, holds), snapshot.flights)
        .groupBy("booking_id")
        .agg(
            bool_or(col("hold_id").isNull()).alias("booked"),
            count("hold_id").alias("active_holds"),
            (F.min("seats") != F.max("seats")).alias("seats_differ"),
            (F.min(flight_key) != F.max(flight_key)).alias("flights_differ"),
            bool_or(col("flight_status").isNull()).alias("flight_unknown"),
        )
    )
    violation = explode_matching_checks(
        MISSING_HOLD=col("active_holds") == 0,
        ORPHAN_HOLD=~col("booked"),
        DUPLICATE_HOLD=col("active_holds") > 1,
        SEAT_MISMATCH=col("booked") & col("seats_differ"),
        FLIGHT_MISMATCH=col("booked") & col("flights_differ"),
        UNKNOWN_FLIGHT=col("flight_unknown"),
    )
    return booking_summary.select(
        "booking_id", violation.alias("fault"), "active_holds"
    )


def compute_seat_balance(flights: DataFrame, holds: DataFrame) -> DataFrame:
    """Return each flight's seat balance, deriving opening seats from its holds and availability."""
    totals = aggregate_per_flight(
        flights,
        holds,
        reserved_seats=F.sum("seat_count"),
        returned_seats=F.sum(when(~is_active(), col("seat_count"))),
    )
    opening_seats = (
        col("available_seats") + col("reserved_seats") - col("returned_seats")
    )
    return totals.select(
        col("id").alias("flight_id"),
        opening_seats.alias("opening_seats"),
        "reserved_seats",
        "returned_seats",
        col("available_seats").cast("bigint").alias("closing_seats"),
        (opening_seats > col("total_seats")).alias("overcommitted"),
    )


def build_seat_ledger(flights: DataFrame, holds: DataFrame) -> DataFrame:
    """Return each flight's availability after each ACTIVE hold, ending at the stored value."""
    active_holds = holds.where(is_active()).select("id", "flight_id", "seat_count")
    entries = lookup_flights(active_holds, flights).dropna(subset="available_seats")
    entries = with_running_totals(
        entries.select("id", "flight", "seat_count", "available_seats"),
        ["flight"],
        ["id"],
        stand_in=with_flight_key(active_holds),
        entry_num=running_count(),
        taken=running_sum("seat_count"),
        held=running_sum("seat_count", WindowFrame.WHOLE),
    )
    return entries.select(
        col("id").alias("hold_id"),
        col("flight").alias("flight_id"),
        "entry_num",
        "seat_count",
        (col("available_seats") + col("held") - col("taken")).alias("seats_after"),
    )


def audit_flights(flights: DataFrame) -> DataFrame:
    """Find cross-column inconsistencies in flights that the table constraints do not catch."""
    departure_day = utc_day("departure_time")
    finding = explode_matching_checks(
        SEATS_ABOVE_TOTAL=col("available_seats") > col("total_seats"),
        ARRIVAL_NOT_AFTER_DEPARTURE=col("arrival_time") <= col("departure_time"),
        DATE_MISMATCH=col("departure_date") != departure_day,
        SAME_AIRPORT=col("origin") == col("destination"),
    )
    return flights.select(
        col("id").alias("flight_id"),
        finding.alias("finding"),
        "flight_number",
        departure_day.alias("departure_day"),
    )


def find_duplicate_submissions(bookings: DataFrame, within: timedelta) -> DataFrame:
    """Find CONFIRMED bookings created at most ``within`` after an identical booking.

    Consecutive duplicates form a chain, and ``original_id`` is the first booking in that chain.
    """
    dedup_key = ["flight_id", "passenger_name", "passenger_email", "seats"]
    candidates = bookings.where(is_confirmed() & col("created_at").isNotNull()).select(
        *dedup_key, "id", "total_price", unix_micros("created_at").alias("made")
    )
    gap_us = col("made") - col("previous")
    is_duplicate = coalesce(gap_us <= to_micros(within), lit(False))
    chains = (
        OrderedGroups.of(candidates, dedup_key, ["made", "id"], stand_in=candidates)
        .add(previous=running_max("made", WindowFrame.BEFORE))
        .add(original=running_max(when(~is_duplicate, struct("made", "id"))))
    )
    return chains.rows.where(is_duplicate).select(
        col("id").alias("booking_id"),
        col("original.id").alias("original_id"),
        gap_us.alias("gap_us"),
        "total_price",
    )


def describe_snapshot(snapshot: Snapshot) -> DataFrame:
    """Compute control totals per table and status, for reconciling a copy with its source."""
    tables = {
        "flights": (snapshot.flights, "available_seats"),
        "seat_reservations": (snapshot.holds, "seat_count"),
        "bookings": (snapshot.bookings, "seats"),
    }
    summaries = [
        df.groupBy(lit(table_name).alias("table_name"), "status").agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(seat_column).alias("seat_sum"),
            F.max("created_at").alias("last_created_at"),
        )
        for table_name, (df, seat_column) in tables.items()
    ]
    return union_by_name(*summaries)
