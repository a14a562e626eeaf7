"""Idempotent repairs that restore consistency across the booking tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from seatpost.functions.ids import exact_id, parse_id
from seatpost.operators.booking.state import (
    Snapshot,
    Transition,
    is_active,
    is_confirmed,
    mark_cancelled,
    lookup_holds,
    apply_seat_movements,
    release_holds,
    aggregate_per_flight,
    update_rows,
    with_flight_key,
)
from seatpost.operators.keyed import lookup_join, union_by_name
from seatpost.sources.workspace import checkpointed


def expire_holds(snapshot: Snapshot, as_of: datetime) -> Transition:
    """Mark ACTIVE holds that expire by ``as_of`` as EXPIRED and release their seats.

    The report has one row per flight. Bookings are not modified.
    """
    is_expired = col("expires_at") <= lit(as_of)
    hold_stats = checkpointed(
        aggregate_per_flight(
            snapshot.flights,
            snapshot.holds.where(is_active()),
            expired_holds=count_if(is_expired),
            seats_returned=F.sum(when(is_expired, col("seat_count"))),
            active_holds=count_if(~is_expired),
        )
    )
    closing_seats = col("available_seats") + col("seats_returned")
    report = hold_stats.select(
        col("id").alias("flight_id"),
        "expired_holds",
        "seats_returned",
        "active_holds",
        closing_seats.alias("available_seats"),
    )
    flights = update_rows(
        snapshot.flights,
        hold_stats,
        col("expired_holds") > 0,
        available_seats=closing_seats,
    )
    holds = update_rows(
        snapshot.holds, snapshot.holds, is_active() & is_expired, status="EXPIRED"
    )
    return Transition(report, Snapshot(flights, holds))


def split_failed_bookings(
    bookings: DataFrame, holds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bookings into (valid, failed). Failed bookings are CONFIRMED but never had a hold."""
    held_booking_ids = holds.select(
        exact_id(col("booking_id")).alias("id"), lit(True).alias("held")
    )
    flagged = checkpointed(bookings.join(held_booking_ids.distinct(), "id", "left"))
    is_failed = is_confirmed() & col("held").isNull()
    return flagged.where(~is_failed).drop("held"), flagged.where(is_failed).drop("held")


def release_orphan_holds(snapshot: Snapshot) -> Transition:
    """Release all ACTIVE holds and their seats, except the first of each CONFIRMED booking."""
    holds = snapshot.holds.withColumn("booking", exact_id(col("booking_id")))
    confirmed = snapshot.bookings.where(is_confirmed()).select(
        col("id").alias("booking")
    )
    valid_hold_ids = (
        holds.where(is_active())
        .groupBy("booking")
        .agg(F.min("id").alias("rightful_id"))
        .join(confirmed, "booking", "left_semi")
    )
    holds = checkpointed(lookup_join(holds, valid_hold_ids, ["booking"]))
    should_release = is_active() & ~col("id").eqNullSafe(col("rightful_id"))
    holds_to_release = with_flight_key(holds.where(should_release)).withColumn(
        "change", col("seat_count")
    )

    flights = checkpointed(apply_seat_movements(snapshot.flights, holds_to_release))
    closing_seats = flights.where("changed").select(
        col("id").alias("flight"), "available_seats"
    )
    report = lookup_join(holds_to_release, closing_seats, ["flight"]).select(
        col("id").alias("hold_id"),
        "booking_id",
        when(col("rightful_id").isNull(), "ORPHAN")
        .otherwise("SURPLUS")
        .alias("reason"),
        col("seat_count").alias("seats_returned"),
        when(col("available_seats").isNotNull(), col("flight")).alias("flight_id"),
        "available_seats",
    )
    holds = update_rows(snapshot.holds, holds, should_release, status="RELEASED")
    bookings = snapshot.bookings.withColumn("changed", lit(False))
    return Transition(report, Snapshot(flights, holds, bookings))


def cancel_bookings_on_cancelled_flights(snapshot: Snapshot) -> Transition:
    """Cancel every CONFIRMED booking on a CANCELLED flight; the report lists the refunds."""
    cancelled_flights = snapshot.flights.where(col("status") == "CANCELLED")
    confirmed = snapshot.bookings.where(is_confirmed()).select(
        col("id").alias("booking_id"),
        parse_id(col("flight_id")).alias("flight_id"),
        "passenger_email",
        col("total_price").alias("refund"),
    )
    refunds = lookup_join(
        confirmed,
        cancelled_flights.select(col("id").alias("flight_id")),
        ["flight_id"],
        "left_semi",
    )
    refunds = checkpointed(lookup_holds(refunds, snapshot.holds))

    movements = refunds.dropna(subset="hold_id").select(
        "booking_id",
        parse_id(col("hold_flight_id")).alias("flight"),
        col("seats_returned").alias("change"),
    )
    return Transition(
        refunds.select(
            *confirmed.columns, zeroifnull("seats_returned").alias("seats_returned")
        ),
        Snapshot(
            apply_seat_movements(snapshot.flights, movements),
            release_holds(snapshot.holds, movements),
            mark_cancelled(snapshot.bookings, refunds),
        ),
    )


def build_repair_report(
    dropped: DataFrame,
    refunds: DataFrame,
    holds: tuple[DataFrame, DataFrame],
    faults: tuple[DataFrame, DataFrame],
) -> DataFrame:
    """Summarize a repair per ``booking_id``. ``holds`` and ``faults`` are (before, after) pairs."""
    booking_id = col("booking_id").cast("string")
    dropped = dropped.withColumnRenamed("id", "booking_id")
    released = (
        holds[0].where(is_active()).join(holds[1].where(is_active()), "id", "left_anti")
    )
    audit_records = union_by_name(
        dropped.select(booking_id, lit("DROPPED").alias("did")),
        refunds.select(booking_id, lit("CANCELLED").alias("did"), "refund"),
        released.select(booking_id, "seat_count"),
        faults[0].select(booking_id, col("fault").alias("faults_before")),
        faults[1].select(booking_id, col("fault").alias("faults_after")),
    )
    return audit_records.groupBy("booking_id").agg(
        coalesce(F.max("did"), lit("NONE")).alias("booking_action"),
        F.max("refund").alias("refund"),
        count("seat_count").alias("holds_released"),
        zeroifnull(F.sum("seat_count")).alias("seats_released"),
        *(
            array_join(sort_array(collect_set(name)), ",").alias(name)
            for name in ("faults_before", "faults_after")
        ),
    )
