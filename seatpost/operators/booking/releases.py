"""Apply commands that only release seats. These need no sequential admission step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from seatpost.functions import codes
from seatpost.operators.booking.state import (
    Snapshot,
    Transition,
    is_confirmed,
    lookup_flights,
    mark_cancelled,
    lookup_holds,
    apply_seat_movements,
    release_holds,
)
from seatpost.operators.keyed import lookup_join
from seatpost.operators.ordered import with_running_totals, running_sum


def cancel_bookings(snapshot: Snapshot, commands: DataFrame) -> Transition:
    """Apply only the cancel commands. A booking is cancelled even if it has no hold to release."""
    cancels = commands.where(col("op") == "cancel")
    report, inventory = _apply_releases(snapshot, cancels)
    confirmed = snapshot.bookings.where(is_confirmed()).select(
        col("id").alias("booking_id"), lit(True).alias("stood")
    )
    report = lookup_join(report, confirmed, ["booking_id"]).withColumns(
        {
            "http_status": codes.http_status(lit("cancel_booking"), col("outcome")),
            "was_confirmed": col("stood").isNotNull() & col("first_try"),
        }
    )
    bookings = mark_cancelled(snapshot.bookings, cancels)
    return Transition(report.drop("stood"), inventory._replace(bookings=bookings))


def release_reservations(snapshot: Snapshot, commands: DataFrame) -> Transition:
    """Apply only the release commands."""
    return _apply_releases(snapshot, commands.where(col("op") == "release"))


def _apply_releases(snapshot: Snapshot, releases: DataFrame) -> Transition:
    """Release each booking's hold and return its seats to the flight.

    No seats are claimed, so only a booking's first command matters and availability is a
    running sum.
    """
    first_releases = releases.groupBy("booking_id").agg(F.min("seq").alias("seq"))
    first_releases = lookup_holds(first_releases, snapshot.holds).withColumnRenamed(
        "hold_flight_id", "flight_id"
    )
    first_releases = lookup_flights(first_releases, snapshot.flights).withColumn(
        "change", col("seats_returned")
    )
    first_releases = with_running_totals(
        first_releases, ["flight"], ["seq"], returned_so_far=running_sum("change")
    )

    has_hold = col("hold_id").isNotNull()
    log = releases.select("seq", "booking_id").distinct()
    report = log.join(first_releases, ["seq", "booking_id"], "left").select(
        "seq",
        "booking_id",
        when(has_hold, codes.OK).otherwise(codes.NOT_FOUND).alias("outcome"),
        col("returned_so_far").isNotNull().alias("first_try"),
        "hold_id",
        "flight_id",
        "seats_returned",
        when(has_hold, col("available_seats") + col("returned_so_far")).alias(
            "seats_left"
        ),
    )
    movements = first_releases.where(has_hold)
    flights = apply_seat_movements(snapshot.flights, movements)
    holds = release_holds(snapshot.holds, movements)
    return Transition(report, Snapshot(flights, holds))
