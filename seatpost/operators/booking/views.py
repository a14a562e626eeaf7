"""Projections from stored rows to API response schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from seatpost.functions.codes import HOLD_STATUSES, status_code


def flight_record() -> Column:
    """Build a flight struct with a string id and nested route, omitting date and audit columns."""
    return struct(
        col("id").cast("string").alias("id"),
        "airline",
        "flight_number",
        struct("origin", "destination").alias("route"),
        "departure_time",
        "arrival_time",
        "total_seats",
        "available_seats",
        "price",
        "status",
    )


def booking_record() -> Column:
    """Build a booking struct with a string id and ``seat_count``, omitting ``updated_at``."""
    return struct(
        col("id").cast("string").alias("id"),
        "flight_id",
        "passenger_name",
        "passenger_email",
        col("seats").alias("seat_count"),
        "total_price",
        "status",
        "created_at",
    )


def flight_view(flights: DataFrame) -> DataFrame:
    """Select the fields of ``flight_record`` as top-level columns."""
    return flights.select(flight_record().alias("record")).select("record.*")


def booking_view(bookings: DataFrame, *leading: str) -> DataFrame:
    """Select the ``leading`` columns followed by the fields of ``booking_record``."""
    return bookings.select(*leading, booking_record().alias("record")).select(
        *leading, "record.*"
    )


def reservation_view(holds: DataFrame) -> DataFrame:
    """Project holds to the inventory API schema, where ``reservation_id`` is the booking id."""
    return holds.select(
        col("id").alias("hold_id"),
        col("booking_id").alias("reservation_id"),
        "flight_id",
        "seat_count",
        "status",
        status_code(col("status"), HOLD_STATUSES).alias("status_code"),
        col("expires_at").alias("expire_ts"),
    )
