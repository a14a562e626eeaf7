"""Training examples for the risk models, using only features available at prediction time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    lower,
    substring_index,
    try_divide,
)

from seatpost.functions.times import DAY, to_micros, micros_between
from seatpost.models.risk import RiskSpec
from seatpost.operators.booking.state import with_flight_key
from seatpost.operators.delivery.attempts import get_first_reports
from seatpost.operators.delivery.policy import ATTEMPT_KEY, failed
from seatpost.operators.keyed import lookup_join

DELIVERY_FAILURE = RiskSpec(
    label="failed",
    case="notification_id",
    categories=["channel", "provider", "attempt_num", "kind"],
    numbers=[],
    subject=["user_id", "channel"],
)

CANCELLATION = RiskSpec(
    label="cancelled",
    case="booking_id",
    categories=["airline", "email_domain", "lead_unknown"],
    numbers=["lead_days", "log_seats", "log_fare"],
    subject=["email"],
)

# Cap on booking lead time; longer lead times add no predictive signal.
_MAX_LEAD_DAYS = 365.0


def build_delivery_examples(results: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return each delivery attempt with its timestamp, features and ``failed`` label."""
    requests = notifications.select("notification_id", "user_id", "kind").distinct()
    attempts = get_first_reports(results, "ts", "provider", "result")
    return lookup_join(attempts, requests, ["notification_id"]).select(
        *ATTEMPT_KEY, "ts", "provider", "user_id", "kind", failed().alias("failed")
    )


def build_cancellation_examples(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each booking with its features and ``cancelled`` label."""
    timetable = flights.select(col("id").alias("flight"), "airline", "departure_time")
    lead_days = micros_between("created_at", "departure_time") / to_micros(DAY)
    email = lower("passenger_email")
    return lookup_join(with_flight_key(bookings), timetable, ["flight"]).select(
        col("id").alias("booking_id"),
        "airline",
        email.alias("email"),
        substring_index(email, "@", -1).alias("email_domain"),
        lead_days.isNull().alias("lead_unknown"),
        least(greatest(lead_days, lit(0.0)), lit(_MAX_LEAD_DAYS)).alias("lead_days"),
        log("seats").alias("log_seats"),
        log(try_divide("total_price", "seats")).alias("log_fare"),
        (col("status") == "CANCELLED").alias("cancelled"),
    )
