"""Column expressions for booking prices, seat hold expiry and availability."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, try_multiply

from seatpost.functions.times import add_duration

HOLD_LIFETIME = timedelta(hours=1)

# 64-bit prices are summed in this type to avoid overflow.
MONEY_TYPE = "decimal(38,0)"


def total_price(price: Column, seats: Column) -> Column:
    """Return the total price of ``seats`` seats, or null on 64-bit overflow."""
    return try_multiply(price.cast("long"), seats.cast("long"))


def hold_expiry(ts: Column | str) -> Column:
    """Return the expiry timestamp of a hold created at ``ts``."""
    return add_duration(ts, HOLD_LIFETIME)


def is_bookable(seats: int = 1) -> Column:
    """Return whether a flight is scheduled and has at least ``seats`` seats available."""
    return (col("status") == "SCHEDULED") & (col("available_seats") >= seats)
