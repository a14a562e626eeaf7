"""Sales and demand reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    try_divide,
    when,
    zeroifnull,
)

from seatpost.functions.fares import MONEY_TYPE
from seatpost.functions.ids import parse_id
from seatpost.functions.times import utc_day
from seatpost.operators.booking.lookups import summarize_searches
from seatpost.operators.booking.state import (
    Snapshot,
    is_active,
    is_confirmed,
    aggregate_per_flight,
)
from seatpost.operators.keyed import rollup_subtotals, top_per_key


def flight_occupancy(snapshot: Snapshot) -> DataFrame:
    """Report available seats, ACTIVE holds and booking counts per flight."""
    hold_stats = aggregate_per_flight(
        snapshot.flights.select("id", col("available_seats").cast("bigint")),
        snapshot.holds.where(is_active()),
        active_holds=count("*"),
        held_seats=F.sum("seat_count"),
    )
    occupancy = aggregate_per_flight(
        hold_stats,
        snapshot.bookings,
        confirmed_bookings=count_if(is_confirmed()),
        cancelled_bookings=count_if(col("status") == "CANCELLED"),
    )
    return occupancy.withColumnRenamed("id", "flight_id")


def route_revenue(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Roll up seats sold, revenue, cancellations and load factor by airline, route and day."""
    sales = aggregate_per_flight(
        flights,
        bookings,
        seats_sold=F.sum(when(is_confirmed(), col("seats"))),
        revenue=F.sum(when(is_confirmed(), col("total_price").cast(MONEY_TYPE))),
        cancelled_bookings=count_if(col("status") == "CANCELLED"),
    )
    route_key = ["airline", "origin", "destination"]
    report = rollup_subtotals(
        sales,
        [[*route_key, "departure_date"], route_key, ["airline"]],
        flight_count=count("id"),
        capacity=zeroifnull(F.sum("total_seats")),
        seats_sold=zeroifnull(F.sum("seats_sold")),
        revenue=zeroifnull(F.sum("revenue")),
        cancelled_bookings=zeroifnull(F.sum("cancelled_bookings")),
    )
    return report.withColumn("load_factor", try_divide("seats_sold", "capacity"))


def unmet_demand(searches: DataFrame, flights: DataFrame) -> DataFrame:
    """Count the searches per route that matched no flights or only unbookable flights."""
    no_bookable_hits = col("bookable_hits") == 0
    return (
        summarize_searches(searches, flights)
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("searches"),
            count_if(col("hits") == 0).alias("no_flight"),
            count_if((col("hits") > 0) & no_bookable_hits).alias("none_bookable"),
            (count_if(no_bookable_hits) / count("*")).alias("unmet_share"),
            F.min("lowest_price").alias("lowest_price"),
        )
    )


def most_requested_flights(commands: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` flights per day by exact count of create and reserve commands."""
    requests = commands.where(col("op").isin("create", "reserve")).select(
        "seq",
        utc_day("ts").alias("utc_day"),
        parse_id(col("flight_id")).alias("flight_id"),
    )
    counts = (
        requests.dropna()
        .distinct()
        .groupBy("utc_day", "flight_id")
        .agg(count("*").alias("requests"))
    )
    top_flights = top_per_key(
        counts, ["utc_day"], [desc("requests"), "flight_id"], top_n
    )
    daily_totals = counts.groupBy("utc_day").agg(
        F.sum("requests").alias("day_requests")
    )
    return top_flights.drop("position").join(daily_totals, "utc_day")
