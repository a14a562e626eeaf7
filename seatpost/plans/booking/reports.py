"""Reports on sales, demand, the route network and the calls between the two services."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seatpost.operators.booking import calls, reports, routes
from seatpost.operators.booking.requests import get_valid_searches
from seatpost.sources.tables import read_table, read_tables


def route_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seats sold, load factor, revenue and cancellations by airline, route and day."""
    return reports.route_revenue(*read_tables(spark, data_dir, "flights", "bookings"))


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches per route that found no flights or no bookable flights."""
    request_log, flights = read_tables(spark, data_dir, "api_requests", "flights")
    return reports.unmet_demand(get_valid_searches(request_log), flights)


def hot_flights(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """List each day's most requested flights, where seat contention is highest."""
    return reports.most_requested_flights(
        read_table(spark, data_dir, "booking_commands"), top
    )


def one_stop_connections(
    spark: SparkSession,
    data_dir: str,
    min_layover_minutes: int = 45,
    max_layover_hours: int = 24,
) -> DataFrame:
    """Find the cheapest one-stop itinerary for each search without a bookable direct flight."""
    request_log, flights = read_tables(spark, data_dir, "api_requests", "flights")
    layover_bounds = timedelta(minutes=min_layover_minutes), timedelta(
        hours=max_layover_hours
    )
    return routes.find_one_stop_connections(
        get_valid_searches(request_log), flights, *layover_bounds
    )


def route_reachability(
    spark: SparkSession, data_dir: str, start: str | None = None
) -> DataFrame:
    """Find the fewest legs and their lowest fare to each airport from ``start`` (default: the busiest)."""
    return routes.find_reachable_airports(read_table(spark, data_dir, "flights"), start)


def collapse_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged call attempts into one row per call, with its final code and backoff."""
    return calls.collapse_retries(read_table(spark, data_dir, "call_attempts"))


def failure_streaks(
    spark: SparkSession, data_dir: str, threshold: int = calls.OUTAGE_THRESHOLD
) -> DataFrame:
    """Find outages: consecutive calls by one client that ended in transient errors despite retries."""
    return calls.find_failure_streaks(
        read_table(spark, data_dir, "call_attempts"), threshold
    )


def call_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls that succeeded, recovered on retry or failed, by hour and operation."""
    return calls.summarize_call_reliability(
        read_table(spark, data_dir, "call_attempts")
    )
