"""Query and export the booking snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seatpost.operators.booking import lookups, requests, views
from seatpost.sources.documents import (
    BOOKING_DOCUMENT_SCHEMA,
    FLIGHT_DOCUMENT_SCHEMA,
    json_table,
    read_documents,
)
from seatpost.sources.store import Store
from seatpost.sources.tables import read_table, read_tables

FLIGHT_DOCUMENTS = json_table("flight_documents")
BOOKING_DOCUMENTS = json_table("booking_documents")


def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each search to flights by route and optional date, returning one row per match."""
    request_log, flights = read_tables(spark, data_dir, "api_requests", "flights")
    return lookups.find_search_hits(
        requests.get_valid_searches(request_log), flights
    ).select(
        "seq",
        col("id").alias("flight_id"),
        "flight_number",
        "departure_time",
        "available_seats",
        "price",
        "status",
    )


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of matching flights for each search, empty if there are none."""
    request_log, flights = read_tables(spark, data_dir, "api_requests", "flights")
    return lookups.build_search_responses(
        requests.get_valid_searches(request_log), flights
    )


def get_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight in the API schema, or an error, for each ``get_flight`` request."""
    request_log, flights = read_tables(spark, data_dir, "api_requests", "flights")
    return lookups.get_flights(
        requests.parse_id_requests(request_log, "get_flight"), flights
    )


def get_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking in the API schema, or an error, for each ``get_booking`` request."""
    request_log, bookings = read_tables(spark, data_dir, "api_requests", "bookings")
    return lookups.get_bookings(
        requests.parse_id_requests(request_log, "get_booking"), bookings
    )


def list_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bookings for each requested passenger email, newest first."""
    request_log, bookings = read_tables(spark, data_dir, "api_requests", "bookings")
    return lookups.list_bookings(requests.parse_list_requests(request_log), bookings)


def active_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active seat holds in the inventory response schema."""
    holds = read_table(spark, data_dir, "seat_reservations")
    return views.reservation_view(lookups.get_active_reservations(holds))


def bookable_flights(spark: SparkSession, data_dir: str, seats: int = 4) -> DataFrame:
    """List the flights that can be booked for the given number of seats, with the total price."""
    return lookups.get_bookable_flights(read_table(spark, data_dir, "flights"), seats)


def export_flights_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all flights as JSON Lines in the API schema, and read them back."""
    store = Store(spark, out_dir)
    flights = read_table(spark, data_dir, "flights")
    store.commit(FLIGHT_DOCUMENTS.replace(views.flight_view(flights)))
    return read_documents(store, FLIGHT_DOCUMENTS.name, FLIGHT_DOCUMENT_SCHEMA)


def export_bookings_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all bookings as JSON Lines in the API schema, and read them back."""
    store = Store(spark, out_dir)
    bookings = read_table(spark, data_dir, "bookings")
    store.commit(BOOKING_DOCUMENTS.replace(views.booking_view(bookings)))
    return read_documents(store, BOOKING_DOCUMENTS.name, BOOKING_DOCUMENT_SCHEMA)
