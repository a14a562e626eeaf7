"""Queries on the booking tables: single lookups and batch lookups for DataFrames of requests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from seatpost.functions import codes
from seatpost.functions.fares import is_bookable, total_price
from seatpost.operators.booking.state import is_active
from seatpost.operators.booking.views import booking_record, booking_view, flight_record
from seatpost.operators.keyed import fan_out_join, lookup_join
from seatpost.operators.ordered import with_running_totals, running_count

SEARCH_KEY = ["origin", "destination", "departure_date"]


def search_by_route(
    flights: DataFrame, origin: str, destination: str, day: date | None = None
) -> DataFrame:
    """Filter flights by route and optional date, including sold-out and cancelled flights."""
    matches = flights.where(
        (col("origin") == origin) & (col("destination") == destination)
    )
    return matches if day is None else matches.where(col("departure_date") == day)


def get_by_id(df: DataFrame, record_id: int) -> DataFrame:
    """Return the flight or booking with the given id, in any status; empty if not found."""
    return df.where(col("id") == record_id)


def get_passenger_bookings(bookings: DataFrame, email: str) -> DataFrame:
    """Return a passenger's bookings, including cancelled ones, newest first."""
    return bookings.where(col("passenger_email") == email).orderBy(desc("id"))


def get_active_reservations(
    holds: DataFrame, booking_id: str | None = None
) -> DataFrame:
    """Return the ACTIVE holds, optionally filtered to one booking."""
    active = holds.where(is_active())
    return (
        active if booking_id is None else active.where(col("booking_id") == booking_id)
    )


def get_bookable_flights(flights: DataFrame, seats: int) -> DataFrame:
    """Return the flights bookable for ``seats`` passengers, with the total price."""
    return flights.where(is_bookable(seats)).select(
        col("id").alias("flight_id"),
        *SEARCH_KEY,
        "available_seats",
        total_price(col("price"), lit(seats)).alias("total_price"),
    )


def explode_search_keys(flights: DataFrame) -> DataFrame:
    """Emit each flight twice: with its date, and with a null date to match undated searches."""
    return flights.withColumn(
        "departure_date", explode(array("departure_date", lit(None)))
    )


def find_search_hits(searches: DataFrame, flights: DataFrame) -> DataFrame:
    """Return one row per search (``seq`` and ``SEARCH_KEY``) and matching flight."""
    return fan_out_join(
        searches, explode_search_keys(flights), SEARCH_KEY, spread_by="seq"
    )


def summarize_searches(searches: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``hits``, ``bookable_hits`` and the bookable hits' ``lowest_price`` to each search.

    Flights are aggregated before the join to avoid materializing the individual hits.
    """
    flight_stats = (
        explode_search_keys(flights)
        .groupBy(SEARCH_KEY)
        .agg(
            count("*").alias("hits"),
            count_if(is_bookable()).alias("bookable_hits"),
            F.min(when(is_bookable(), col("price"))).alias("lowest_price"),
        )
    )
    joined = lookup_join(searches, flight_stats, SEARCH_KEY, match_nulls=True)
    return joined.fillna(0, ["hits", "bookable_hits"])


def build_search_responses(
    searches: DataFrame, flights: DataFrame, page_size: int = 500
) -> DataFrame:
    """Build each search's response, with ``flights`` as an array of records sorted by id.

    A search without hits gets an empty array. Results longer than ``page_size`` are paginated,
    one row per ``page``. Each page is built once and shared by all searches with the same key.
    """
    search_keys = searches.select(SEARCH_KEY).distinct()
    keyed_flights = explode_search_keys(flights).select(
        *SEARCH_KEY, "id", flight_record().alias("record")
    )
    matches = lookup_join(
        keyed_flights, search_keys, SEARCH_KEY, "left_semi", match_nulls=True
    )
    pages = (
        with_running_totals(matches, SEARCH_KEY, ["id"], position=running_count())
        .groupBy(*SEARCH_KEY, ceil(col("position") / page_size).alias("page"))
        .agg(
            sort_array(collect_list(struct("id", "record")))["record"].alias("flights")
        )
    )
    responses = lookup_join(search_keys, pages, SEARCH_KEY, match_nulls=True)
    return fan_out_join(searches, responses, SEARCH_KEY, spread_by="seq").select(
        "seq",
        coalesce("page", lit(1)).alias("page"),
        coalesce("flights", array()).alias("flights"),
    )


def get_flights(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the flight in API format, or an error, for each request (``seq``, ``id``)."""
    responses = _get_records(requests, flights, flight_record(), "get_flight")
    status_code = codes.status_code(col("status"), codes.FLIGHT_STATUSES)
    return responses.withColumn(
        "status_code", when(col("outcome") == codes.OK, status_code)
    )


def get_bookings(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the booking in API format, or an error, for each request (``seq``, ``id``)."""
    return _get_records(requests, bookings, booking_record(), "get_booking")


def list_bookings(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the bookings for each ``passenger_email`` in ``requests``, ranked newest first."""
    emails = requests.select("passenger_email").distinct()
    matches = lookup_join(
        bookings.drop("updated_at"), emails, ["passenger_email"], "left_semi"
    )
    newest_first = [bitwise_not("id")]
    ranked = with_running_totals(
        matches,
        ["passenger_email"],
        newest_first,
        stand_in=bookings,
        list_position=running_count(),
    )
    return booking_view(ranked, "list_position")


def lookup_outcome(is_found: Column) -> Column:
    """Return the outcome code of a lookup by ``id``: INVALID_ID, OK or NOT_FOUND."""
    is_invalid = col("id").isNull()
    return (
        when(is_invalid, codes.INVALID_ID)
        .when(is_found, codes.OK)
        .otherwise(codes.NOT_FOUND)
    )


def _get_records(
    requests: DataFrame, table: DataFrame, record: Column, operation: str
) -> DataFrame:
    joined = lookup_join(requests, table.select("id", record.alias("record")), ["id"])
    joined = joined.withColumn("outcome", lookup_outcome(col("record").isNotNull()))
    status = codes.http_status(lit(operation), col("outcome"))
    return joined.select("seq", "outcome", status.alias("http_status"), "record.*")
