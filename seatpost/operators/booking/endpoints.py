"""Replay a log of raw web API requests, including writes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from seatpost.functions import codes
from seatpost.functions.ids import exact_id
from seatpost.operators.booking import requests as decode
from seatpost.operators.booking.commands import apply_booking_commands
from seatpost.operators.booking.lookups import (
    SEARCH_KEY,
    lookup_outcome,
    find_search_hits,
    summarize_searches,
)
from seatpost.operators.booking.state import Snapshot, Transition, lookup_flights
from seatpost.operators.booking.views import booking_record, flight_record
from seatpost.operators.keyed import fan_out_join, lookup_join, union_by_name
from seatpost.operators.ordered import (
    WindowFrame,
    with_running_totals,
    assign_ids,
    highest_id,
    running_count,
    running_max,
    running_min,
)
from seatpost.sources.workspace import checkpointed, map_concurrently

# Sentinel ``from_seq`` for row versions that predate the log.
BEFORE_LOG_SEQ = -(2**63)

_EMAIL_KEY = ["passenger_email"]


class Versions(NamedTuple):
    """Flight and booking versions, valid from ``from_seq`` (inclusive) to ``to_seq`` (exclusive).

    A row's latest version has a null ``to_seq``.
    """

    flights: DataFrame
    bookings: DataFrame


def apply_booking_requests(
    snapshot: Snapshot, parsed_requests: DataFrame
) -> Transition:
    """Create bookings from the output of ``parse_booking_requests``, assigning each a new id.

    The report has one row per request, with a ``booking`` record for each successful request.
    """
    creates = checkpointed(_build_create_commands(snapshot, parsed_requests))
    write_results, tables = apply_booking_commands(snapshot, creates)
    new_bookings = _created_bookings(creates, write_results).select(
        "seq", booking_record().alias("booking")
    )
    created_id = when(col("outcome") == codes.OK, col("booking_id"))
    report = union_by_name(
        write_results.join(new_bookings, "seq", "left"),
        _malformed_requests(parsed_requests),
    ).select(
        "seq",
        "outcome",
        codes.http_status(lit("create_booking"), col("outcome")).alias("http_status"),
        created_id.alias("booking_id"),
        "total_price",
        "seats_left",
        "booking",
    )
    return Transition(report, tables)


def replay_requests(
    snapshot: Snapshot, requests: DataFrame
) -> tuple[Transition, Versions]:
    """Compute the response to every request in a log, with each read reflecting earlier writes.

    Reads have no side effects, so writes are applied first and each read then looks up the state
    as of its own ``seq``. The report has one row per request, with the number of ``items`` in its
    response. A single ``flight`` or ``booking`` is included inline. Lists would duplicate rows
    across requests, so the report stores only their lookup keys, for ``expand_list_responses``.

    If the log has a ``next_booking_id`` column, it supplies the id of each new booking.
    """
    parsed_requests = checkpointed(decode.parse_booking_requests(requests).drop("body"))
    if "next_booking_id" in requests.columns:
        booking_ids = requests.select(
            "seq", col("next_booking_id").alias("booking_id")
        ).distinct()
        creates = (
            _valid_requests(parsed_requests)
            .join(booking_ids, "seq")
            .withColumn("op", lit("create"))
        )
    else:
        creates = _build_create_commands(snapshot, parsed_requests)
    cancels = decode.parse_id_requests(requests, "cancel_booking").withColumnRenamed(
        "id", "booking_id"
    )
    valid_cancels = cancels.dropna(subset="booking_id").withColumn("op", lit("cancel"))
    commands = checkpointed(union_by_name(creates, valid_cancels))
    write_results, tables = apply_booking_commands(snapshot, commands)
    histories = [
        _flight_versions(snapshot.flights, write_results),
        _booking_history(snapshot.bookings, commands, write_results),
    ]
    flight_versions, booking_history = map_concurrently(
        requests.sparkSession, checkpointed, histories
    )

    invalid_cancels = cancels.where(col("booking_id").isNull())
    responses = union_by_name(
        _search_responses(requests, snapshot.flights),
        _flight_responses(requests, flight_versions),
        _booking_responses(requests, booking_history, write_results),
        _list_responses(requests, booking_history),
        _with_operation("create_booking", _malformed_requests(parsed_requests)),
        _with_operation(
            "cancel_booking",
            invalid_cancels.select("seq", lit(codes.INVALID_ID).alias("outcome")),
        ),
        decode.find_unrouted_requests(requests),
    )
    has_item = col("flight").isNotNull() | col("booking").isNotNull()
    report = responses.select(
        "seq",
        "operation",
        "outcome",
        codes.http_status(col("operation"), col("outcome")).alias("http_status"),
        coalesce("items", has_item.cast("bigint")).alias("items"),
        *SEARCH_KEY,
        *_EMAIL_KEY,
        "flight",
        "booking",
    )
    return Transition(report, tables), Versions(
        flight_versions, _booking_versions(booking_history)
    )


def expand_list_responses(responses: DataFrame, versions: Versions) -> DataFrame:
    """Expand list responses into one row per ``seq`` and ``flight`` or ``booking``."""
    ok_responses = responses.where(col("outcome") == codes.OK)
    searches = ok_responses.where("operation = 'search_flights'").select(
        "seq", *SEARCH_KEY
    )
    routes = versions.flights.where("to_seq IS NULL").select("id", *SEARCH_KEY)
    flights = _flights_as_of(
        find_search_hits(searches, routes).select("seq", "id"), versions.flights
    )
    list_requests = ok_responses.where("operation = 'list_bookings'").select(
        "seq", *_EMAIL_KEY
    )
    bookings = fan_out_join(
        list_requests, versions.bookings, _EMAIL_KEY, spread_by="seq"
    )
    bookings = bookings.where("from_seq <= seq AND (to_seq IS NULL OR seq < to_seq)")
    return union_by_name(
        flights.drop("id"), bookings.select("seq", booking_record().alias("booking"))
    )


def _with_operation(operation: str, df: DataFrame) -> DataFrame:
    return df.withColumn("operation", lit(operation))


def _malformed_requests(parsed_requests: DataFrame) -> DataFrame:
    return parsed_requests.where(col("outcome") == codes.MALFORMED).select(
        "seq", "outcome"
    )


def _valid_requests(parsed_requests: DataFrame) -> DataFrame:
    return parsed_requests.where(col("outcome") == codes.OK).select(
        "seq", "ts", *decode.BOOKING_REQUEST_FIELDS
    )


def _build_create_commands(snapshot: Snapshot, parsed_requests: DataFrame) -> DataFrame:
    """Convert successfully parsed requests to create commands.

    As with a database sequence, every request for a scheduled flight consumes the next id, and a
    request that is later rejected leaves a gap.
    """
    valid_requests = _valid_requests(parsed_requests)
    needs_id = col("flight_status") == "SCHEDULED"
    numbered_requests = with_running_totals(
        lookup_flights(valid_requests, snapshot.flights),
        [],
        ["seq"],
        drawn=running_count(needs_id),
    )
    return _allocate_booking_ids(numbered_requests, snapshot).select(
        *valid_requests.columns,
        when(needs_id, col("free_id")).alias("booking_id"),
        lit("create").alias("op"),
    )


def _allocate_booking_ids(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``free_id``: the ``drawn``-th id above the maximum booking id that no hold references.

    Holds for deleted or external bookings may reference ids that have not been allocated yet.
    """
    max_id = highest_id(snapshot.bookings)
    referenced_ids = snapshot.holds.select(exact_id(col("booking_id")).alias("held"))
    reserved_ids = referenced_ids.where(col("held") > max_id)
    if reserved_ids.isEmpty():
        return df.withColumn("free_id", col("drawn") + max_id)
    ranked_ids = assign_ids(
        reserved_ids.distinct(), ["held"], after=max_id, name="packed"
    )
    ids_to_skip = ranked_ids.select(
        "held", (col("held") - col("packed")).alias("drawn")
    )
    is_reserved_id = col("held").isNotNull()
    sort_keys = ["drawn", is_reserved_id.cast("int"), coalesce("seq", "held")]
    merged = with_running_totals(
        union_by_name(df, ids_to_skip),
        [],
        sort_keys,
        skipped=running_count(is_reserved_id),
    )
    free_id = col("drawn") + col("skipped") + max_id
    return merged.where(~is_reserved_id).withColumn("free_id", free_id)


def _is_successful_create() -> Column:
    return (col("op") == "create") & (col("outcome") == codes.OK)


def _created_bookings(commands: DataFrame, write_results: DataFrame) -> DataFrame:
    """Return the booking for each successful create, as of that command's ``seq``."""
    return commands.join(
        write_results.where(_is_successful_create()).select("seq", "total_price"), "seq"
    ).select(
        "seq",
        col("booking_id").alias("id"),
        "flight_id",
        "passenger_name",
        "passenger_email",
        col("seat_count").try_cast("int").alias("seats"),
        "total_price",
        lit("CONFIRMED").alias("status"),
        col("ts").alias("created_at"),
    )


def _booking_history(
    stored_bookings: DataFrame, commands: DataFrame, write_results: DataFrame
) -> DataFrame:
    """Return each booking's initial state with its creation and cancellation seq, if in the log."""
    key_columns = [col("booking_id").alias("id"), "seq"]
    creations = (
        write_results.where(_is_successful_create())
        .select(key_columns)
        .withColumnRenamed("seq", "made_at")
    )
    cancellations = (
        lookup_join(
            write_results.where(col("op") == "cancel").select(key_columns),
            creations,
            ["id"],
        )
        .where("made_at IS NULL OR made_at < seq")
        .groupBy("id")
        .agg(F.min("seq").alias("cancelled_at"))
    )
    new_bookings = _created_bookings(commands, write_results).withColumnRenamed(
        "seq", "made_at"
    )
    return union_by_name(stored_bookings, new_bookings).join(
        cancellations, "id", "left"
    )


def _booking_versions(history: DataFrame) -> DataFrame:
    initial_columns = {
        "from_seq": coalesce("made_at", lit(BEFORE_LOG_SEQ)),
        "to_seq": col("cancelled_at"),
    }
    cancelled_columns = {"from_seq": col("cancelled_at"), "status": lit("CANCELLED")}
    cancelled_versions = history.dropna(subset="cancelled_at").withColumns(
        cancelled_columns
    )
    return union_by_name(history.withColumns(initial_columns), cancelled_versions).drop(
        "made_at", "cancelled_at"
    )


def _flight_versions(flights: DataFrame, write_results: DataFrame) -> DataFrame:
    opening_balances = flights.select(
        "id", lit(BEFORE_LOG_SEQ).alias("from_seq"), "available_seats"
    )
    balances = opening_balances.union(
        write_results.dropna(subset="change").select("flight", "seq", "seats_left")
    )
    next_seq = running_min("from_seq", WindowFrame.AFTER)
    balances = with_running_totals(
        balances, ["id"], ["from_seq"], stand_in=balances, to_seq=next_seq
    )
    versions = lookup_join(balances, flights.drop("available_seats"), ["id"])
    return versions.select(*flights.columns, "from_seq", "to_seq")


def _flights_as_of(reads: DataFrame, versions: DataFrame) -> DataFrame:
    """Look up each read's ``flight`` by ``id`` as of its ``seq``, or null if there is no match."""
    balance = struct("from_seq", "available_seats").alias("level")
    timeline = union_by_name(
        reads, versions.select("id", col("from_seq").alias("seq"), balance)
    )
    is_read = col("level").isNull()
    forward_filled = with_running_totals(
        timeline, ["id"], ["seq", is_read.cast("int")], then=running_max("level")
    )
    joined = lookup_join(
        forward_filled.where(is_read), versions.where("to_seq IS NULL"), ["id"]
    )
    flight = when(col("status").isNotNull(), flight_record()).alias("flight")
    joined = joined.withColumn("available_seats", col("then.available_seats"))
    return joined.select("seq", "id", flight)


def _with_booking_as_of(df: DataFrame) -> DataFrame:
    """Add ``booking``: the joined history row as of ``seq``, or null if not yet created."""
    status = when(col("cancelled_at") <= col("seq"), "CANCELLED").otherwise(
        col("status")
    )
    booking_exists = expr("status IS NOT NULL AND (made_at IS NULL OR made_at <= seq)")
    return df.withColumn("status", status).withColumn(
        "booking", when(booking_exists, booking_record())
    )


def _booking_responses(
    requests: DataFrame, history: DataFrame, write_results: DataFrame
) -> DataFrame:
    """Build responses for the get, create and cancel booking operations."""
    reads = _with_operation(
        "get_booking", decode.parse_id_requests(requests, "get_booking").drop("ts")
    )
    writes = write_results.select(
        "seq",
        col("booking_id").alias("id"),
        concat("op", lit("_booking")).alias("operation"),
        "outcome",
    )
    joined = _with_booking_as_of(
        lookup_join(union_by_name(reads, writes), history, ["id"])
    )
    outcome = coalesce("outcome", lookup_outcome(col("booking").isNotNull()))
    response_booking = when(outcome == codes.OK, col("booking"))
    return joined.select(
        "seq", "operation", outcome.alias("outcome"), response_booking.alias("booking")
    )


def _list_responses(requests: DataFrame, history: DataFrame) -> DataFrame:
    creations = history.select(
        *_EMAIL_KEY, "id", coalesce("made_at", lit(BEFORE_LOG_SEQ)).alias("seq")
    )
    timeline = union_by_name(decode.parse_list_requests(requests), creations)
    is_request = col("id").isNull()
    sort_keys = ["seq", is_request.cast("int"), zeroifnull("id")]
    booking_counts = with_running_totals(
        timeline, _EMAIL_KEY, sort_keys, items=running_count(~is_request)
    )
    outcome = when(col("passenger_email").isNull(), codes.MALFORMED).otherwise(codes.OK)
    return _with_operation(
        "list_bookings", booking_counts.where(is_request).withColumn("outcome", outcome)
    )


def _search_responses(requests: DataFrame, flights: DataFrame) -> DataFrame:
    searches = summarize_searches(decode.parse_search_requests(requests), flights)
    outcome = when(col("valid"), codes.OK).otherwise(codes.MALFORMED).alias("outcome")
    item_count = when(col("valid"), col("hits")).alias("items")
    return _with_operation(
        "search_flights", searches.select("seq", *SEARCH_KEY, outcome, item_count)
    )


def _flight_responses(requests: DataFrame, versions: DataFrame) -> DataFrame:
    lookup_results = _flights_as_of(
        decode.parse_id_requests(requests, "get_flight").drop("ts"), versions
    )
    return _with_operation(
        "get_flight",
        lookup_results.withColumn("outcome", lookup_outcome(col("flight").isNotNull())),
    )
