"""Parse the raw web request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, split_part, when

from seatpost.functions import codes, json_fields
from seatpost.functions.ids import parse_id
from seatpost.functions.times import parse_date

# Web API routes: operation -> (HTTP method, path).
ENDPOINTS = {
    "search_flights": ("GET", "/flights"),
    "get_flight": ("GET", "/flights/{id}"),
    "list_bookings": ("GET", "/bookings"),
    "create_booking": ("POST", "/bookings"),
    "get_booking": ("GET", "/bookings/{id}"),
    "cancel_booking": ("POST", "/bookings/{id}/cancel"),
}

# Booking request body: field -> (decoder, default if missing).
BOOKING_REQUEST_FIELDS = {
    "flight_id": (json_fields.as_text, ""),
    "passenger_name": (json_fields.as_text, ""),
    "passenger_email": (json_fields.as_text, ""),
    "seat_count": (json_fields.as_integer, 0),
}

_EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\z"


def _matches_path(path: str) -> Column:
    if "{id}" not in path:
        return col("url_path") == path
    prefix, suffix = path.split("{id}")
    pattern = rf"\A{prefix}[^/]+{suffix}\z"
    return col("url_path").startswith(prefix) & col("url_path").rlike(pattern)


def matches_operation(operation: str) -> Column:
    """Check whether a request's method and path exactly match those of ``operation``."""
    method, path = ENDPOINTS[operation]
    return (col("http_method") == method) & _matches_path(path)


def find_unrouted_requests(requests: DataFrame) -> DataFrame:
    """Return the ``seq`` and ``outcome`` of each request that matches no endpoint.

    OPTIONS (browser preflight) requests succeed on any path.
    """
    is_routed = lit(False)
    is_known_path = lit(False)
    for operation, (_, path) in ENDPOINTS.items():
        is_routed = is_routed | matches_operation(operation)
        is_known_path = is_known_path | _matches_path(path)
    outcome = (
        when(col("http_method") == "OPTIONS", codes.OK)
        .when(is_known_path, codes.WRONG_METHOD)
        .otherwise(codes.UNKNOWN_PATH)
    )
    return requests.where(~is_routed).select("seq", outcome.alias("outcome")).distinct()


def parse_id_requests(requests: DataFrame, operation: str) -> DataFrame:
    """Extract ``seq``, ``ts`` and the path ``id`` (null if invalid) from ``operation`` requests."""
    record_id = parse_id(split_part("url_path", lit("/"), lit(3)))
    return (
        requests.where(matches_operation(operation))
        .select("seq", "ts", record_id.alias("id"))
        .distinct()
    )


def parse_search_requests(requests: DataFrame) -> DataFrame:
    """Parse flight searches. A search is ``valid`` if it has a route and any date given parses."""
    raw_date = col("params.departure_date")
    has_route = col("params.origin").isNotNull() & col("params.destination").isNotNull()
    searches = requests.where(matches_operation("search_flights")).select(
        "seq",
        "params.origin",
        "params.destination",
        parse_date(raw_date).alias("departure_date"),
        (has_route & (raw_date.isNull() | parse_date(raw_date).isNotNull())).alias(
            "valid"
        ),
    )
    return searches.distinct()


def get_valid_searches(requests: DataFrame) -> DataFrame:
    """Return valid ``parse_search_requests`` rows; a null ``departure_date`` means any day."""
    return parse_search_requests(requests).where("valid").drop("valid")


def parse_list_requests(requests: DataFrame) -> DataFrame:
    """Extract ``seq`` and ``passenger_email`` (null if missing) from ``list_bookings`` requests."""
    return (
        requests.where(matches_operation("list_bookings"))
        .select("seq", "params.passenger_email")
        .distinct()
    )


def parse_booking_requests(requests: DataFrame) -> DataFrame:
    """Parse the body of each ``create_booking`` request using ``BOOKING_REQUEST_FIELDS``.

    ``outcome`` is MALFORMED if the body is not a JSON object, a field has the wrong type or the
    email is invalid. Malformed rows have null fields and keep the raw ``body``; other rows have
    a null ``body``. Ranges and lengths are validated later, when the booking is created.
    """
    create_requests = (
        requests.where(matches_operation("create_booking"))
        .select("seq", "ts", "body")
        .distinct()
    )
    # Wrap the parse in a generator (explode) so downstream filters do not re-parse the body.
    parsed = create_requests.select(
        "*", explode(array(json_fields.members(col("body")))).alias("all")
    )
    extracted = parsed.withColumns(
        {
            name: json_fields.get_member(col("all"), name)
            for name in BOOKING_REQUEST_FIELDS
        }
    )

    email = json_fields.as_text(col("passenger_email"))
    is_well_formed = col("all").isNotNull() & (
        email.isNull() | email.rlike(_EMAIL_PATTERN)
    )
    fields = []
    for name, (decode, default) in BOOKING_REQUEST_FIELDS.items():
        value = decode(col(name))
        is_well_formed &= col(name).isNull() | value.isNotNull()
        fields.append(when(col("sound"), coalesce(value, lit(default))).alias(name))
    return extracted.withColumn("sound", is_well_formed).select(
        "seq",
        "ts",
        when(col("sound"), codes.OK).otherwise(codes.MALFORMED).alias("outcome"),
        *fields,
        when(~col("sound"), col("body")).alias("body"),
    )
