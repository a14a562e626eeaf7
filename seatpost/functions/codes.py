"""Booking system statuses and request outcomes, and their numeric codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Statuses are ordered by their 1-based wire codes.
FLIGHT_STATUSES = ("SCHEDULED", "DEPARTED", "CANCELLED", "COMPLETED")
HOLD_STATUSES = ("ACTIVE", "RELEASED", "EXPIRED")
BOOKING_STATUSES = ("CONFIRMED", "CANCELLED")

OK = "OK"
MALFORMED = "MALFORMED"
INVALID_ID = "INVALID_ID"
NOT_FOUND = "NOT_FOUND"
NOT_SCHEDULED = "NOT_SCHEDULED"
CONSTRAINT_VIOLATION = "CONSTRAINT_VIOLATION"
ALREADY_EXISTS = "ALREADY_EXISTS"
RESOURCE_EXHAUSTED = "RESOURCE_EXHAUSTED"
UNAVAILABLE = "UNAVAILABLE"
DEADLINE_EXCEEDED = "DEADLINE_EXCEEDED"
UNKNOWN_PATH = "UNKNOWN_PATH"
WRONG_METHOD = "WRONG_METHOD"

# HTTP statuses by outcome: shared mappings first, then operation-specific ones.
# Any other outcome, including a missing flight, maps to 500.
_HTTP_STATUSES = {
    OK: 200,
    MALFORMED: 400,
    UNKNOWN_PATH: 404,
    WRONG_METHOD: 405,
    UNAVAILABLE: 503,
}
_OPERATION_HTTP_STATUSES = {
    ("create_booking", NOT_SCHEDULED): 400,
    ("create_booking", RESOURCE_EXHAUSTED): 409,
    ("get_booking", NOT_FOUND): 404,
}


def translate(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``value`` in a mapping to literals or columns, returning null if it is absent."""
    case_expr = when(lit(False), None)
    for key, mapped_value in mapping.items():
        case_expr = case_expr.when(value == key, mapped_value)
    return case_expr


def status_code(status: Column, statuses: Sequence[str]) -> Column:
    """Return the 1-based position of ``status`` in ``statuses``, or 0 if it is unknown."""
    codes = {name: code for code, name in enumerate(statuses, start=1)}
    return translate(status, codes).otherwise(0)


def http_status(operation: Column, outcome: Column) -> Column:
    """Return the web API's HTTP status code for the given ``operation`` and ``outcome``."""
    status = translate(outcome, _HTTP_STATUSES)
    for (operation_name, outcome_name), code in _OPERATION_HTTP_STATUSES.items():
        status = status.when(
            (operation == operation_name) & (outcome == outcome_name), code
        )
    return status.otherwise(500)
