"""Table constraints for flights, holds and bookings."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from seatpost.functions.codes import BOOKING_STATUSES, FLIGHT_STATUSES, HOLD_STATUSES
from seatpost.operators.keyed import union_by_name

MAX_TEXT_LENGTH = 100
MAX_SEATS = 2**31 - 1


class Rule(NamedTuple):
    """A named validation rule for a single column."""

    name: str
    accepts: Callable[[Column], Column]


def _max_length(limit: int) -> Rule:
    return Rule("LENGTH", lambda value: length(value) <= limit)


def _min_value(limit: int) -> Rule:
    return Rule("RANGE", lambda value: value >= limit)


def _one_of(allowed_values: Sequence[str]) -> Rule:
    return Rule("ENUM", lambda value: value.isin(*allowed_values))


_NOT_NULL = Rule("NOT_NULL", lambda value: value.isNotNull())

# Non-nullable columns per table, each mapped to its additional rules.
RULES = {
    "flights": {
        "flight_number": [_max_length(10)],
        "airline": [_max_length(MAX_TEXT_LENGTH)],
        "origin": [_max_length(3)],
        "destination": [_max_length(3)],
        "departure_time": [],
        "arrival_time": [],
        "departure_date": [],
        "total_seats": [_min_value(1)],
        "available_seats": [_min_value(0)],
        "price": [_min_value(1)],
        "status": [_one_of(FLIGHT_STATUSES)],
    },
    "seat_reservations": {
        "flight_id": [_max_length(MAX_TEXT_LENGTH)],
        "booking_id": [_max_length(MAX_TEXT_LENGTH)],
        "seat_count": [_min_value(1)],
        "status": [_one_of(HOLD_STATUSES)],
        "expires_at": [],
    },
    "bookings": {
        "flight_id": [_max_length(MAX_TEXT_LENGTH)],
        "passenger_name": [_max_length(MAX_TEXT_LENGTH)],
        "passenger_email": [_max_length(MAX_TEXT_LENGTH)],
        "seats": [_min_value(1)],
        "total_price": [_min_value(1)],
        "status": [_one_of(BOOKING_STATUSES)],
    },
}

FLIGHT_KEY = ["flight_number", "departure_date"]
UNIQUE_KEYS = {
    "flights": [["id"], FLIGHT_KEY],
    "seat_reservations": [["id"]],
    "bookings": [["id"]],
}


def _violation_conditions(table: str) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) pair to its violation predicate. A null violates only NOT_NULL."""
    return {
        (column, rule.name): ~rule.accepts(col(column))
        for column, rules in RULES[table].items()
        for rule in (_NOT_NULL, *rules)
    }


def _violation_labels(column: str, rule_name: str) -> list[Column]:
    return [lit(column).alias("column_name"), lit(rule_name).alias("broken_rule")]


def check_constraints(rows: DataFrame, table: str) -> DataFrame:
    """Add ``broken_rules``, an array of (``column_name``, ``broken_rule``) violations per row."""
    violations = [
        when(is_violated, struct(*_violation_labels(*rule_key)))
        for rule_key, is_violated in _violation_conditions(table).items()
    ]
    return rows.withColumn("broken_rules", array_compact(array(*violations)))


def is_valid(table: str) -> Column:
    """Return a filter for rows that satisfy all rules of ``table``. Supports predicate pushdown."""
    predicate = lit(True)
    for is_violated in _violation_conditions(table).values():
        predicate &= ~is_violated
    return predicate


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated values of a unique key, with their row count in ``copies``."""
    key_counts = (
        rows.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("copies"))
    )
    return key_counts.where(col("copies") > 1)


def constraint_summary(rows: DataFrame, table: str) -> DataFrame:
    """Count the rows that violate each rule and unique key of ``table``."""
    rule_counts = [
        struct(*_violation_labels(*rule_key), count_if(is_violated).alias("violations"))
        for rule_key, is_violated in _violation_conditions(table).items()
    ]
    duplicate_counts = [
        find_duplicate_keys(rows, key).select(
            *_violation_labels(", ".join(key), "UNIQUE"),
            zeroifnull(F.sum("copies")).alias("violations")
        )
        for key in UNIQUE_KEYS[table]
    ]
    summary = union_by_name(rows.select(inline(array(*rule_counts))), *duplicate_counts)
    return summary.select(lit(table).alias("table_name"), "*")
