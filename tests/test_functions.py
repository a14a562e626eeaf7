"""Edge-case tests for the column expressions."""

from datetime import date, datetime, timezone

from pyspark.sql.functions import col, lit

from seatpost.functions import codes, fares, ids, times
from tests.support import collect_sorted_tuples


def assert_function_outputs(spark, data_type: str, column_fn, cases: dict) -> None:
    df = spark.createDataFrame(
        list(enumerate(cases)), f"position int, value {data_type}"
    )
    results = [
        value
        for _, value in collect_sorted_tuples(
            df.select("position", column_fn(col("value")))
        )
    ]
    assert dict(zip(cases, results)) == cases


def test_parse_id(spark):
    valid = {"7": 7, " +007 ": 7, "-0": 0, "0" * 200 + "7": 7, str(-(2**63)): -(2**63)}
    invalid = [
        None,
        "",
        " ",
        "+",
        "7.0",
        "7e0",
        "7\n",
        "\t7",
        "7 7",
        "+-7",
        "٧",
        "7L",
        str(2**63),
    ]
    assert_function_outputs(
        spark, "string", ids.parse_id, valid | dict.fromkeys(invalid)
    )


def test_exact_id(spark):
    cases = {"7": 7, "-7": -7, "0": 0, "07": None, "+7": None, " 7": None, "-0": None}
    assert_function_outputs(spark, "string", ids.exact_id, cases)


def test_parse_date(spark):
    invalid = [
        "2025-02-29",
        "2025-4-9",
        "2025-04-09T00:00:00Z",
        " 2025-04-09",
        "2025",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert_function_outputs(spark, "string", times.parse_date, cases)


def test_days_and_periods_use_utc_including_before_epoch(spark):
    def utc(*fields: int) -> datetime:
        return datetime(*fields, tzinfo=timezone.utc)

    end_of_day = 23, 59, 59, 999_999
    timestamps = [
        utc(2025, 3, 31, *end_of_day),
        utc(2025, 4, 1),
        utc(1969, 12, 31, *end_of_day),
    ]
    assert_function_outputs(
        spark, "timestamp", times.utc_day, {ts: ts.date() for ts in timestamps}
    )
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert_function_outputs(
        spark, "timestamp", lambda ts: times.period_start(ts, times.HOUR), hour_starts
    )
    assert_function_outputs(
        spark,
        "timestamp",
        fares.hold_expiry,
        {ts: ts + times.HOUR for ts in timestamps},
    )


def test_total_price_is_null_on_bigint_overflow(spark):
    cases = {2**62 - 1: 2**63 - 2, 2**62: None}
    assert_function_outputs(
        spark, "bigint", lambda price: fares.total_price(price, lit(2)), cases
    )


def test_status_codes(spark):
    cases = {"SCHEDULED": 1, "COMPLETED": 4, "scheduled": 0, None: 0}
    assert_function_outputs(
        spark,
        "string",
        lambda name: codes.status_code(name, codes.FLIGHT_STATUSES),
        cases,
    )


def test_http_statuses(spark):
    cases = {
        ("get_booking", "NOT_FOUND"): 404,
        ("get_flight", "NOT_FOUND"): 500,
        ("cancel_booking", "NOT_FOUND"): 500,
        ("create_booking", "NOT_SCHEDULED"): 400,
        ("create_booking", "RESOURCE_EXHAUSTED"): 409,
        ("search_flights", "MALFORMED"): 400,
        ("search_flights", "UNAVAILABLE"): 503,
        (None, "UNKNOWN_PATH"): 404,
        (None, "WRONG_METHOD"): 405,
        (None, "OK"): 200,
    }
    data_type = "struct<operation: string, outcome: string>"
    assert_function_outputs(
        spark,
        data_type,
        lambda call: codes.http_status(call.operation, call.outcome),
        cases,
    )
