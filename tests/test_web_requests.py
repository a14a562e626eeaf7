"""Tests for parsing raw web requests, creating bookings from them and replaying request logs."""

import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatpost.operators.booking import endpoints, lookups, requests
from seatpost.plans.booking import commands as jobs
from seatpost.sources.store import Store
from seatpost.sources.tables import read_tables
from tests.serial_desk import (
    TEXT_FIELDS,
    SerialDesk,
    ReferenceWebApi,
    decode_body,
    deduplicate_and_sort,
)
from tests.support import assert_same_rows, at, make_df, collect_rows, read_stored_rows

FIELDS = (*TEXT_FIELDS, "seat_count")

# Synthetic request bodies covering malformed input and edge cases.
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "{}",
    " \r\n\t{} and more",
    "\ufeff{}",
    "\f{}",
    "[{}]",
    "{bad",
    "{'seat_count': 1}",
    "{seat_count: 1}",
    '{"seat_count": 1,}',
    '{"seat_count": 1} {"seat_count": "',
    '{"seat_count": /* two */ 2}',
    '{"seat_count": 01}',
    '{"seat_count": -0}',
    '{"seat_count": 1e2}',
    '{"seat_count": 2.0}',
    '{"seat_count": "2"}',
    '{"seat_count": true}',
    '{"seat_count": 9223372036854775807}',
    '{"seat_count": 9223372036854775808}',
    '{"seat_count": -9223372036854775808}',
    '{"seat_count": "x", "SEAT_COUNT": 3}',
    '{"seat_count": 3, "seat_count": null}',
    '{"\\u0073eat_count": 4}',
    '{"ſeat_count": 4, "eat_count": 5}',
    '{"other": NaN}',
    '{"other": {"a": 1, "a": [2, {"seat_count": "x"}]}, "seat_count": 1}',
    '{"flight_id": 1}',
    '{"flight_id": "s"}',
    '{"flight_id": ["1"]}',
    '{"passenger_name": "tab\tinside"}',
    '{"passenger_name": "bad \\x escape"}',
    '{"passenger_name": "\\"\\\\\\"}\\ud83d\\ude00 \\u0000 $1"}',
    '{"passenger_name": "' + "\\n" * 100_000 + '"}',
    '{"passenger_name": "' + '\\"' * 100_000,
    '{"passenger_email": ""}',
    '{"passenger_email": "a@b\\n"}',
    '{"passenger_email": "a@b@c"}',
    '{"passenger_email": "a\\u00a0b@c"}',
]


def assert_decoding_matches_stdlib_json(spark, bodies: list[str | None]) -> None:
    base_request = {"ts": at(), "http_method": "POST", "url_path": "/bookings"}
    log = [base_request | {"seq": seq, "body": body} for seq, body in enumerate(bodies)]
    parsed_df = requests.parse_booking_requests(make_df(spark, "api_requests", log))
    assert_same_rows(parsed_df.drop("ts", "body"), list(map(decoded, log)))


def decoded(request: dict) -> dict:
    fields = decode_body(request["body"])
    outcome = {"seq": request["seq"], "outcome": "OK" if fields else "MALFORMED"}
    return outcome | (fields or dict.fromkeys(FIELDS))


def read_booking_posts(input_dir: str) -> list[dict]:
    log = deduplicate_and_sort(read_stored_rows(input_dir, "api_requests"))
    return [
        row
        for row in log
        if (row["http_method"], row["url_path"]) == ("POST", "/bookings")
    ]


def to_api_response(row: dict) -> dict:
    """Convert a stored flight or booking row to its API response format."""
    record = {name: value for name, value in row.items() if name != "updated_at"}
    record["id"] = str(row["id"])
    if "seats" in record:
        return {"seat_count": record.pop("seats")} | record
    del record["departure_date"], record["created_at"]
    return {
        "route": {name: record.pop(name) for name in ("origin", "destination")}
    } | record


def test_edge_case_body_decoding_matches_stdlib_json(spark):
    assert_decoding_matches_stdlib_json(spark, EDGE_CASE_BODIES)


@st.composite
def damaged_bodies(draw) -> str:
    """Generate a JSON booking request body, often with one character inserted, deleted or replaced."""
    text = st.text('a@ "\\{}é\n', max_size=4)
    values = st.recursive(st.none() | st.integers() | text, st.lists, max_leaves=3)
    keys = st.sampled_from([*FIELDS, "Flight_ID", "other"])
    body = json.dumps(draw(st.dictionaries(keys, values)), ensure_ascii=False)
    position = draw(st.integers(0, len(body)))
    inserted_text = draw(st.text('"\\,:{}[]0', max_size=1))
    delete_count = draw(st.integers(0, 1))
    return body[:position] + inserted_text + body[position + delete_count :]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(bodies=st.lists(damaged_bodies(), min_size=30, max_size=30))
def test_fuzzed_body_decoding_matches_stdlib_json(spark, bodies):
    assert_decoding_matches_stdlib_json(spark, bodies)


def test_parsing_stores_valid_requests_and_quarantines_malformed_bodies(
    spark, data_dir, tmp_path
):
    posts = read_booking_posts(data_dir)

    result_df = jobs.parse_booking_requests(spark, data_dir, str(tmp_path))

    assert_same_rows(result_df, list(map(decoded, posts)))
    store = Store(spark, str(tmp_path))
    malformed = [row for row in posts if not decode_body(row["body"])]
    expected_quarantine = [
        {name: row[name] for name in ("seq", "ts", "body")} for row in malformed
    ]
    assert_same_rows(store.read("quarantine"), expected_quarantine)
    assert store.read("booking_requests").count() == len(posts) - len(malformed)


def test_book_raw_requests_matches_sequential_processing(spark, data_dir, tmp_path):
    api = ReferenceWebApi(SerialDesk(data_dir))
    expected = []
    for request in read_booking_posts(data_dir):
        _, outcome, created_bookings = api.answer(request)
        booking = created_bookings[0] if created_bookings else {}
        flight, _ = api.desk.find(api.desk.flights, booking.get("flight_id", ""))
        status_codes = {
            "OK": 200,
            "MALFORMED": 400,
            "NOT_SCHEDULED": 400,
            "RESOURCE_EXHAUSTED": 409,
        }
        expected.append(
            {
                "seq": request["seq"],
                "outcome": outcome,
                "http_status": status_codes.get(outcome, 500),
                "booking_id": booking.get("id"),
                "total_price": booking.get("total_price"),
                "seats_left": flight and flight["available_seats"],
            }
        )

    assert_same_rows(jobs.book_raw_requests(spark, data_dir, str(tmp_path)), expected)

    store = Store(spark, str(tmp_path))
    for name, rows in api.desk.tables().items():
        assert_same_rows(store.read(name), rows)
    lines = collect_rows(spark.read.text(store.folders("replies")))
    responses = deduplicate_and_sort([json.loads(line["value"]) for line in lines])
    for response, row in zip(responses, expected, strict=True):
        if row["outcome"] == "OK":
            assert (
                response["booking"]["id"] == str(row["booking_id"])
                and "error" not in response
            )
        else:
            assert response["error"] == row["outcome"] and "booking" not in response


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (jobs.replay_request_log, "api_requests"),
        (jobs.replay_session_log, "session_requests"),
    ],
)
def test_replay_returns_one_row_per_request_and_versions_reconstruct_responses(
    spark, data_dir, out_dir, job, log
):
    api = ReferenceWebApi(SerialDesk(data_dir))
    expected_responses, expected_list_items = [], []
    for request in deduplicate_and_sort(read_stored_rows(data_dir, log)):
        operation, outcome, rows = api.answer(request)
        base_row = {"seq": request["seq"], "flight": None, "booking": None}
        items = [
            base_row | {"booking" if "seats" in row else "flight": to_api_response(row)}
            for row in rows
        ]
        expected_responses.append(
            base_row | {"operation": operation, "outcome": outcome, "items": len(items)}
        )
        if operation in ("search_flights", "list_bookings"):
            expected_list_items += items
        elif items:
            expected_responses[-1] |= items[0]

    result_df = job(spark, data_dir, out_dir)

    store = Store(spark, out_dir)
    versions = endpoints.Versions(
        store.read("flight_versions"), store.read("booking_versions")
    )
    assert_same_rows(result_df.select(*expected_responses[0]), expected_responses)
    assert_same_rows(store.read("replies"), result_df)
    assert_same_rows(
        endpoints.expand_list_responses(store.read("replies"), versions),
        expected_list_items,
    )
    for name, rows in api.desk.tables().items():
        assert_same_rows(store.read(name), rows)


def test_search_responses_paginate_all_matching_flights(spark, data_dir):
    api = ReferenceWebApi(SerialDesk(data_dir))
    expected = {}
    for request in read_stored_rows(data_dir, "api_requests"):
        if (request["http_method"], request["url_path"]) == ("GET", "/flights"):
            _, outcome, hits = api.answer(request)
            if outcome == "OK":
                expected[request["seq"]] = [
                    to_api_response(hit)
                    for hit in sorted(hits, key=lambda hit: hit["id"])
                ]
    requests_df, flights_df = read_tables(spark, data_dir, "api_requests", "flights")

    pages_df = lookups.build_search_responses(
        requests.get_valid_searches(requests_df), flights_df, page_size=3
    )

    flights_by_seq = defaultdict(list)
    for page in collect_rows(pages_df.orderBy("page")):
        assert len(flights_by_seq[page["seq"]]) == 3 * (page["page"] - 1)
        flights_by_seq[page["seq"]] += page["flights"]
    assert flights_by_seq == expected
    assert [] in expected.values() and max(map(len, expected.values())) > 3
