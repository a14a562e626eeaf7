"""Tests that the bulk command jobs match a sequential reference implementation."""

import re
from collections import Counter

import pytest

from seatpost.operators import keyed
from seatpost.plans.booking import commands as jobs
from seatpost.session import overridden
from seatpost.sources.store import Store
from seatpost.streaming import booking as desk_stream
from tests.builders import booking, command, flight, hold
from tests.serial_desk import SerialDesk, parse_int
from tests.support import (
    assert_same_rows,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

BOOKING_OPS = ("create", "cancel")
OPS = {
    jobs.create_bookings: ("create",),
    jobs.cancel_bookings: ("cancel",),
    jobs.apply_booking_commands: BOOKING_OPS,
    jobs.reserve_seats: ("reserve",),
    jobs.release_reservations: ("release",),
    jobs.apply_seat_commands: ("reserve", "release"),
    jobs.apply_all_commands: (*BOOKING_OPS, "reserve", "release"),
    jobs.booking_stream: BOOKING_OPS,
}


def assert_store_matches_reference(store: Store, reference: SerialDesk) -> None:
    for name, rows in reference.tables().items():
        if name != "bookings" or name in store:
            assert_same_rows(store.read(name), rows)


@pytest.mark.parametrize("job", OPS, ids=lambda job: job.__name__)
def test_outcomes_and_final_tables_match_reference(spark, data_dir, tmp_path, job):
    reference = SerialDesk(data_dir)
    outcomes = reference.run(read_stored_rows(data_dir, "booking_commands"), OPS[job])

    result = job(spark, data_dir, str(tmp_path))

    columns = result.columns
    assert_same_rows(
        result, [{name: row.get(name) for name in columns} for row in outcomes]
    )
    store = Store(spark, str(tmp_path))
    assert ("bookings" in store) == (OPS[job][0] in BOOKING_OPS)
    assert_store_matches_reference(store, reference)


def test_rebuild_resumes_from_last_commit(spark, odd_dir, tmp_path):
    log = read_stored_rows(odd_dir, "booking_commands")
    reference = SerialDesk(odd_dir)
    last_seq = reference.run(log, BOOKING_OPS)[-1]["seq"]
    store_dir = str(tmp_path / "out")
    initial_commands = [row for row in log if row["seq"] < 700]
    initial_dir = write_tables(tmp_path / "half", booking_commands=initial_commands)

    jobs.rebuild_booking_state(
        spark, initial_dir, store_dir, snapshot_dir=odd_dir, batches=1
    )
    uncommitted_dir = tmp_path / "out" / "flights" / "commit_id=00000002-abandoned"
    write_tables(uncommitted_dir, flights=[flight(1, available_seats=999)])
    result = jobs.rebuild_booking_state(spark, odd_dir, store_dir, batches=2)
    jobs.rebuild_booking_state(spark, odd_dir, store_dir)

    store = Store(spark, store_dir)
    assert (store.version, store.marks["last_seq"]) == (3, last_seq)
    assert_store_matches_reference(store, reference)
    totals = Counter()
    for row in reference.holds + list(reference.bookings.values()):
        totals[parse_int(row["flight_id"]), row["status"]] += 1
        totals[parse_int(row["flight_id"]), row["status"], "seats"] += row.get(
            "seat_count", 0
        )
    expected = [
        {
            "flight_id": flight_id,
            "available_seats": row["available_seats"],
            "active_holds": totals[flight_id, "ACTIVE"],
            "held_seats": totals[flight_id, "ACTIVE", "seats"],
            "confirmed_bookings": totals[flight_id, "CONFIRMED"],
            "cancelled_bookings": totals[flight_id, "CANCELLED"],
        }
        for flight_id, row in reference.flights.items()
    ]
    assert_same_rows(result, expected)


def test_incremental_and_batch_jobs_can_share_a_store(spark, tmp_path, out_dir):
    tables = {
        "flights": [flight(1, available_seats=10)],
        "bookings": [],
        "seat_reservations": [],
    }
    log = [command(1, "create", 1, "1", 99), command(2, "reserve", 2, "1", 4)]
    monday_dir = write_tables(tmp_path / "monday", booking_commands=log, **tables)
    log += [command(3, "create", 1, "1", 1), command(4, "create", 3, "1", 1)]
    tuesday_dir = write_tables(tmp_path / "tuesday", booking_commands=log, **tables)

    jobs.rebuild_booking_state(spark, monday_dir, out_dir, batches=1)
    jobs.reserve_seats(spark, monday_dir, out_dir, snapshot_dir=out_dir)
    final_state_df = jobs.rebuild_booking_state(spark, tuesday_dir, out_dir, batches=1)

    assert collect_sorted_tuples(final_state_df) == [(1, 5, 2, 5, 1, 0)]
    decisions = collect_sorted_tuples(
        Store(spark, out_dir).read("decisions"), "seq", "outcome"
    )
    assert decisions == [(1, "RESOURCE_EXHAUSTED"), (3, "ALREADY_EXISTS"), (4, "OK")]


def test_late_arriving_command_is_applied_exactly_once(spark, tmp_path, out_dir):
    tables = {
        "flights": [flight(1, available_seats=10)],
        "bookings": [],
        "seat_reservations": [],
    }
    log = [command(10, "create", 1, "1", 1), command(5, "create", 2, "1", 3)]
    for day, commands in enumerate([log[:1], log, log]):
        input_dir = write_tables(
            tmp_path / str(day), booking_commands=commands, **tables
        )
        final_state_df = jobs.rebuild_booking_state(spark, input_dir, out_dir)

    assert collect_sorted_tuples(final_state_df) == [(1, 6, 2, 4, 2, 0)]
    assert (Store(spark, out_dir).version, Store(spark, out_dir).marks["last_seq"]) == (
        2,
        10,
    )


def test_incremental_batch_reads_and_shuffles_only_affected_keys(
    spark, tmp_path, out_dir, monkeypatch
):
    plans, full_scans = [], []
    original_checkpointed = desk_stream.checkpointed
    original_highest_id = desk_stream.highest_id

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpointed(df)

    monkeypatch.setattr(desk_stream, "checkpointed", checkpoint_spy)
    monkeypatch.setattr(
        desk_stream,
        "highest_id",
        lambda df: full_scans.append(df) or original_highest_id(df),
    )
    log = [command(1, "create", 500, "1", 1), command(2, "create", 501, "1", 1)]
    holds = [hold(key, booking_id=str(key)) for key in range(1, 400)]
    tables = {"flights": [flight(1)], "bookings": [], "seat_reservations": holds}
    input_dir = write_tables(
        tmp_path, booking_commands=[*log, command(3, "cancel", 77)], **tables
    )
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with overridden(
        spark, no_auto_broadcast | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        jobs.rebuild_booking_state(spark, input_dir, out_dir, batches=3)

    holds_plan = [plan for plan in plans if "seat_reservations" in plan][-1]
    pushed_filters = re.findall(
        r"FileScan.*seat_reservations.*PushedFilters: (.*)", holds_plan
    )
    plan_nodes = re.findall(
        r"Exchange hashpartitioning|BroadcastHashJoin|FileScan", holds_plan
    )
    assert len(full_scans) == 1 and len(pushed_filters) > 1
    assert all(
        "GreaterThanOrEqual(booking_id,77)" in filters for filters in pushed_filters
    )
    assert "hashpartitioning FileScan" not in " ".join(plan_nodes)
    assert collect_sorted_tuples(Store(spark, out_dir).read("seat_reservations"), "id")[
        -2:
    ] == [(400,), (401,)]


def test_large_batch_with_sparse_keys_skips_unaffected_rows(
    spark, tmp_path, out_dir, monkeypatch
):
    snapshot_sizes = []
    original_apply = desk_stream.apply_booking_commands

    def apply_spy(snapshot, *args, **kwargs):
        snapshot_sizes.append(max(snapshot.holds.count(), snapshot.bookings.count()))
        return original_apply(snapshot, *args, **kwargs)

    monkeypatch.setattr(desk_stream, "apply_booking_commands", apply_spy)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 4)
    log = [command(seq, "create", 1000 + seq, "1", 3) for seq in range(1, 7)]
    log += [command(seq, "cancel", key) for seq, key in enumerate([1, 1001, 2000], 7)]
    log += [
        command(seq, "create", key, "1", 2)
        for seq, key in enumerate([500, 1005, 1007], 10)
    ]
    input_dir = write_tables(
        tmp_path,
        booking_commands=log + log,
        flights=[flight(1, available_seats=10), flight(2)],
        bookings=[booking(key) for key in range(1, 1000)],
        seat_reservations=[hold(key, booking_id=str(key)) for key in range(1, 1000)],
    )
    reference = SerialDesk(input_dir)
    reference.run(read_stored_rows(input_dir, "booking_commands"), BOOKING_OPS)

    jobs.rebuild_booking_state(spark, input_dir, out_dir, batches=2)

    assert_store_matches_reference(Store(spark, out_dir), reference)
    assert snapshot_sizes[0] == 999 and snapshot_sizes[1] < 50


def test_bookings_and_direct_reservations_share_seats_and_holds(spark, tmp_path):
    log = [
        command(1, "reserve", 1, "1", 2),
        command(2, "create", 2, "1", 1),
        command(3, "create", 1, "1", 1),
        command(4, "cancel", 1),
        command(5, "cancel", 3),
        command(6, "create", 3, "1", 2),
        command(7, "reserve", 3, "1", 1),
        command(8, "release", 3),
        command(9, "cancel", 3),
    ]
    tables = {
        "flights": [flight(1, available_seats=2)],
        "bookings": [],
        "seat_reservations": [],
    }
    result = jobs.apply_all_commands(
        spark, write_tables(tmp_path, booking_commands=log, **tables)
    )
    assert collect_sorted_tuples(
        result, "seq", "outcome", "booking_status", "seats_left"
    ) == [
        (1, "OK", None, 0),
        (2, "RESOURCE_EXHAUSTED", None, None),
        (3, "ALREADY_EXISTS", None, None),
        (4, "OK", None, 2),
        (5, "NOT_FOUND", None, None),
        (6, "OK", "CONFIRMED", 0),
        (7, "ALREADY_EXISTS", "CONFIRMED", None),
        (8, "OK", "CONFIRMED", 2),
        (9, "NOT_FOUND", "CANCELLED", None),
    ]


def test_mixed_create_and_cancel_outcomes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        flights=[
            flight(1, available_seats=180, price=12_000),
            flight(2, available_seats=50, price=11_000),
            flight(3, status="DEPARTED"),
        ],
        bookings=[],
        seat_reservations=[hold(1, booking_id="20", flight_id="1", seat_count=4)],
        booking_commands=[
            command(1, "create", 1, "1", 2),
            command(2, "create", 2, "2", 30),
            command(3, "create", 3, "2", 25),
            command(4, "create", 4, "2", 20),
            command(5, "cancel", 2),
            command(6, "cancel", 2),
            command(7, "create", 5, "2", 25),
            command(8, "cancel", 3),
            command(9, "create", 6, "99", 1),
            command(10, "create", 7, "abc", 1),
            command(11, "create", 8, "1", 0),
            command(12, "create", 9, "3", 1),
            command(13, "create", 3, "1", 1),
            command(14, "cancel", 20),
            command(15, "create", 20, "2", 5),
            command(16, "cancel", 20),
        ],
    )
    result = jobs.apply_booking_commands(spark, input_dir)
    assert collect_sorted_tuples(
        result, "seq", "outcome", "total_price", "seats_left"
    ) == [
        (1, "OK", 24_000, 178),
        (2, "OK", 330_000, 20),
        (3, "RESOURCE_EXHAUSTED", None, None),
        (4, "OK", 220_000, 0),
        (5, "OK", None, 30),
        (6, "NOT_FOUND", None, None),
        (7, "OK", 275_000, 5),
        (8, "NOT_FOUND", None, None),
        (9, "NOT_FOUND", None, None),
        (10, "INVALID_ID", None, None),
        (11, "CONSTRAINT_VIOLATION", None, None),
        (12, "NOT_SCHEDULED", None, None),
        (13, "ALREADY_EXISTS", None, None),
        (14, "OK", None, 182),
        (15, "OK", 55_000, 0),
        (16, "OK", None, 5),
    ]


def test_rejections_cascade_across_flights(spark, tmp_path):
    """Each rejected booking retries on the next flight, taking the seat the next booking needs."""
    flight_ids = range(1, 7)
    log = [command(0, "reserve", 0, "1", 1)]
    for booking_id in flight_ids[:-1]:
        log.append(command(2 * booking_id, "reserve", booking_id, str(booking_id), 1))
        log.append(
            command(2 * booking_id + 1, "reserve", booking_id, str(booking_id + 1), 1)
        )
    tables = {
        "flights": [flight(n, available_seats=1) for n in flight_ids],
        "seat_reservations": [],
    }

    def get_outcomes(name: str, commands: list[dict]) -> list[str]:
        input_dir = write_tables(tmp_path / name, booking_commands=commands, **tables)
        return [
            row[1]
            for row in collect_sorted_tuples(
                jobs.reserve_seats(spark, input_dir), "seq", "outcome"
            )
        ]

    assert get_outcomes("pushed", log) == ["OK"] + ["RESOURCE_EXHAUSTED", "OK"] * 5
    assert get_outcomes("calm", log[1:]) == ["OK", "ALREADY_EXISTS"] * 5
