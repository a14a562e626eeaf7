"""Tests for the output and idempotency of the schedule load and repair jobs."""

from collections import Counter

import pytest

from seatpost.plans.booking import schedule, upkeep
from seatpost.sources.schemas import FLIGHT_FIELDS
from seatpost.sources.store import Store
from tests.builders import booking, flight, hold
from tests.odd_tables import NOW
from tests.serial_desk import SerialDesk
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


def assert_output_matches_reference(
    spark, out_dir: str, reference: SerialDesk, *extra_tables: str
) -> None:
    for name in ("flights", "seat_reservations", *extra_tables):
        assert_same_rows(Store(spark, out_dir).read(name), reference.tables()[name])


def release_seats(reference: SerialDesk, hold_row: dict, status: str) -> None:
    hold_row["status"] = status
    if flight_row := reference.find(reference.flights, hold_row["flight_id"])[0]:
        flight_row["available_seats"] += hold_row["seat_count"]


def test_expire_holds_releases_seats_of_expired_holds(spark, odd_dir, out_dir):
    reference = SerialDesk(odd_dir)
    for row in reference.holds:
        if row["status"] == "ACTIVE" and row["expires_at"] <= NOW:
            release_seats(reference, row, "EXPIRED")

    upkeep.expire_holds(spark, odd_dir, out_dir)

    assert (
        upkeep.expire_holds(spark, out_dir, out_dir)
        .where("expired_holds > 0")
        .isEmpty()
    )
    assert_output_matches_reference(spark, out_dir, reference)


def test_job_output_is_complete_input_for_downstream_job(spark, tmp_path):
    tables = {
        "flights": [flight(1)],
        "bookings": [booking(1)],
        "seat_reservations": [hold(1)],
    }
    dirs = [
        write_tables(tmp_path / "in", **tables),
        f"{tmp_path}/first",
        f"{tmp_path}/second",
    ]
    upkeep.expire_holds(spark, *dirs[:2], as_of=at())
    upkeep.expire_holds(spark, *dirs[1:])

    assert upkeep.reconcile_bookings(spark, dirs[1]).isEmpty()
    assert collect_sorted_tuples(upkeep.reconcile_bookings(spark, dirs[2])) == [
        ("1", "MISSING_HOLD", 0)
    ]


def test_full_repair_matches_stepwise_repair_and_is_idempotent(
    spark, odd_dir, out_dir, tmp_path
):
    stepwise_dir = str(tmp_path / "stepwise")
    upkeep.drop_failed_bookings(spark, odd_dir, stepwise_dir)
    upkeep.release_orphan_holds(spark, stepwise_dir, stepwise_dir)
    upkeep.cancel_grounded_bookings(spark, stepwise_dir, stepwise_dir)

    upkeep.repair_booking_state(spark, odd_dir, out_dir)
    rerun_df = upkeep.repair_booking_state(spark, out_dir, out_dir)

    assert rerun_df.where("booking_action != 'NONE' OR holds_released > 0").isEmpty()
    store = Store(spark, out_dir)
    for name in (
        "flights",
        "seat_reservations",
        "bookings",
        "failed_bookings",
        "refunds",
    ):
        assert_same_rows(store.read(name), Store(spark, stepwise_dir).read(name))
    assert_same_rows(
        store.read("remaining_faults"), upkeep.reconcile_bookings(spark, stepwise_dir)
    )


def test_release_orphan_holds_leaves_no_orphan_or_duplicate_holds(
    spark, odd_dir, out_dir
):
    reference = SerialDesk(odd_dir)
    released_ids = collect_sorted_tuples(
        upkeep.release_orphan_holds(spark, odd_dir, out_dir), "hold_id"
    )
    for row in reference.holds:
        if (row["id"],) in released_ids:
            release_seats(reference, row, "RELEASED")

    assert upkeep.release_orphan_holds(spark, out_dir, out_dir).isEmpty()
    assert_output_matches_reference(spark, out_dir, reference, "bookings")
    faults_df = upkeep.reconcile_bookings(spark, out_dir)
    assert faults_df.where("fault IN ('ORPHAN_HOLD', 'DUPLICATE_HOLD')").isEmpty()


def test_cancelling_bookings_on_cancelled_flights_matches_regular_cancellation(
    spark, odd_dir, out_dir
):
    reference = SerialDesk(odd_dir)
    refunds = collect_rows(upkeep.cancel_grounded_bookings(spark, odd_dir, out_dir))
    for refund in refunds:
        reference.cancel(refund)

    assert upkeep.cancel_grounded_bookings(spark, out_dir, out_dir).isEmpty()
    assert_same_rows(Store(spark, out_dir).read("refunds"), refunds)
    assert_output_matches_reference(spark, out_dir, reference, "bookings")


def test_dropped_bookings_move_to_failed_bookings_table(spark, odd_dir, out_dir):
    removed_df = upkeep.drop_failed_bookings(spark, odd_dir, out_dir)
    upkeep.drop_failed_bookings(spark, odd_dir, out_dir)

    store = Store(spark, out_dir)
    assert collect_sorted_tuples(
        store.read("failed_bookings"), "id"
    ) == collect_sorted_tuples(removed_df, "booking_id")
    all_bookings_df = store.read("bookings").union(store.read("failed_bookings"))
    assert_same_rows(all_bookings_df, read_stored_rows(odd_dir, "bookings"))


def test_load_appends_valid_lines_and_quarantines_rejected_lines(
    spark, odd_dir, out_dir
):
    lines_by_id = {
        line["line_id"]: line for line in read_stored_rows(odd_dir, "schedule_feed")
    }
    results = collect_rows(schedule.load_flight_schedule(spark, odd_dir, out_dir))

    expected = read_stored_rows(odd_dir, "flights")
    rejected = []
    for result in results:
        line = lines_by_id[result["line_id"]]
        if result["outcome"] == "OK":
            timestamps = dict.fromkeys(
                ["created_at", "updated_at"], line["received_at"]
            )
            expected.append(
                {"id": result["flight_id"]}
                | {field: line[field] for field in FLIGHT_FIELDS}
                | timestamps
            )
        else:
            rejected.append(line | {"outcome": result["outcome"]})
    quarantine_df = Store(spark, out_dir).read("quarantine")
    assert_same_rows(quarantine_df.drop("broken_rules"), rejected)
    violations_df = quarantine_df.selectExpr("line_id", "inline(broken_rules)")
    assert_same_rows(violations_df, schedule.check_schedule_constraints(spark, odd_dir))

    schedule.load_flight_schedule(spark, odd_dir, out_dir, snapshot_dir=out_dir)
    assert_same_rows(Store(spark, out_dir).read("flights"), expected)


def test_strict_load_writes_all_or_nothing(spark, odd_dir, tmp_path):
    output_path = tmp_path / "out"
    with pytest.raises(schedule.RejectedLinesError):
        schedule.load_flight_schedule(spark, odd_dir, str(output_path), strict=True)
    assert not output_path.exists()

    valid_lines = [flight(n) | {"line_id": -n, "received_at": NOW} for n in range(3)]
    input_dir = write_tables(tmp_path / "clean", flights=[], schedule_feed=valid_lines)
    result_df = schedule.load_flight_schedule(
        spark, input_dir, str(output_path), strict=True
    )
    assert collect_sorted_tuples(result_df) == [
        (-2, "OK", 1),
        (-1, "OK", 2),
        (0, "OK", 3),
    ]


def test_upsert_preserves_existing_ids_and_is_idempotent(spark, odd_dir, out_dir):
    report_df = schedule.upsert_flight_schedule(spark, odd_dir, out_dir)
    merged_df = Store(spark, out_dir).read("flights")

    assert_same_rows(merged_df.select(*FLIGHT_FIELDS), report_df.select(*FLIGHT_FIELDS))
    max_stored_id = max(row["id"] for row in read_stored_rows(odd_dir, "flights"))
    id_pairs = collect_sorted_tuples(
        merged_df.join(report_df, ["flight_number", "departure_date"]),
        "id",
        "stored_id",
    )
    assert all(
        new_id > max_stored_id if old_id is None else new_id == old_id
        for new_id, old_id in id_pairs
    )
    assert max(Counter(new_id for new_id, _ in id_pairs).values()) == 1

    rerun_df = schedule.upsert_flight_schedule(
        spark, odd_dir, out_dir, snapshot_dir=out_dir
    )
    assert rerun_df.where("merge_action != 'UNCHANGED'").isEmpty()
    assert_same_rows(Store(spark, out_dir).read("flights"), merged_df)


def test_snapshot_constraints_count_violating_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        flights=[
            flight(1),
            flight(2, flight_number="F1", price=None),
            flight(3, origin="ABCD"),
        ],
        seat_reservations=[hold(1), hold(1, seat_count=0), hold(1, seat_count=-1)],
        bookings=[booking(1, status="confirmed", passenger_name="😀" * 100)],
    )
    summary_df = upkeep.check_snapshot_constraints(spark, input_dir)
    assert collect_sorted_tuples(summary_df.where("violations > 0")) == [
        ("bookings", "status", "ENUM", 1),
        ("flights", "flight_number, departure_date", "UNIQUE", 2),
        ("flights", "origin", "LENGTH", 1),
        ("flights", "price", "NOT_NULL", 1),
        ("seat_reservations", "id", "UNIQUE", 3),
        ("seat_reservations", "seat_count", "RANGE", 2),
    ]
