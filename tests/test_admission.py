"""Tests that seat admission stays exact with sliced flights and bookings that span flights."""

import random

import pytest
from pyspark.sql.functions import lit

from seatpost.operators.booking import admission
from seatpost.operators.booking.admission import admit_requests
from seatpost.operators.booking.seat_walk import CLAIM, CREDIT, PROBE
from seatpost.session import overridden
from tests.support import collect_sorted_tuples

SCHEMA = "seq long, kind int, flight long, opening long, seats long, spell long, undone_at long"


def make_random_requests(
    initial_seats: int, release_rate: float, retry_rate: float
) -> list[tuple]:
    """Generate requests skewed to one flight. Requests use even seqs and releases use odd seqs."""
    rng = random.Random(initial_seats)
    requests, open_intervals, release_seqs = [], [], set()
    for seq in range(0, 1600, 2):
        kind = rng.choice([CLAIM] * 18 + [CREDIT, PROBE])
        open_intervals = [
            (interval_id, end)
            for interval_id, end in open_intervals
            if end is None or end > seq
        ]
        if kind == CLAIM and open_intervals and rng.random() < retry_rate:
            interval_id, end = rng.choice(open_intervals[-40:])
        else:
            interval_id, end = seq, seq + 1 + 2 * rng.randrange(200)
            end = (
                end if rng.random() < release_rate and end not in release_seqs else None
            )
            release_seqs.add(end)
            open_intervals.append((interval_id, end))
        flight = rng.choice([1, 1, 1, 1, 2, 3])
        seats = rng.choice([1, 1, 1, 2, 3, 7, 2**31 - 1])
        requests.append(
            (
                seq,
                kind,
                flight,
                initial_seats,
                seats if kind == CLAIM else 2,
                interval_id,
                end,
            )
        )
    return requests


def reference_seat_changes(requests: list[tuple]) -> list[tuple]:
    requests_by_seq = {request[0]: request for request in requests}
    available_seats = {
        flight: initial_seats for _, _, flight, initial_seats, *_ in requests
    }
    changes, releases, active_holds = [], {}, set()
    for seq in range(max(requests_by_seq) + 1000):
        change = releases.get(seq)
        if seq in requests_by_seq:
            _, kind, flight, _, seats, interval_id, release_seq = requests_by_seq[seq]
            if kind != CLAIM:
                change = flight, seats if kind == CREDIT else 0
            elif interval_id not in active_holds and seats <= available_seats[flight]:
                active_holds.add(interval_id)
                change, releases[release_seq] = (flight, -seats), (flight, seats)
        if change:
            flight, delta = change
            available_seats[flight] += delta
            changes.append((seq, flight, delta, available_seats[flight]))
    return changes


@pytest.mark.parametrize(
    ("opening", "undone_share", "retry_share"),
    [(10**6, 0.3, 0), (250, 0.2, 0), (12, 0.2, 0), (25, 1.0, 0), (40, 0.3, 0.2)],
    ids=["plenty", "sells_out", "sold_out", "all_undone", "contested"],
)
def test_sliced_admission_matches_sequential_reference(
    spark, tiny_slices, opening, undone_share, retry_share
):
    requests = make_random_requests(opening, undone_share, retry_share)
    requests_df = spark.createDataFrame(requests, SCHEMA)
    if retry_share:
        requests_df = requests_df.withColumn("contested", lit(True))

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_tuples(
            admit_requests(requests_df)
        ) == reference_seat_changes(requests)


def test_long_chain_of_contested_bookings_resolves_in_one_pass(spark, monkeypatch):
    calls, original_walk = [], admission._walk
    monkeypatch.setattr(
        admission, "_walk", lambda events: calls.append(1) or original_walk(events)
    )
    requests = [(0, CLAIM, 1, 1, 1, 0, None)]
    requests += [
        (seq, CLAIM, (seq + 1) // 2, 1, 1, seq // 2, None) for seq in range(2, 2002)
    ]

    changes_df = admit_requests(
        spark.createDataFrame(requests, SCHEMA).withColumn("contested", lit(True))
    )

    assert (
        collect_sorted_tuples(changes_df) == reference_seat_changes(requests)
        and len(calls) == 1
    )
