"""Allocate seats by replaying flight events in order, the only sequential step of booking.

Whether a request succeeds depends on which earlier ones did. With 50 seats and requests for 30,
25 and 20, the first and third succeed, which a running sum cannot compute. ``admission``
prepares, partitions and sorts the events; these functions run inside its tasks.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

# Event kinds, in processing order for events with the same seq.
OPEN = 0  # only carries the flight's assumed availability at the start of the slice
BLOCK = 1  # the spell (see ``spells``) already holds seats in another slice
CLAIM = 2  # allocate seats if enough are available and the spell holds none
PROBE = 3  # report availability without allocating seats
RELEASE = 4  # release the seats allocated to the spell in this slice
CREDIT = 5  # release seats allocated before this slice
SUMMARY = 6  # output only: the flight's state at the end of the slice

EVENT_COLUMNS = ("pool", "slice", "seq", "kind", "flight", "spell", "seats", "opening")
MOVE_COLUMNS = (
    "pool",
    "slice",
    "seq",
    "kind",
    "flight",
    "change",
    "seats_left",
    "fewer",
    "more",
)
OPENING_COLUMNS = ("pool", "slice", "flight", "opening")

_UNLIMITED = 2**62
_OUTPUT_BATCH_ROWS = 20_000


@dataclass(slots=True)
class _FlightSeatState:
    """Seat availability for one flight within a slice.

    ``fewer`` and ``more`` bound how far ``opening`` can fall or rise without changing any
    allocation decision.
    """

    opening: int
    left: int
    fewer: int
    more: int = _UNLIMITED


def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute seat movements from a partition of events sorted by pool, slice and seq."""
    return _apply_per_group(batches, itemgetter(0, 1), _replay_slice, MOVE_COLUMNS)


def chain_openings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Refine opening seat estimates from a partition of summaries sorted by flight and slice."""
    return _apply_per_group(
        batches, itemgetter(4), _estimate_opening_seats, OPENING_COLUMNS
    )


def _apply_per_group(
    batches: Iterable[pa.RecordBatch],
    key: Callable,
    step: Callable,
    names: tuple[str, ...],
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to each group of consecutive rows with the same ``key``, streaming batches."""
    rows = chain.from_iterable(
        zip(*(column.to_numpy().tolist() for column in batch.columns))
        for batch in batches
    )
    results = chain.from_iterable(step(group) for _, group in groupby(rows, key))
    while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(values, pa.int64()) for values in zip(*chunk)], names=names
        )


def _replay_slice(events: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the seat movements of one slice, followed by a summary row per flight."""
    holds_by_spell: dict[int, tuple[int, int] | None] = {}
    flight_states: dict[int, _FlightSeatState] = {}
    for pool, slice_id, seq, kind, flight, spell, seats, opening in events:
        if (state := flight_states.get(flight)) is None:
            state = flight_states[flight] = _FlightSeatState(opening, opening, opening)
        if kind == CLAIM and spell not in holds_by_spell:
            if seats > state.left:
                state.more = min(state.more, seats - state.left - 1)
                continue
            holds_by_spell[spell], change = (flight, seats), -seats
            state.fewer = min(state.fewer, state.left - seats)
        elif kind == RELEASE and holds_by_spell.get(spell) == (flight, seats):
            holds_by_spell[spell], change = None, seats
        elif kind == CREDIT:
            change = seats
        elif kind == PROBE:
            change = 0
        else:
            if kind == BLOCK:
                holds_by_spell.setdefault(spell, None)
            continue
        state.left += change
        yield pool, slice_id, seq, kind, flight, change, state.left, 0, 0
    for flight, state in flight_states.items():
        change = state.left - state.opening
        yield pool, slice_id, seq, SUMMARY, flight, change, state.left, state.fewer, state.more


def _estimate_opening_seats(summaries: Iterable[tuple]) -> Iterator[tuple]:
    """Estimate a flight's available seats at the start of each of its slices.

    A correction to a slice's opening count propagates to the next slice, clamped to the range in
    which the slice's decisions stay the same. The slice is assumed to absorb the remainder, as
    when a sold-out flight sells any extra seat.
    """
    estimate = None
    for (
        pool,
        slice_id,
        _,
        _,
        flight,
        change,
        seats_left,
        max_decrease,
        max_increase,
    ) in summaries:
        assumed_opening = seats_left - change
        estimate = assumed_opening if estimate is None else estimate
        yield pool, slice_id, flight, estimate
        estimate = seats_left + max(
            -max_decrease, min(estimate - assumed_opening, max_increase)
        )
