"""Allocate seats to requests, with the same result as processing them sequentially.

A booking that holds seats on one flight cannot acquire any on another, so flights requested by
the same booking form a *pool*, which is processed as a unit. Most pools contain a single flight.
Pools are processed in parallel and in one pass, regardless of the length of the dependency chains
between their bookings.

A pool with too many requests for one task is split into slices that are also processed in
parallel. There are three dependencies between slices:

* a flight's opening availability in a slice is its closing availability in the previous one;
* seats acquired in one slice may be released in a later one;
* a booking that was granted seats in one slice cannot acquire any in a later one.

Each slice is therefore processed with assumptions about the others. The assumptions are recomputed
from the results, and slices whose assumptions changed are reprocessed until convergence.
Dependencies only run forward in seq, so every pass finalizes at least one more slice of each pool,
and the fixed point equals the sequential result.
"""

import logging

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, lit, when

from seatpost.operators.booking import seat_walk
from seatpost.operators.booking.seat_walk import (
    BLOCK,
    CLAIM,
    CREDIT,
    OPEN,
    RELEASE,
    SUMMARY,
)
from seatpost.operators.components import connected_components, apply_component_labels
from seatpost.operators.keyed import lookup_join, union_by_name
from seatpost.operators.slices import SliceBoundaries
from seatpost.sources.workspace import (
    run_concurrently,
    checkpointed,
    materialize_to_parquet,
)

# Serialize seat_walk with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(seat_walk)

# Splitting a pool requires extra passes, so slices are larger here than for running totals.
MIN_SLICE_ROWS = 100_000

_WALK_KEY = ["pool", "slice"]
_MIN_SEQ = -(2**63)

_log = logging.getLogger(__name__)


def admit_requests(requests: DataFrame) -> DataFrame:
    """Apply seat requests in ``seq`` order and return those that had an effect.

    ``requests`` has these columns:

    * ``seq`` (unique) and ``kind``: CLAIM, PROBE or CREDIT, as defined in ``seat_walk``;
    * ``flight``, its availability before any request (``opening``), and ``seats``;
    * ``spell``: groups mutually exclusive claims, of which the first that fits is granted;
    * ``undone_at``: the seq at which the spell's seats are released, or null if they never are;
    * ``contested``: whether a claim may share its spell. Treated as false if the column is absent.

    The result has ``seq``, ``flight``, the signed ``change`` and the flight's ``seats_left`` for
    every granted claim, release of its seats, credit and probe.
    """
    pool = col("pool")
    requests = _assign_pools(requests)
    boundaries = SliceBoundaries.sample(requests, pool, [col("seq")], MIN_SLICE_ROWS)
    unsplit_effects = _select_effects(
        _walk(
            _local_events(
                _assign_slices(
                    requests.where(~boundaries.is_cut(pool)), SliceBoundaries()
                )
            )
        )
    )
    if not boundaries:
        return unsplit_effects
    # Iterating over the few skewed pools leaves most cores free to process the others concurrently.
    skewed_requests = _assign_slices(
        requests.where(boundaries.is_cut(pool)), boundaries
    )
    converged_movements, checkpointed_effects = run_concurrently(
        requests.sparkSession,
        lambda: _walk_until_converged(checkpointed(skewed_requests)),
        lambda: checkpointed(unsplit_effects),
    )
    return checkpointed_effects.union(_select_effects(converged_movements))


def _assign_slices(requests: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
    """Add each request's ``slice`` and the ``undo_slice`` in which a claim's seats are released."""
    pool = col("pool")
    is_released = col("undone_at").isNotNull() & (col("kind") == CLAIM)
    return requests.withColumns(
        {
            "slice": boundaries.slice_of(pool, [col("seq")]),
            "undo_slice": when(
                is_released, boundaries.slice_of(pool, [col("undone_at")])
            ),
        }
    )


def _select_effects(movements: DataFrame) -> DataFrame:
    return movements.where(col("kind") != SUMMARY).select(
        "seq", "flight", "change", "seats_left"
    )


def _contested_claims(requests: DataFrame) -> DataFrame:
    return requests.where(col("contested") & (col("kind") == CLAIM))


def _assign_pools(requests: DataFrame) -> DataFrame:
    """Add a ``pool`` id shared by all flights requested in the same spell."""
    if "contested" not in requests.columns:
        return requests.withColumn("pool", col("flight"))
    requested_flights = _contested_claims(requests).select(
        "spell", col("flight").alias("right")
    )
    min_flights = requested_flights.groupBy("spell").agg(F.min("right").alias("left"))
    edges = lookup_join(requested_flights, min_flights, ["spell"]).select(
        "left", "right"
    )
    edges = materialize_to_parquet(edges.where(col("left") != col("right")).distinct())
    return checkpointed(
        apply_component_labels(requests, "flight", connected_components(edges), "pool")
    )


def _local_events(requests: DataFrame) -> DataFrame:
    """Return the events that do not depend on other slices."""
    released_in_slice = requests.where(col("undo_slice") == col("slice"))
    return _to_walk_events(requests).union(
        _to_walk_events(released_in_slice, seq=col("undone_at"), kind=RELEASE)
    )


def _walk_until_converged(requests: DataFrame) -> DataFrame:
    """Process all slices, then reprocess those with stale assumptions until convergence.

    Each pass checkpoints only the seat movements of the slices it recomputes. A small list tracks
    which pass holds each slice's latest movements; there are at most twice ``MAX_CUTS`` slices.
    """
    events = _local_events(requests)
    slice_key = concat_ws("/", *_WALK_KEY)

    def collect_slice_keys(rows: DataFrame) -> set[str]:
        return {key for (key,) in rows.select(slice_key).distinct().collect()}

    assumed_events, stale_keys, passes = events.limit(0), collect_slice_keys(events), []
    while stale_keys:
        _log.info("walking %d slices", len(stale_keys))
        recomputed = checkpointed(
            _walk(events.union(assumed_events).where(slice_key.isin(stale_keys)))
        )
        passes = [
            (movements, keys - stale_keys)
            for movements, keys in passes
            if keys - stale_keys
        ]
        passes.append((recomputed, stale_keys))
        latest_movements = union_by_name(
            *(movements.where(slice_key.isin(keys)) for movements, keys in passes)
        )
        comparison = materialize_to_parquet(
            _derive_assumed_events(latest_movements, requests)
            .withColumn("now", lit(True))
            .union(assumed_events.withColumn("now", lit(False)))
            .groupBy(*seat_walk.EVENT_COLUMNS)
            .agg(bool_or("now").alias("now"), count("*").alias("sides"))
        )
        assumed_events, stale_keys = _to_walk_events(
            comparison.where("now")
        ), collect_slice_keys(comparison.where("sides = 1"))
    return latest_movements


def _derive_assumed_events(movements: DataFrame, requests: DataFrame) -> DataFrame:
    """Derive the cross-slice events implied by ``movements``."""
    grants = movements.where(col("kind") == CLAIM)
    cross_slice_claims = requests.where(col("undo_slice") > col("slice")).join(
        grants, "seq", "left_semi"
    )
    credits = _to_walk_events(
        cross_slice_claims, slice=col("undo_slice"), seq=col("undone_at"), kind=CREDIT
    )
    summaries = movements.where(col("kind") == SUMMARY).repartition("flight")
    openings = summaries.sortWithinPartitions("flight", "slice").mapInArrow(
        seat_walk.chain_openings, _schema(seat_walk.OPENING_COLUMNS)
    )
    assumed_events = credits.union(
        _to_walk_events(openings, seq=_MIN_SEQ, kind=OPEN, spell=0, seats=0)
    )
    if "contested" not in requests.columns:
        return assumed_events
    claims = _contested_claims(requests)
    granted_claims = claims.join(grants, "seq", "left_semi")
    first_grants = granted_claims.groupBy("spell").agg(F.min("slice").alias("won_in"))
    blocked_claims = lookup_join(claims, first_grants, ["spell"]).where(
        col("slice") > col("won_in")
    )
    return assumed_events.union(_to_walk_events(blocked_claims, kind=BLOCK))


def _to_walk_events(rows: DataFrame, **overrides: Column | int) -> DataFrame:
    """Project ``rows`` to the ``seat_walk`` event schema, applying any column overrides."""
    return rows.select(
        [
            lit(overrides.get(column, col(column))).cast("bigint").alias(column)
            for column in seat_walk.EVENT_COLUMNS
        ]
    )


def _walk(events: DataFrame) -> DataFrame:
    sorted_events = events.repartition(*_WALK_KEY).sortWithinPartitions(
        *_WALK_KEY, "seq", "kind"
    )
    return sorted_events.mapInArrow(seat_walk.walk, _schema(seat_walk.MOVE_COLUMNS))


def _schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} bigint" for column in columns)
