"""Keep the booking tables up to date from the command log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from seatpost.functions import codes
from seatpost.operators import keyed
from seatpost.operators.booking.commands import BOOKING_OPS, apply_booking_commands
from seatpost.operators.booking.state import Snapshot, with_flight_key
from seatpost.operators.keyed import BatchKeys, BloomKeyFilter, anti_join
from seatpost.operators.ordered import highest_id
from seatpost.sources.snapshots import (
    BOOKINGS,
    FLIGHTS,
    HOLDS,
    build_seed_writes,
    build_upsert_writes,
)
from seatpost.sources.store import CommitMarker, Store, Table
from seatpost.sources.workspace import checkpointed, map_concurrently
from seatpost.streaming.job import Changes, StreamJob

DECISIONS = Table("decisions", key=("seq",), lookup_by=("booking_id", "seq"))

# The last hold id and the version that recorded it. Another job's commit can make the id stale.
_HOLD_ID = "last_hold_id"
_HOLD_ID_VERSION = "last_hold_id_version"


def booking_batch(store: Store, opening: Snapshot, commands: DataFrame) -> Changes:
    """Apply a batch of commands to the stored tables, using ``opening`` as the initial snapshot.

    Commands already in ``decisions`` are skipped. After the first batch, the tables are filtered
    to the batch's keys (see ``BatchKeys`` and ``BloomKeyFilter``) before any shuffle, and only
    changed rows are written.
    """
    if DECISIONS.name not in store:
        last_hold_id = highest_id(opening.holds)
        transition = apply_booking_commands(
            opening, commands, last_hold_id=last_hold_id
        )
        writes = build_seed_writes(transition.closing)
    else:
        last_hold_id = _read_max_hold_id(store)
        batch_size, min_seq = commands.agg(count("*"), F.min("seq")).first()
        snapshot, decisions_df = _read_affected_state(
            store, commands, batch_size > keyed.MAX_BROADCAST_KEYS
        )
        new_commands_df = _filter_undecided(commands, decisions_df, min_seq)
        prior_creates_df = decisions_df.where(col("op") == "create")
        transition = apply_booking_commands(
            snapshot, new_commands_df, prior_creates_df, last_hold_id
        )
        writes = build_upsert_writes(transition.changes)
    created_df = transition.report.where(
        (col("op") == "create") & (col("outcome") == codes.OK)
    )
    markers = CommitMarker(_HOLD_ID, last_hold_id + created_df.count()), CommitMarker(
        _HOLD_ID_VERSION, store.version + 1
    )
    return [DECISIONS.append(transition.report), *writes, *markers]


def _read_max_hold_id(store: Store) -> int:
    if store.marks.get(_HOLD_ID_VERSION) == store.version:
        return store.marks[_HOLD_ID]
    return highest_id(store.read(HOLDS.name))


def _filter_undecided(
    commands: DataFrame, decisions_df: DataFrame, min_seq: int | None
) -> DataFrame:
    """Return commands with no decision, skipping the anti join if all decisions precede them."""
    overlap_df = decisions_df.where(col("seq").isNull() | (col("seq") >= min_seq))
    if overlap_df.isEmpty():
        return commands
    return checkpointed(anti_join(commands, overlap_df, DECISIONS.key))


def _read_affected_state(
    store: Store, commands: DataFrame, is_large_batch: bool
) -> tuple[Snapshot, DataFrame]:
    """Read the stored rows the commands may affect, plus prior decisions for their bookings.

    A large batch reads all flights, which is cheaper than determining which ones it references.
    """
    booking_filter = (BloomKeyFilter if is_large_batch else BatchKeys)(
        commands, "booking_id"
    )
    filtered_dfs = [
        store.read(HOLDS.name, booking_filter.narrow_text),
        store.read(BOOKINGS.name, partial(booking_filter.narrow, key=col("id"))),
        store.read(DECISIONS.name, booking_filter.narrow).select(
            "seq", "op", "booking_id"
        ),
    ]
    if is_large_batch:
        state_dfs = [store.read(FLIGHTS.name), *filtered_dfs]
        *snapshot_dfs, decisions_df = map_concurrently(
            store.spark, checkpointed, state_dfs
        )
        return Snapshot(*snapshot_dfs), decisions_df
    holds_df, bookings_df, decisions_df = map_concurrently(
        store.spark, checkpointed, filtered_dfs
    )
    flight_keys_df = with_flight_key(
        commands.select("flight_id").union(holds_df.select("flight_id"))
    )
    filter_flights = partial(BatchKeys(flight_keys_df, "flight").narrow, key=col("id"))
    return (
        Snapshot(
            checkpointed(store.read(FLIGHTS.name, filter_flights)),
            holds_df,
            bookings_df,
        ),
        decisions_df,
    )


def booking_processor(
    store: Store, commands: DataFrame, opening: Snapshot
) -> StreamJob:
    """Process a stream of create and cancel commands, appending each decision exactly once.

    A decision depends on state under two keys (the flight's seats and the booking's hold), and
    cancels carry no flight id. The stored tables therefore serve as the state, and each
    micro-batch runs the batch operator against them. Late commands are processed on arrival.
    """
    booking_commands_df = commands.where(col("op").isin(*BOOKING_OPS))
    return StreamJob(store, booking_commands_df, partial(booking_batch, store, opening))
