"""Apply command logs and web request logs to the booking tables.

Each job commits the updated tables atomically and leaves its input unchanged.
``snapshot_dir`` points to the initial snapshot if it is not in the log's directory; it may be the
``out_dir`` of an earlier run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from seatpost.functions import codes
from seatpost.operators.booking import commands, endpoints, releases, reports, requests
from seatpost.operators.booking.state import Transition
from seatpost.sources.documents import json_table
from seatpost.sources.outputs import QUARANTINE
from seatpost.sources.snapshots import (
    read_inventory,
    read_snapshot,
    build_replace_writes,
    read_stored_snapshot,
)
from seatpost.sources.store import Store, Table, Write
from seatpost.sources.tables import read_table
from seatpost.sources.workspace import checkpointed
from seatpost.streaming.booking import DECISIONS, booking_batch, booking_processor
from seatpost.streaming.runner import DEFAULT_BATCHES, StreamRunner, catch_up

OUTCOMES = Table("outcomes", key=("seq",))
BOOKING_REQUESTS = Table("booking_requests", key=("seq",))
REPLIES = json_table("replies")
FLIGHT_VERSIONS = Table("flight_versions", key=("id", "from_seq"))
BOOKING_VERSIONS = Table("booking_versions", key=("id", "from_seq"))


def create_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Create priced bookings and seat holds from booking requests without overselling."""
    snapshot = read_snapshot(spark, snapshot_dir or data_dir)
    transition = commands.create_bookings(snapshot, _read_command_log(spark, data_dir))
    columns = [
        "seq",
        "booking_id",
        "outcome",
        "http_status",
        "total_price",
        "seats_left",
    ]
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    return _publish(store, transition, columns)


def cancel_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Cancel bookings in bulk, release their holds and return the seats to inventory."""
    snapshot = read_snapshot(spark, snapshot_dir or data_dir)
    transition = releases.cancel_bookings(snapshot, _read_command_log(spark, data_dir))
    columns = ["seq", "booking_id", "outcome", "http_status", "was_confirmed"]
    release_columns = ["hold_id", "seats_returned", "seats_left"]
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    return _publish(store, transition, columns + release_columns)


def apply_booking_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Apply interleaved create and cancel commands; released seats go only to later requests."""
    snapshot = read_snapshot(spark, snapshot_dir or data_dir)
    transition = commands.apply_booking_commands(
        snapshot, _read_command_log(spark, data_dir)
    )
    columns = ["seq", "op", "booking_id", "outcome", "total_price", "seats_left"]
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    return _publish(store, transition, columns)


def reserve_seats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Reserve seats directly in the inventory, allowing at most one active hold per booking."""
    snapshot = read_inventory(spark, snapshot_dir or data_dir)
    transition = commands.reserve_seats(snapshot, _read_command_log(spark, data_dir))
    columns = ["seq", "booking_id", "outcome", "expire_ts", "seats_left"]
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    return _publish(store, transition, columns)


def release_reservations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Release holds in bulk by booking id and return their seats to inventory."""
    snapshot = read_inventory(spark, snapshot_dir or data_dir)
    transition = releases.release_reservations(
        snapshot, _read_command_log(spark, data_dir)
    )
    columns = ["seq", "booking_id", "outcome"]
    release_columns = ["hold_id", "flight_id", "seats_returned", "seats_left"]
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    return _publish(store, transition, columns + release_columns)


def apply_seat_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Apply interleaved reserve and release commands, which may move a booking between flights."""
    snapshot = read_inventory(spark, snapshot_dir or data_dir)
    transition = commands.apply_seat_commands(
        snapshot, _read_command_log(spark, data_dir)
    )
    columns = ["seq", "op", "booking_id", "outcome", "seats_left"]
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    return _publish(store, transition, columns)


def apply_all_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Apply the full log, with bookings and direct reservations competing for seats and holds."""
    snapshot = read_snapshot(spark, snapshot_dir or data_dir)
    transition = commands.apply_all_commands(
        snapshot, _read_command_log(spark, data_dir)
    )
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    return _publish(store, transition, transition.report.columns)


def duplicate_hold_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose booking already has an active hold before the log is applied."""
    holds = read_table(spark, data_dir, "seat_reservations")
    return commands.join_active_holds(_read_command_log(spark, data_dir), holds)


def rebuild_booking_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update the stored tables in incremental batches and report each flight's final occupancy.

    A rerun with the same ``out_dir`` resumes after the last applied command. It first applies
    any late-arriving commands with a lower ``seq``.
    """
    store = Store(spark, out_dir, source=snapshot_dir or data_dir)
    initial_snapshot = read_snapshot(spark, snapshot_dir or data_dir)
    command_log = _read_command_log(spark, data_dir).where(
        col("op").isin(*commands.BOOKING_OPS)
    )
    catch_up(
        store, command_log, partial(booking_batch, store, initial_snapshot), batches
    )
    return reports.flight_occupancy(read_stored_snapshot(store))


def booking_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Process create and cancel commands as a stream, persisting seats and holds across restarts."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    initial_snapshot = read_snapshot(spark, snapshot_dir or data_dir)
    runner.run(
        booking_processor(
            runner.store,
            runner.stream("booking_commands", order="seq"),
            initial_snapshot,
        )
    )
    decisions = runner.store.read(DECISIONS.name)
    return decisions.select("seq", "op", "booking_id", "outcome", "seats_left")


def parse_booking_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw booking request bodies into typed requests and quarantine malformed ones."""
    parsed = _read_parsed_requests(spark, data_dir)
    valid_requests = parsed.where(col("outcome") == codes.OK).drop("outcome", "body")
    Store(spark, out_dir).commit(
        BOOKING_REQUESTS.replace(valid_requests), _build_quarantine_write(parsed)
    )
    return parsed.drop("ts", "body")


def book_raw_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Run the create-booking endpoint end to end, from raw JSON to responses and updated tables."""
    snapshot = read_snapshot(spark, snapshot_dir or data_dir)
    parsed = _read_parsed_requests(spark, data_dir)
    transition = endpoints.apply_booking_requests(snapshot, parsed)
    report = checkpointed(transition.report)
    error = nullif(col("outcome"), lit(codes.OK)).alias("error")
    Store(spark, out_dir, source=snapshot_dir or data_dir).commit(
        *build_replace_writes(transition.closing),
        REPLIES.replace(report.select("seq", "http_status", "booking", error)),
        _build_quarantine_write(parsed),
    )
    return report.drop("booking")


def replay_request_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Replay the full web request log, with each read reflecting all earlier writes.

    Returns one row per request, with flight and booking lists reported as counts. To get the full
    lists, use ``endpoints.expand_list_responses`` with the stored ``flight_versions`` and
    ``booking_versions``.
    """
    request_log = read_table(spark, data_dir, "api_requests")
    return _replay(request_log, snapshot_dir or data_dir, out_dir)


def replay_session_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Replay a web request log in which clients later read and cancel their own bookings.

    Like ``replay_request_log``, but each booking uses the id recorded in the log for its request.
    """
    request_log = read_table(spark, data_dir, "session_requests")
    return _replay(request_log, snapshot_dir or data_dir, out_dir)


def _replay(
    request_log: DataFrame, snapshot_dir: str, out_dir: str | None
) -> DataFrame:
    spark = request_log.sparkSession
    transition, versions = endpoints.replay_requests(
        read_snapshot(spark, snapshot_dir), request_log
    )
    report = checkpointed(transition.report)
    Store(spark, out_dir, source=snapshot_dir).commit(
        *build_replace_writes(transition.closing),
        REPLIES.replace(report),
        FLIGHT_VERSIONS.replace(versions.flights),
        BOOKING_VERSIONS.replace(versions.bookings),
    )
    return report


def _read_command_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_commands")


def _read_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_requests = read_table(spark, data_dir, "api_requests")
    return checkpointed(requests.parse_booking_requests(raw_requests))


def _build_quarantine_write(parsed: DataFrame) -> Write:
    malformed = parsed.where(col("outcome") == codes.MALFORMED)
    return QUARANTINE.replace(malformed.select("seq", "ts", "body"))


def _publish(store: Store, transition: Transition, columns: list[str]) -> DataFrame:
    outcomes_write = OUTCOMES.replace(transition.report.select(columns))
    store.commit(outcomes_write, *build_replace_writes(transition.closing))
    return store.read(OUTCOMES.name)
