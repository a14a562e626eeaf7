"""Apply command logs to the booking tables, as if executed sequentially in ``seq`` order.

``create`` and ``cancel`` go through the booking service; ``reserve`` and ``release`` go directly to
the inventory service. The two differ in their validation rules and the order they apply them in.
``admission`` checks seat availability; all other rejections are computed with joins and windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from seatpost.functions import codes
from seatpost.functions.fares import hold_expiry
from seatpost.operators.booking import spells
from seatpost.operators.booking.seat_walk import CLAIM, PROBE
from seatpost.operators.booking.state import (
    Snapshot,
    Transition,
    summarize_booking_holds,
    insert_rows,
    mark_cancelled,
    lookup_holds,
    apply_seat_movements,
    release_holds,
)
from seatpost.operators.keyed import lookup_join, union_by_name
from seatpost.operators.ordered import (
    WindowFrame,
    assign_ids,
    highest_id,
    running_count,
    running_max,
)

BOOKING_OPS = ("create", "cancel")
SEAT_OPS = ("reserve", "release")


def apply_booking_commands(
    snapshot: Snapshot,
    commands: DataFrame,
    earlier_creates: DataFrame | None = None,
    last_hold_id: int | None = None,
) -> Transition:
    """Apply create and cancel commands; released seats are available only to later requests.

    A booking id can be used by only one create, even if it is rejected. When a log is applied in
    batches, ``earlier_creates`` lists the ``booking_id`` of every create in previous batches. If
    ``last_hold_id`` is provided, the snapshot may omit bookings that no command references.
    """
    used_ids = snapshot.bookings.select(col("id").alias("booking_id"))
    if earlier_creates is not None:
        used_ids = used_ids.union(earlier_creates.select("booking_id"))
    log = spells.split(commands, BOOKING_OPS)
    log = spells.with_stored_state(
        log, summarize_booking_holds(snapshot.holds, used_ids), snapshot.flights
    )
    log = log.withColumn("refusal", _create_rejection_code(col("takes_before")))
    log = spells.with_seat_movements(log, _seat_request_kind(), may_retry=False)
    outcomes = spells.derive_outcomes(
        log, coalesce("refusal", lit(codes.RESOURCE_EXHAUSTED))
    )

    operation = concat("op", lit("_booking"))
    report = outcomes.select(
        "seq",
        "op",
        "booking_id",
        "outcome",
        codes.http_status(operation, col("outcome")).alias("http_status"),
        when(_acquired_seats(), col("total_price")).alias("total_price"),
        "flight",
        "change",
        "seats_left",
    )
    bookings = _build_final_bookings(
        snapshot, outcomes, commands, col("undone_at").isNotNull()
    )
    inventory = _build_final_inventory(snapshot, outcomes, last_hold_id)
    return Transition(report, inventory._replace(bookings=bookings))


def apply_seat_commands(snapshot: Snapshot, commands: DataFrame) -> Transition:
    """Apply reserve and release commands.

    A booking holds seats on at most one flight at a time, but may retry after a rejection or
    a release. Flight status is not checked.
    """
    log = spells.split(commands, SEAT_OPS)
    log = spells.with_stored_state(
        log, summarize_booking_holds(snapshot.holds), snapshot.flights
    )
    log = log.withColumn("refusal", _reserve_rejection_code())
    log = spells.with_seat_movements(log, _seat_request_kind(), may_retry=True)
    outcomes = spells.derive_outcomes(log, _hold_failure_code())
    expiry = when(_acquired_seats(), hold_expiry("ts")).alias("expire_ts")
    report = outcomes.select("seq", "op", "booking_id", "outcome", expiry, "seats_left")
    return Transition(report, _build_final_inventory(snapshot, outcomes))


def apply_all_commands(snapshot: Snapshot, commands: DataFrame) -> Transition:
    """Apply all four operations in a single sequence against the same seats and holds.

    A hold blocks both creates and reserves, and either a cancel or a release frees it, however it
    was created. Only creates and cancels change bookings. ``booking_status`` is the status after
    each command.
    """
    is_create = col("op") == "create"
    is_cancel = col("op") == "cancel"
    running_totals = {
        "creates_before": running_count(is_create, WindowFrame.BEFORE),
        "cancels_after": running_count(is_cancel, WindowFrame.AFTER),
        "cancelled_at": running_max(when(is_cancel, col("seq"))),
    }
    stored_bookings = snapshot.bookings.select(col("id").alias("booking_id"), "status")
    hold_summary = summarize_booking_holds(
        snapshot.holds, stored_bookings.select("booking_id")
    )
    log = spells.split(commands, BOOKING_OPS + SEAT_OPS, **running_totals)
    log = spells.with_stored_state(log, hold_summary, snapshot.flights)
    rejection_code = when(is_create, _create_rejection_code(col("creates_before")))
    log = log.withColumn("refusal", rejection_code.otherwise(_reserve_rejection_code()))
    log = spells.with_seat_movements(log, _seat_request_kind(), may_retry=True)
    failure_code = coalesce(when(is_create, col("refusal")), _hold_failure_code())
    outcomes = spells.derive_outcomes(log, failure_code, *running_totals)

    is_booked = is_create & _acquired_seats()
    new_bookings = outcomes.where(is_booked).select(
        "booking_id", col("seq").alias("made_at")
    )
    initial_states = union_by_name(
        stored_bookings, new_bookings.withColumn("status", lit("CONFIRMED"))
    )
    booking_exists = expr("status IS NOT NULL AND seq >= coalesce(made_at, seq)")
    is_cancelled = expr("cancelled_at >= coalesce(made_at, cancelled_at)")
    status = when(booking_exists & is_cancelled, "CANCELLED").when(
        booking_exists, col("status")
    )
    report = lookup_join(outcomes, initial_states, ["booking_id"]).select(
        "seq",
        "op",
        "booking_id",
        "outcome",
        status.alias("booking_status"),
        when(is_booked, col("total_price")).alias("total_price"),
        "seats_left",
    )
    bookings = _build_final_bookings(
        snapshot, outcomes, commands, col("cancels_after") > 0
    )
    return Transition(
        report, _build_final_inventory(snapshot, outcomes)._replace(bookings=bookings)
    )


def create_bookings(snapshot: Snapshot, commands: DataFrame) -> Transition:
    """Apply only the create commands in a log."""
    return apply_booking_commands(snapshot, commands.where(col("op") == "create"))


def reserve_seats(snapshot: Snapshot, commands: DataFrame) -> Transition:
    """Apply only the reserve commands in a log."""
    return apply_seat_commands(snapshot, commands.where(col("op") == "reserve"))


def join_active_holds(commands: DataFrame, holds: DataFrame) -> DataFrame:
    """Join each create and reserve command to its booking's stored ACTIVE hold on any flight."""
    seat_requests = commands.where(col("op").isin("create", "reserve")).select(
        "seq", "op", "booking_id"
    )
    joined = lookup_holds(seat_requests.distinct(), holds).drop("seats_returned")
    return joined.withColumn("already_held", col("hold_id").isNotNull())


def _flight_lookup_error() -> Column:
    return when(col("flight").isNull(), codes.INVALID_ID).when(
        col("flight_status").isNull(), codes.NOT_FOUND
    )


def _create_rejection_code(earlier_creates: Column) -> Column:
    is_id_in_use = col("id_used") | (earlier_creates > 0) | col("hold_stands")
    return (
        _flight_lookup_error()
        .when(col("flight_status") != "SCHEDULED", codes.NOT_SCHEDULED)
        .when(
            ~col("storable") | col("total_price").isNull(), codes.CONSTRAINT_VIOLATION
        )
        .when(is_id_in_use, codes.ALREADY_EXISTS)
    )


def _reserve_rejection_code() -> Column:
    return when(col("hold_stands"), codes.ALREADY_EXISTS).otherwise(
        _flight_lookup_error()
    )


def _seat_request_kind() -> Column:
    """Return CLAIM for a storable hold, PROBE for an unstorable one, or null if already rejected.

    Availability is checked before constraints, so an unstorable hold still needs a seat check.
    """
    return when(col("refusal").isNull(), when(col("storable"), CLAIM).otherwise(PROBE))


def _hold_failure_code() -> Column:
    return (
        when(col("won"), codes.ALREADY_EXISTS)
        .when(col("refusal").isNotNull(), col("refusal"))
        .when(col("seats_left") >= col("seat_count"), codes.CONSTRAINT_VIOLATION)
        .otherwise(codes.RESOURCE_EXHAUSTED)
    )


def _acquired_seats() -> Column:
    return col("takes") & (col("outcome") == codes.OK)


def _build_final_inventory(
    snapshot: Snapshot, outcomes: DataFrame, last_hold_id: int | None = None
) -> Snapshot:
    if last_hold_id is None:
        last_hold_id = highest_id(snapshot.holds)
    new_holds = outcomes.where(_acquired_seats()).select(
        "seq",
        "ts",
        "flight_id",
        "booking_id",
        "seat_count",
        when(col("undone_at").isNull(), "ACTIVE").otherwise("RELEASED").alias("status"),
        hold_expiry("ts").alias("expires_at"),
    )
    new_holds = assign_ids(new_holds, ["seq"], after=last_hold_id)
    releases = outcomes.where(~col("takes") & (col("outcome") == codes.OK))
    holds = insert_rows(release_holds(snapshot.holds, releases), new_holds, "ts")
    return Snapshot(apply_seat_movements(snapshot.flights, outcomes), holds)


def _build_final_bookings(
    snapshot: Snapshot,
    outcomes: DataFrame,
    commands: DataFrame,
    is_cancelled_later: Column,
) -> DataFrame:
    creates = (
        commands.where(col("op") == "create")
        .select("seq", *spells.PASSENGER_COLUMNS)
        .fillna("")
    )
    new_bookings = (
        outcomes.where(_acquired_seats()).join(creates, "seq").dropDuplicates(["seq"])
    )
    status = when(is_cancelled_later, "CANCELLED").otherwise("CONFIRMED")
    new_bookings = new_bookings.withColumnsRenamed(
        {"booking_id": "id", "seat_count": "seats"}
    )
    stored_bookings = mark_cancelled(
        snapshot.bookings, outcomes.where(col("op") == "cancel")
    )
    return insert_rows(stored_bookings, new_bookings.withColumn("status", status), "ts")
