"""Command log processing shared by the booking and inventory operators.

Each has a *take* command that claims seats (create, reserve) and an *undo* command that releases
them (cancel, release). A booking never holds seats after an undo, so its commands can be
sessionized at the undos before any allocation decision is made. Each session, called a *spell*,
is allocated seats at most once, and the undo that ends it releases them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, length, lit, when

from seatpost.functions import codes
from seatpost.functions.fares import total_price
from seatpost.operators.booking.admission import admit_requests
from seatpost.operators.booking.constraints import MAX_SEATS, MAX_TEXT_LENGTH
from seatpost.operators.booking.seat_walk import CREDIT
from seatpost.operators.booking.state import lookup_flights
from seatpost.operators.keyed import lookup_join
from seatpost.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    WindowFrame,
    running_count,
    running_max,
    running_min,
)
from seatpost.sources.workspace import checkpointed

_COMMAND_COLUMNS = ["seq", "ts", "op", "booking_id", "flight_id", "seat_count"]

PASSENGER_COLUMNS = ["passenger_name", "passenger_email"]


def split(
    commands: DataFrame, ops: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Deduplicate and sessionize the ``ops`` commands per booking, adding running ``aggregates``.

    ``storable`` flags whether a take's seat count, flight id and passenger fields satisfy the
    table constraints; the passenger columns are then dropped. ``undone_at`` is the seq of the
    booking's next undo. For a take, ``spell`` is the seq of the last command in its spell.
    """
    filtered = commands.where(col("op").isin(*ops)).fillna(
        {"flight_id": "", "seat_count": 0}
    )
    passenger_columns = PASSENGER_COLUMNS if "create" in ops else []
    text_columns = [
        "flight_id",
        *(when(col("op") == "create", col(name)) for name in passenger_columns),
    ]
    max_length = greatest(lit(0), *map(length, text_columns))
    is_storable = (max_length <= MAX_TEXT_LENGTH) & col("seat_count").between(
        1, MAX_SEATS
    )
    is_take = col("op").isin("create", "reserve")
    flagged = filtered.select(
        *_COMMAND_COLUMNS, is_take.alias("takes"), is_storable.alias("storable")
    )
    per_booking = OrderedGroups.of(
        flagged, ["booking_id"], ["seq"], stand_in=filtered
    ).distinct()
    log = per_booking.add(
        takes_before=running_count(is_take, WindowFrame.BEFORE),
        undos_before=running_count(~is_take, WindowFrame.BEFORE),
        takes_after=running_count(is_take, WindowFrame.AFTER),
        undone_at=running_min(when(~is_take, col("seq")), WindowFrame.AFTER),
        last_seq=running_max("seq", WindowFrame.AFTER),
        **aggregates,
    ).rows
    return log.withColumn("spell", coalesce("undone_at", "last_seq", "seq")).drop(
        "last_seq"
    )


def with_stored_state(
    log: DataFrame, booking_state: DataFrame, flights: DataFrame
) -> DataFrame:
    """Enrich each command with the stored state of its booking and flight.

    ``hold_stands`` is true if the booking has a stored hold and no earlier undo. Undo commands
    have no flight id, so they use the one from the booking's stored hold.
    """
    log = lookup_join(log, booking_state, ["booking_id"])
    log = log.withColumn("flight_id", expr("if(takes, flight_id, hold_flight_id)"))
    return lookup_flights(log.drop("hold_flight_id"), flights).withColumns(
        {
            "total_price": total_price(col("price"), col("seat_count")),
            "hold_stands": col("hold_id").isNotNull() & (col("undos_before") == 0),
        }
    )


def with_seat_movements(
    log: DataFrame, take_kind: Column, may_retry: bool
) -> DataFrame:
    """Run admission and add each command's ``flight``, ``change`` and ``seats_left``, if any.

    A take is submitted with event kind ``take_kind``, or skipped if that is null. Set
    ``may_retry`` if a booking can submit several takes; this adds ``won``, which is true when
    an earlier take in the same spell was allocated seats.
    """
    log = checkpointed(log)
    releases_stored_seats = col("hold_stands") & col("flight_status").isNotNull()
    requests = log.select(
        "seq",
        when(col("takes"), take_kind).when(releases_stored_seats, CREDIT).alias("kind"),
        "flight",
        col("available_seats").alias("opening"),
        expr("if(takes, seat_count, seats_returned)").alias("seats"),
        "spell",
        "undone_at",
        (col("takes_before") + col("takes_after") > 0).alias("contested"),
    ).where(col("kind").isNotNull())
    movements = admit_requests(requests if may_retry else requests.drop("contested"))
    joined = log.drop("flight").join(movements, "seq", "left")
    return _with_winning_commands(checkpointed(joined)) if may_retry else joined


def _with_winning_commands(log: DataFrame) -> DataFrame:
    allocations = log.where(col("change") < 0).select(
        "spell", col("seq").alias("won_at")
    )
    return lookup_join(log, allocations, ["spell"]).withColumn(
        "won", col("won_at") < col("seq")
    )


def derive_outcomes(
    log: DataFrame, rejection_reason: Column, *extra_columns: str
) -> DataFrame:
    """Derive each command's ``outcome`` from the output of ``with_seat_movements``.

    ``rejection_reason`` is the outcome for a take that was not allocated seats.
    """
    succeeded = (col("change") != 0) | (~col("takes") & col("hold_stands"))
    outcome = when(succeeded, codes.OK).when(col("takes"), rejection_reason)
    return checkpointed(
        log.select(
            *_COMMAND_COLUMNS,
            *extra_columns,
            "takes",
            "total_price",
            "undone_at",
            "flight",
            "change",
            outcome.otherwise(codes.NOT_FOUND).alias("outcome"),
            when(succeeded, col("seats_left")).alias("seats_left"),
        )
    )
