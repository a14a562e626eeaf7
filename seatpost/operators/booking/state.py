"""Booking table snapshots and the row-level operations shared by all booking jobs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by, when, zeroifnull

from seatpost.functions.ids import exact_id, parse_id
from seatpost.operators.keyed import lookup_join, union_by_name


class Snapshot(NamedTuple):
    """The flight, seat hold and booking tables. Inventory-only jobs can omit ``bookings``."""

    flights: DataFrame
    holds: DataFrame
    bookings: DataFrame | None = None


class Transition(NamedTuple):
    """A job's report and the resulting state of the tables.

    Each table has an extra column, ``changed``, which is true for inserted and updated rows.
    """

    report: DataFrame
    tables: Snapshot

    @property
    def closing(self) -> Snapshot:
        """The full tables after the job."""
        return self._rows_where(lit(True))

    @property
    def changes(self) -> Snapshot:
        """Only the inserted and updated rows."""
        return self._rows_where(col("changed"))

    def _rows_where(self, condition: Column) -> Snapshot:
        tables = [table for table in self.tables if table is not None]
        return Snapshot(*(table.where(condition).drop("changed") for table in tables))


def is_active() -> Column:
    """Check whether a hold is active. Holds of any age reserve seats until released or swept."""
    return col("status") == "ACTIVE"


def is_confirmed() -> Column:
    """Check whether a booking is confirmed."""
    return col("status") == "CONFIRMED"


def with_flight_key(df: DataFrame) -> DataFrame:
    """Add the join key ``flight``: ``flight_id`` parsed as a number, or null if invalid."""
    return df.withColumn("flight", parse_id(col("flight_id")))


def lookup_flights(df: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``flight`` and left-join its ``flight_status``, ``price`` and ``available_seats``."""
    flight_details = flights.select(
        col("id").alias("flight"),
        col("status").alias("flight_status"),
        "price",
        "available_seats",
    )
    return lookup_join(with_flight_key(df), flight_details, ["flight"])


def summarize_booking_holds(
    holds: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Return, per ``booking_id``, whether it is in ``used_ids`` and its lowest-id ACTIVE hold.

    A release returns that hold's seats. Its columns are ``hold_id``, ``hold_flight_id`` and
    ``seats_returned``.
    """
    booking_id = exact_id(col("booking_id")).alias("booking_id")
    default_id_used = lit(False).alias("id_used")
    df = holds.where(is_active()).select(
        booking_id, default_id_used, "id", "flight_id", "seat_count"
    )
    if used_ids is not None:
        df = union_by_name(df, used_ids.withColumn("id_used", lit(True)))
    return df.groupBy("booking_id").agg(
        bool_or("id_used").alias("id_used"),
        F.min("id").alias("hold_id"),
        min_by("flight_id", "id").alias("hold_flight_id"),
        min_by("seat_count", "id").alias("seats_returned"),
    )


def lookup_holds(df: DataFrame, holds: DataFrame) -> DataFrame:
    """Left-join the hold columns from ``summarize_booking_holds`` on ``booking_id``."""
    return lookup_join(
        df, summarize_booking_holds(holds).drop("id_used"), ["booking_id"]
    )


def aggregate_per_flight(
    flights: DataFrame, df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates of the holds or bookings in ``df`` to every flight, defaulting to 0."""
    aggregated = (
        with_flight_key(df)
        .groupBy(col("flight").alias("id"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    joined = flights.join(aggregated, "id", "left")
    return joined.withColumns({name: zeroifnull(name) for name in aggregates})


def update_rows(
    table: DataFrame, joined: DataFrame, condition: Column, **values: Column | str
) -> DataFrame:
    """Select ``table``'s columns from ``joined``, setting ``values`` where ``condition`` is true.

    Adds ``changed``. Updates leave ``updated_at`` unchanged.
    """
    columns = [
        (
            when(condition, values[name]).otherwise(col(name)).alias(name)
            if name in values
            else name
        )
        for name in table.columns
    ]
    return joined.select(*columns, condition.alias("changed"))


def apply_seat_movements(flights: DataFrame, movements: DataFrame) -> DataFrame:
    """Adjust ``available_seats`` by the net signed ``change`` per ``flight`` in ``movements``."""
    net_changes = movements.groupBy(col("flight").alias("id")).agg(
        F.sum("change").alias("net")
    )
    updated_seats = col("available_seats") + col("net")
    joined = flights.join(net_changes, "id", "left")
    return update_rows(flights, joined, col("net") != 0, available_seats=updated_seats)


def release_holds(holds: DataFrame, releases: DataFrame) -> DataFrame:
    """Mark every hold whose ``booking_id`` appears in ``releases`` as RELEASED."""
    release_keys = releases.select(
        col("booking_id").alias("booking"), lit(True).alias("asked")
    )
    keyed_holds = holds.withColumn("booking", exact_id(col("booking_id")))
    joined = lookup_join(keyed_holds, release_keys.distinct(), ["booking"])
    should_release = col("asked") & (col("status") != "RELEASED")
    return update_rows(holds, joined, should_release, status="RELEASED")


def mark_cancelled(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Mark confirmed bookings that match a ``booking_id`` in ``cancellations`` as CANCELLED."""
    ids = cancellations.select(col("booking_id").alias("id"), lit(True).alias("asked"))
    joined = bookings.join(ids.distinct(), "id", "left")
    return update_rows(
        bookings, joined, col("asked") & is_confirmed(), status="CANCELLED"
    )


def insert_rows(table: DataFrame, new_rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Append ``new_rows``, flagged as ``changed``, to a table returned by ``update_rows``."""
    return table.union(
        build_insert_rows(
            table, new_rows.withColumn("changed", lit(True)), timestamp_col
        )
    )


def build_insert_rows(
    table: DataFrame, new_rows: DataFrame, timestamp_col: str
) -> DataFrame:
    """Cast ``new_rows`` to ``table``'s schema, setting audit timestamps from ``timestamp_col``."""
    timestamped = new_rows.withColumns(
        {"created_at": col(timestamp_col), "updated_at": col(timestamp_col)}
    )
    return timestamped.select(
        [col(column).cast(dtype) for column, dtype in table.dtypes]
    )
