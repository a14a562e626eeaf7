"""Publish, audit and repair the booking tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from seatpost.operators.booking import audits, constraints, repairs
from seatpost.operators.booking.state import Transition
from seatpost.operators.keyed import union_by_name
from seatpost.plans import DEFAULT_AS_OF
from seatpost.sources import snapshots
from seatpost.sources.snapshots import read_inventory, read_snapshot
from seatpost.sources.store import Store, Table, Write
from seatpost.sources.tables import read_table, read_tables

FAILED_BOOKINGS = Table("failed_bookings", key=("id",))
REFUNDS = Table("refunds", key=("booking_id",))
REMAINING_FAULTS = Table("remaining_faults", key=("booking_id", "fault"))


def publish_state_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three tables as one snapshot optimized for lookups, and summarize the stored data."""
    store = Store(spark, out_dir, source=data_dir)
    store.commit(
        *snapshots.build_replace_writes(read_snapshot(spark, data_dir), for_lookup=True)
    )
    return audits.describe_snapshot(snapshots.read_stored_snapshot(store))


def check_snapshot_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint and unique key of the three tables."""
    table_names = list(constraints.RULES)
    return union_by_name(
        *map(
            constraints.constraint_summary,
            read_tables(spark, data_dir, *table_names),
            table_names,
        )
    )


def expire_holds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Expire holds that are past their expiry time and return their seats to inventory."""
    snapshot = read_inventory(spark, data_dir)
    return _publish(
        Store(spark, out_dir, source=data_dir), repairs.expire_holds(snapshot, as_of)
    )


def drop_failed_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move confirmed bookings whose seats were never reserved to the ``failed_bookings`` table."""
    bookings, holds = read_tables(spark, data_dir, "bookings", "seat_reservations")
    retained_bookings, failed_bookings = repairs.split_failed_bookings(bookings, holds)
    store = Store(spark, out_dir, source=data_dir)
    store.commit(
        snapshots.BOOKINGS.replace(retained_bookings),
        FAILED_BOOKINGS.add_new(failed_bookings),
    )
    report = failed_bookings.withColumnRenamed("id", "booking_id")
    return report.select(
        "booking_id", "flight_id", "passenger_email", "seats", "total_price"
    )


def release_orphan_holds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release duplicate holds and holds without a confirmed booking, returning seats to inventory."""
    snapshot = read_snapshot(spark, data_dir)
    return _publish(
        Store(spark, out_dir, source=data_dir), repairs.release_orphan_holds(snapshot)
    )


def cancel_grounded_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cancel every confirmed booking on a cancelled flight and list the refunds due."""
    transition = repairs.cancel_bookings_on_cancelled_flights(
        read_snapshot(spark, data_dir)
    )
    store = Store(spark, out_dir, source=data_dir)
    return _publish(store, transition, REFUNDS.add_new(transition.report))


def repair_booking_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop failed bookings, release orphan holds and cancel bookings on cancelled flights.

    The repaired tables are committed atomically, then audited. The report lists each booking that
    was changed or failed reconciliation.
    """
    store = Store(spark, out_dir, source=data_dir)
    initial_snapshot = read_snapshot(spark, data_dir)
    retained_bookings, failed_bookings = repairs.split_failed_bookings(
        initial_snapshot.bookings, initial_snapshot.holds
    )
    cleaned_snapshot = repairs.release_orphan_holds(
        initial_snapshot._replace(bookings=retained_bookings)
    ).closing
    transition = repairs.cancel_bookings_on_cancelled_flights(cleaned_snapshot)
    extra_writes = FAILED_BOOKINGS.add_new(failed_bookings), REFUNDS.add_new(
        transition.report
    )
    refunds = _publish(store, transition, *extra_writes)

    final_snapshot = snapshots.read_stored_snapshot(store)
    store.commit(REMAINING_FAULTS.replace(audits.reconcile_bookings(final_snapshot)))
    faults = audits.reconcile_bookings(initial_snapshot), store.read(
        REMAINING_FAULTS.name
    )
    return repairs.build_repair_report(
        failed_bookings, refunds, (initial_snapshot.holds, final_snapshot.holds), faults
    )


def reconcile_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each confirmed booking has exactly one matching active hold."""
    return audits.reconcile_bookings(read_snapshot(spark, data_dir))


def seat_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each flight's seats against its holds and flag overcommitted flights."""
    return audits.compute_seat_balance(
        *read_tables(spark, data_dir, "flights", "seat_reservations")
    )


def seat_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flight's running seat availability after each hold."""
    return audits.build_seat_ledger(
        *read_tables(spark, data_dir, "flights", "seat_reservations")
    )


def audit_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored flights that satisfy every constraint but have inconsistent field values."""
    return audits.audit_flights(read_table(spark, data_dir, "flights"))


def double_submitted_bookings(
    spark: SparkSession, data_dir: str, minutes: int = 10
) -> DataFrame:
    """Find confirmed bookings that are likely duplicate form submissions."""
    bookings = read_table(spark, data_dir, "bookings")
    return audits.find_duplicate_submissions(
        bookings, within=timedelta(minutes=minutes)
    )


def _publish(store: Store, transition: Transition, *extra_writes: Write) -> DataFrame:
    store.commit(*snapshots.build_replace_writes(transition.closing), *extra_writes)
    return transition.report
