"""Read and write the booking tables as a single snapshot."""

from pyspark.sql import SparkSession

from seatpost.operators.booking.state import Snapshot
from seatpost.sources.store import Store, Table, Write
from seatpost.sources.tables import read_tables

_TABLE_NAMES = ("flights", "seat_reservations", "bookings")
_TABLES_BY_ID = [Table(name, key=("id",)) for name in _TABLE_NAMES]
FLIGHTS, HOLDS, BOOKINGS = _TABLES_BY_ID

# Clustered for common lookups. The trailing id lets a skewed key span multiple files.
_TABLES_FOR_LOOKUP = [
    Table(
        "flights",
        ("id",),
        ("departure_date",),
        cluster_by=("origin", "destination", "id"),
    ),
    Table("seat_reservations", ("id",), cluster_by=("booking_id", "id")),
    Table("bookings", ("id",), cluster_by=("passenger_email", "id")),
]

# Optimized for the key lookups used when processing a batch of commands.
_TABLES_FOR_COMMANDS = [
    Table("flights", ("id",), lookup_by=("id",)),
    Table("seat_reservations", ("id",), lookup_by=("booking_id", "id")),
    Table("bookings", ("id",), lookup_by=("id",)),
]


def read_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Read flights, seat reservations and bookings from an input or job output directory."""
    return Snapshot(*read_tables(spark, data_dir, *_TABLE_NAMES))


def read_inventory(spark: SparkSession, data_dir: str) -> Snapshot:
    """Read a snapshot of flights and seat reservations only; see ``read_snapshot``."""
    return Snapshot(*read_tables(spark, data_dir, *_TABLE_NAMES[:2]))


def read_stored_snapshot(store: Store) -> Snapshot:
    """Read the booking tables from a store, all at the same version."""
    return Snapshot(*(store.read(name) for name in _TABLE_NAMES if name in store))


def build_replace_writes(snapshot: Snapshot, for_lookup: bool = False) -> list[Write]:
    """Build full-table overwrites for a snapshot, clustering the rows if ``for_lookup`` is set."""
    tables = _TABLES_FOR_LOOKUP if for_lookup else _TABLES_BY_ID
    return [table.replace(df) for table, df in zip(tables, snapshot) if df is not None]


def build_seed_writes(snapshot: Snapshot) -> list[Write]:
    """Build the initial load of all three tables, for later updates via ``build_upsert_writes``."""
    return [table.replace(df) for table, df in zip(_TABLES_FOR_COMMANDS, snapshot)]


def build_upsert_writes(changes: Snapshot) -> list[Write]:
    """Build writes that upsert only the changed rows into a stored snapshot."""
    return [
        table.upsert(df)
        for table, df in zip(_TABLES_FOR_COMMANDS, changes)
        if df is not None
    ]
