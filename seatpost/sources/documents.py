"""JSON Lines I/O and document schemas matching the web API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from seatpost.sources.store import Store, Table

FLIGHT_DOCUMENT_SCHEMA = """
    id string, airline string, flight_number string,
    route struct<origin: string, destination: string>,
    departure_time timestamp, arrival_time timestamp,
    total_seats int, available_seats int, price bigint, status string
"""
BOOKING_DOCUMENT_SCHEMA = """
    id string, flight_id string, passenger_name string, passenger_email string,
    seat_count int, total_price bigint, status string, created_at timestamp
"""

# RFC 3339 timestamps in UTC with microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def json_table(name: str, keep_nulls: bool = False) -> Table:
    """Define a table stored as JSON Lines; null fields are omitted by default."""
    options = {
        **JSON_TIMESTAMP_OPTIONS,
        "ignoreNullFields": str(not keep_nulls).lower(),
    }
    return Table(name, format="json", options=options)


def read_documents(store: Store, name: str, schema: str) -> DataFrame:
    """Read a ``json_table`` into typed columns, keeping the raw JSON in ``document``.

    The read fails if any line does not match ``schema``.
    """
    raw_df = store.spark.read.text(store.folders(name)).toDF("document")
    parsed_col = from_json(
        "document", schema, {**JSON_TIMESTAMP_OPTIONS, "mode": "FAILFAST"}
    )
    return raw_df.select(parsed_col.alias("fields"), "document").select(
        "fields.*", "document"
    )
