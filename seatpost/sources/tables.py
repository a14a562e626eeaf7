"""Read input tables with schema validation."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_diff, timestamp_micros

from seatpost.sources.files import FileSystemClient
from seatpost.sources.schemas import COLUMNS, to_ddl
from seatpost.sources.store import Store
from seatpost.sources.workspace import map_concurrently

# Stored types that convert losslessly to a declared type. TIMESTAMP_NTZ is interpreted as UTC.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp_ntz": "timestamp"}

# Returned seats are not capped, so jobs that return seats store this count as a bigint.
_WIDENED_COLUMN_TYPES = {("flights", "available_seats"): "bigint"}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def resolve_column_types(name: str, stored_types: dict[str, str]) -> dict[str, str]:
    """Validate the stored types of table ``name`` and return the types to read it with."""
    column_types, errors = {}, []
    for column, expected_type in COLUMNS[name].items():
        actual_type = stored_types.get(column, "missing")
        if expected_type in (actual_type, _COMPATIBLE_TYPES.get(actual_type)):
            column_types[column] = expected_type
        elif actual_type == _WIDENED_COLUMN_TYPES.get((name, column)):
            column_types[column] = actual_type
        else:
            errors.append(f"{column} is {actual_type}, expected {expected_type}")
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return column_types


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared schemas, failing on a missing column or type mismatch.

    ``folder`` either contains ``<name>.parquet`` for each table or is an upstream job's store.
    A store is read at a single version, falling back to the job's sources for unmodified tables.
    """
    store = Store(spark, folder)

    def load_table(name: str) -> DataFrame:
        for candidate_store in chain(
            [store], (Store(spark, source) for source in store.sources)
        ):
            if name in candidate_store:
                return conform_to_schema(candidate_store.read(name), name)
            path = f"{candidate_store.root}/{name}.parquet"
            if not store.sources or FileSystemClient(spark, path).exists(path):
                break
        column_types = resolve_column_types(name, dict(spark.read.parquet(path).dtypes))
        return spark.read.schema(to_ddl(column_types)).parquet(path)

    return map_concurrently(spark, load_table, names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table; see ``read_tables``."""
    return read_tables(spark, folder, name)[0]


def read_database_table(
    spark: SparkSession, url: str, name: str, connections: int = 16, **options: str
) -> DataFrame:
    """Read flights, bookings or seat_reservations over JDBC in parallel, partitioned by ``id``.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``.
    """
    options = {
        "url": url,
        "fetchsize": "10000",
        "preferTimestampNTZ": "true",
        **options,
    }
    bounds_query = (
        f"SELECT coalesce(min(id), 0) AS low, coalesce(max(id), 0) AS high FROM {name}"
    )
    lower_bound, upper_bound = spark.read.load(
        format="jdbc", query=bounds_query, **options
    ).first()
    df = spark.read.load(
        format="jdbc",
        dbtable=name,
        partitionColumn="id",
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=connections,
        **options,
    )
    return conform_to_schema(df, name)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema of table ``name``."""
    stored_types = dict(df.dtypes)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return df.select(
        [
            (
                timestamp_micros(timestamp_diff("microsecond", epoch, column)).alias(
                    column
                )
                if stored_types[column] == "timestamp_ntz"
                else col(column).cast(data_type)
            )
            for column, data_type in resolve_column_types(name, stored_types).items()
        ]
    )
