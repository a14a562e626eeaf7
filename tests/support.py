"""Helpers to build small tables and to compare results."""

import io
import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from seatpost.plans.catalog import JOBS
from seatpost.sources.schemas import COLUMNS, to_ddl

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema of table ``name``; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(to_ddl(COLUMNS[name])))
    )


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_receipt_times(data_dir: Path | str) -> dict[int, datetime]:
    rows = read_stored_rows(data_dir, "notifications")
    return {row["notification_id"]: row["received_at"] for row in rows}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


def query(data_dir: Path | str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in COLUMNS:
            if (file := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(file)).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys(), (actual_row, expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_selected_jobs(request, spark: SparkSession, data_dir: str) -> dict[str, Future]:
    """Concurrently run the jobs given by the ``name`` parameter of the module's selected tests.

    A small job leaves most cores idle, so this is much faster than running them sequentially.
    Each future holds the job's result as an Arrow table, or the exception it raised.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = {
        item.callspec.params["name"] for item in tests if "name" in item.fixturenames
    }

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_query_plan(df, "simple")


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return (1, [_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)
