"""Tests for schema-enforced reads, the shared directory, published snapshots and JSON exports."""

import json
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from seatpost.operators.booking import lookups, views
from seatpost.plans.booking.lookups import export_bookings_json, export_flights_json
from seatpost.plans.booking.upkeep import publish_state_snapshot
from seatpost.sources.files import FileSystemClient
from seatpost.sources.snapshots import read_snapshot
from seatpost.sources.tables import (
    SchemaError,
    conform_to_schema,
    read_database_table,
    read_table,
)
from seatpost.sources.workspace import get_shared_folder
from tests.builders import hold
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    collect_rows,
    read_stored_rows,
)


def test_read_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    holds_df = make_df(spark, "seat_reservations", [hold(1)])
    invalid_df = holds_df.drop("status").withColumn("seat_count", lit("1"))
    invalid_df.write.parquet(f"{tmp_path}/seat_reservations.parquet")
    with pytest.raises(SchemaError, match="seat_count is string.*status is missing"):
        read_table(spark, str(tmp_path), "seat_reservations")


def test_database_types_are_conformed_to_declared_schema(spark, tmp_path):
    dump_df = make_df(spark, "seat_reservations", [hold(1)]).withColumns(
        {
            "id": col("id").cast("int"),
            "expires_at": expr("TIMESTAMP_NTZ '2025-03-01 01:00:00'"),
            "remark": lit("not declared"),
        }
    )
    dump_df.write.parquet(f"{tmp_path}/seat_reservations.parquet")
    parquet_df = read_table(spark, str(tmp_path), "seat_reservations")
    for df in (conform_to_schema(dump_df, "seat_reservations"), parquet_df):
        assert dict(df.dtypes)["id"] == "bigint"
        assert collect_rows(df) == [hold(1, created_at=None)]


def test_jdbc_read_is_partitioned_by_id_range(spark):
    """The JDBC reader is mocked; no database is involved."""
    mock_session = Mock()
    holds_df = make_df(spark, "seat_reservations", [hold(3), hold(90)])
    mock_session.read.load.side_effect = [
        holds_df.agg(F.min("id"), F.max("id")),
        holds_df,
    ]

    result_df = read_database_table(
        mock_session, "jdbc:made-up", "seat_reservations", connections=4
    )

    assert_same_rows(result_df, holds_df)
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
    assert mock_session.read.load.call_args.kwargs.items() >= partition_options.items()


def test_file_size_handles_percent_encoded_uri(spark, tmp_path):
    table_dir = tmp_path / "50% of rows"
    spark.range(100, numPartitions=1).write.parquet(str(table_dir))
    (uri,), (part_file,) = spark.read.parquet(
        str(table_dir)
    ).inputFiles(), table_dir.glob("part-*")
    assert FileSystemClient(spark, uri).size(uri) == part_file.stat().st_size


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_mock_session(**conf: str):
        context = Mock(master="yarn", getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_mock_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session())


def test_republishing_snapshot_in_place_preserves_schema_and_rows(
    spark, odd_dir, tmp_path
):
    publish_state_snapshot(spark, odd_dir, str(tmp_path))
    publish_state_snapshot(spark, str(tmp_path), str(tmp_path))
    for published_df, source_df in zip(
        read_snapshot(spark, str(tmp_path)), read_snapshot(spark, odd_dir)
    ):
        assert published_df.dtypes == source_df.dtypes
        assert_same_rows(published_df, source_df)


def test_lookup_predicates_are_pushed_down_to_snapshot_scan(spark, odd_dir, tmp_path):
    publish_state_snapshot(spark, odd_dir, str(tmp_path))
    flights_df, holds_df, bookings_df = read_snapshot(spark, str(tmp_path))
    day, email = date(2025, 4, 2), "desk@agency.test"
    route = {"origin": "HUB", "destination": "HUB"}
    route_date_filters = route | {"departure_date": day}
    hold_filters = {"booking_id": "7", "status": "ACTIVE"}
    cases = [
        ("flights", lookups.search_by_route(flights_df, **route), route),
        (
            "flights",
            lookups.search_by_route(flights_df, **route, day=day),
            route_date_filters,
        ),
        ("flights", lookups.get_by_id(flights_df, 5), {"id": 5}),
        ("bookings", lookups.get_by_id(bookings_df, 5), {"id": 5}),
        (
            "bookings",
            lookups.get_passenger_bookings(bookings_df, email),
            {"passenger_email": email},
        ),
        (
            "seat_reservations",
            lookups.get_active_reservations(holds_df, "7"),
            hold_filters,
        ),
    ]
    for table, result_df, filters in cases:
        expected = [
            row
            for row in read_stored_rows(odd_dir, table)
            if filters.items() <= row.items()
        ]
        assert expected
        assert_same_rows(result_df, expected)
        pushed_filters = "".join(
            line
            for line in get_query_plan(result_df).splitlines()
            if "Filters: [" in line
        )
        assert all(f"{value})" in pushed_filters for value in filters.values())
    ids = [
        row["id"]
        for row in collect_rows(lookups.get_passenger_bookings(bookings_df, email))
    ]
    assert ids == sorted(ids, reverse=True)


@pytest.mark.parametrize(
    ("job", "table", "view"),
    [
        (export_flights_json, "flights", views.flight_view),
        (export_bookings_json, "bookings", views.booking_view),
    ],
)
def test_json_exports_round_trip(spark, data_dir, job, table, view):
    exported_df = job(spark, data_dir)

    assert_same_rows(
        exported_df.drop("document"), view(read_table(spark, data_dir, table))
    )
    for row in collect_rows(exported_df):
        document = json.loads(row.pop("document"))
        assert document == {
            name: (
                f"{value:%Y-%m-%dT%H:%M:%S.%fZ}"
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
            if value is not None
        }
