"""Tests for behavior common to all jobs: running from the CLI and handling empty input tables."""

import pytest

from seatpost import cli
from seatpost.plans.catalog import JOBS
from seatpost.sources.schemas import COLUMNS
from seatpost.sources.store import Store
from tests.support import assert_same_rows, at, run_selected_jobs, write_tables


@pytest.fixture(scope="module")
def results_of_nothing(request, spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(COLUMNS, [])
    )
    return run_selected_jobs(request, spark, input_dir)


def test_cli_options_match_job_signatures():
    parse_args = cli.build_parser().parse_args
    args = parse_args("export_subject_data in --users 1 2 --as-of 2025-03-01".split())
    assert (args.users, args.as_of, args.retention_days) == ([1, 2], at(), 60)
    assert parse_args("load_flight_schedule in --strict".split()).strict


def test_job_runs_from_cli(spark, odd_dir, out_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "stock_levels",
            odd_dir,
            "--out-dir",
            out_dir,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), Store(spark, out_dir).read("stock")
    )
