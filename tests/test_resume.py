"""Tests that every streaming job can process half of its input, then resume on the full input."""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest

from seatpost.operators.delivery.policy import ATTEMPT_KEY
from seatpost.plans.catalog import JOBS, result_sql
from tests.odd_tables import NOW, EdgeCaseTableGenerator
from tests.support import query, collect_rows, write_tables

KEYS = {
    "booking_stream": ["seq"],
    "ingest_notifications": ["notification_id"],
    "orchestrate_delivery": ["notification_id"],
    "delivery_state_stream": ["notification_id", "state"],
    "dedup_results_stream": ATTEMPT_KEY,
    "campaign_dedup_stream": ["campaign_id", "user_id"],
    "attempt_timeouts_stream": ATTEMPT_KEY,
    "throughput_windows_stream": ["window_start", "kind", "requests"],
    "provider_alerts_stream": ["window_start", "provider"],
    "throttled_dispatch_stream": ["notification_id", "send_at"],
    "relay_delivery_topics": ["topic", "record_value"],
    "unpaid_orders_stream": ["order_id"],
    "stock_levels_stream": ["product_id", "remaining"],
}

# Pending timeouts fire at the end of the input, even if the full input has the responses.
JOBS_ALLOWING_EXTRA_ROWS = {"attempt_timeouts_stream", "unpaid_orders_stream"}


def take_first_half(table_name: str, rows: list[dict]) -> list[dict]:
    if table_name in ("notifications", "delivery_commands", "delivery_results"):
        return [
            row
            for row in rows
            if (NOW - row.get("ts", row.get("received_at"))).days > 28
        ]
    if order_col := {"booking_commands": "seq", "market_events": "ts"}.get(table_name):
        median = sorted(row[order_col] for row in rows)[len(rows) // 2]
        return [row for row in rows if row[order_col] < median]
    return rows


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("resume")
    tables = EdgeCaseTableGenerator(seed=1).all()
    partial_tables = {
        name: take_first_half(name, rows) for name, rows in tables.items()
    }
    partial_dir = write_tables(base_dir / "half", **partial_tables)

    def run_job(name: str) -> tuple[list[dict], list[dict], Path]:
        job, out_dir = JOBS[name], base_dir / name
        job(spark, partial_dir, str(out_dir), batches=1)
        resumed_rows = collect_rows(job(spark, odd_dir, str(out_dir), batches=1))
        sql = result_sql(job)
        expected_rows = (
            query(odd_dir, sql) if sql else collect_rows(job(spark, odd_dir, batches=1))
        )
        return resumed_rows, expected_rows, out_dir

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in KEYS}


def test_all_streams_are_covered():
    streaming_jobs = {
        name
        for name, job in JOBS.items()
        if "inbox_dir" in inspect.signature(job).parameters
    }
    assert streaming_jobs == KEYS.keys()


@pytest.mark.parametrize("name", KEYS)
def test_resumed_job_emits_each_key_once_and_removes_staged_files(runs, name):
    *results, out_dir = runs[name].result()
    resumed_counts, expected_counts = (
        Counter(map(itemgetter(*KEYS[name]), rows)) for rows in results
    )

    assert set(resumed_counts.values()) == {1}
    assert (
        resumed_counts >= expected_counts
        if name in JOBS_ALLOWING_EXTRA_ROWS
        else resumed_counts == expected_counts
    )
    assert not [path for path in (out_dir / "inbox").rglob("*") if path.is_file()]
