"""Tests for the output tables of delivery and marketplace batch jobs, and estimate error bounds."""

import json
import math
from collections import defaultdict
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from seatpost.operators.delivery.traffic import in_pilot
from seatpost.plans.delivery import compliance, decisions
from seatpost.plans.market import orders
from seatpost.session import overridden
from seatpost.sources.schemas import COLUMNS
from seatpost.sources.store import Store
from tests.builders import notification, make_preference, report
from tests.odd_tables import NOW
from tests.support import (
    assert_same_rows,
    query,
    read_receipt_times,
    collect_rows,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table", "folders"),
    [
        (decisions.dedup_attempts, "attempts", "*.parquet"),
        (decisions.delivery_state, "delivery_state", "*.parquet"),
        (decisions.next_commands, "tasks", "topic=delivery.email"),
        (decisions.campaign_once, "send_queue", "campaign_id=1"),
        (orders.order_notifications, "send_history", "*.parquet"),
    ],
)
def test_rerun_is_idempotent(spark, odd_dir, out_dir, job, table, folders):
    job(spark, odd_dir, out_dir)
    result = job(spark, odd_dir, out_dir)

    stored_df = Store(spark, out_dir).read(table)
    assert_same_rows(stored_df, result.select(stored_df.columns))
    assert list(Path(out_dir).glob(f"{table}/*/{folders}"))


def test_failover_creates_task_for_next_channel(spark, odd_dir, out_dir):
    timed_out_df = decisions.failover_on_timeout(spark, odd_dir, out_dir)
    failovers = collect_sorted_tuples(
        timed_out_df.dropna(), "notification_id", "next_channel"
    )
    tasks_df = Store(spark, out_dir).read("tasks")
    assert failovers
    assert collect_sorted_tuples(tasks_df) == [
        (key, channel, f"delivery.{channel}", 1, 0) for key, channel in failovers
    ]


def test_preference_merge_resumes_and_is_independent_of_batching(
    spark, odd_dir, out_dir, tmp_path
):
    initial_changes = [
        row
        for row in read_stored_rows(odd_dir, "preference_changes")
        if row["seq"] < 60
    ]
    decisions.merge_preferences(
        spark, write_tables(tmp_path, preference_changes=initial_changes), out_dir
    )
    resumed_df = decisions.merge_preferences(spark, odd_dir, out_dir, batches=2)
    assert Store(spark, out_dir).version == 5
    assert_same_rows(resumed_df, decisions.merge_preferences(spark, odd_dir, batches=1))


def test_late_arriving_opt_out_is_merged(spark, tmp_path, out_dir):
    log = [make_preference(1, seq=10), make_preference(2, seq=5, marketing_on=False)]
    for day, changes in enumerate([log[:1], log]):
        input_dir = write_tables(tmp_path / str(day), preference_changes=changes)
        merged_df = decisions.merge_preferences(spark, input_dir, out_dir)
    assert collect_sorted_tuples(merged_df, "user_id", "marketing_on") == [
        (1, True),
        (2, False),
    ]


def test_initial_tasks_avoid_failing_provider_and_are_published_once(
    spark, tmp_path, out_dir
):
    kinds = ["service", "transactional", "service"]
    input_dir = write_tables(
        tmp_path / "in",
        notifications=[
            notification(key, 900, kind=kind) for key, kind in enumerate(kinds)
        ]
        + [notification(3, 899)],
        preference_changes=[make_preference(key, email_on=False) for key in (1, 2)],
        delivery_results=[report(key, key, "permanent") for key in range(10, 15)],
    )
    for _ in range(2):
        decisions.route_around_outages(spark, input_dir, out_dir)
    tasks_df = Store(spark, out_dir).read("tasks")
    assert collect_sorted_tuples(tasks_df, "notification_id", "topic", "routing") == [
        (0, "delivery.email", "REROUTED"),
        (1, "delivery.sms", "REROUTED"),
        (2, "delivery.push", "NO_ALTERNATIVE"),
        (3, "delivery.push", "PLANNED"),
    ]


def test_purge_keeps_only_rows_within_retention_period(spark, odd_dir, out_dir):
    compliance.purge_personal_data(spark, odd_dir, out_dir)

    receipt_times = read_receipt_times(odd_dir)
    for name in ("notifications", "delivery_commands", "delivery_results"):
        expected = [
            row
            for row in read_stored_rows(odd_dir, name)
            if receipt_times.get(row["notification_id"], row.get("ts"))
            >= NOW - timedelta(days=60)
        ]
        assert_same_rows(
            spark.read.parquet(f"{out_dir}/{name}").drop("commit_id"), expected
        )


def test_export_contains_full_records_for_requested_users_only(spark, odd_dir, out_dir):
    result = compliance.export_subject_data(
        spark, odd_dir, out_dir, users=[1, 4, 4, 999]
    )

    all_users_df = compliance.export_subject_data(spark, odd_dir)
    assert_same_rows(result, all_users_df.where("user_id IN (1, 4)"))
    files = sorted(Path(out_dir).glob("subject_records/*/*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert [
        user_id for user_id, _ in groupby(record["user_id"] for record in records)
    ] == [1, 4]
    assert len(records) == result.count()
    source_tables = {
        "settings": "preference_changes",
        "notification": "notifications",
        "report": "delivery_results",
    }
    for record in records:
        record_type = record["record_type"]
        assert record[record_type].keys() >= COLUMNS[source_tables[record_type]].keys()


def test_export_keeps_sliced_user_records_sorted_across_files(
    spark, odd_dir, out_dir, tiny_slices
):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        compliance.export_subject_data(spark, odd_dir, out_dir)

    files = sorted(Path(out_dir).glob("subject_records/*/*.json"))
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    sort_keys = [(record["user_id"], record["record_num"]) for record in records]
    assert len(files) > 3 and sort_keys == sorted(sort_keys)


def test_pilot_includes_all_traffic_for_sampled_users(spark, data_dir, out_dir):
    result = decisions.pilot_traffic_split(spark, data_dir, out_dir, share=0.3)

    notifications_by_user = defaultdict(dict)
    for row in read_stored_rows(data_dir, "notifications"):
        notifications_by_user[row["user_id"]][row["notification_id"]] = row
    counts = [
        (user_id, len(rows))
        for user_id, rows in notifications_by_user.items()
        if user_id is not None
    ]
    assert collect_sorted_tuples(result, "user_id", "notification_count") == sorted(
        counts
    )
    pilot_user_ids = [row["user_id"] for row in collect_rows(result) if row["in_pilot"]]
    expected = [
        row
        for user_id in pilot_user_ids
        for row in notifications_by_user[user_id].values()
    ]
    assert expected
    assert_same_rows(Store(spark, out_dir).read("pilot_notifications"), expected)


@pytest.mark.parametrize("stride", [1, 20, 101, 2**20])
def test_pilot_sample_is_uniform_and_retains_users_as_share_grows(spark, stride):
    user_id = col("id") * stride
    pilot_df = spark.range(40_000).where(in_pilot(user_id, 0.05))
    for (count,) in collect_sorted_tuples(
        pilot_df.groupBy(col("id") < 20_000).count(), "count"
    ):
        assert abs(count - 1000) <= math.sqrt(20_000)
    assert pilot_df.where(~in_pilot(user_id, 0.1)).isEmpty()
