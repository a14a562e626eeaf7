"""Micro-batch tests for the streaming jobs. Each ``drain`` restarts from the checkpoint."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from seatpost.operators.delivery.intake import plan_notifications
from seatpost.operators.delivery.policy import ATTEMPT_KEY
from seatpost.operators.delivery.preferences import get_current_settings
from seatpost.plans.catalog import result_sql
from seatpost.plans.delivery import streams
from seatpost.plans.market import orders
from seatpost.session import overridden
from seatpost.sources.inbox import Inbox
from seatpost.sources.store import CommitMarker, Store
from seatpost.streaming import delivery, market, monitoring
from seatpost.streaming.runner import MAX_BATCH_BYTES_SETTING
from tests.builders import (
    market_event,
    notification,
    make_preference,
    report,
    make_task,
)
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_query_plan,
    query,
    collect_rows,
    read_stored_rows,
    collect_sorted_tuples,
)


def make_clock_advancing_reports(offset_seconds: float) -> list[dict]:
    """Build unrelated reports that advance the report stream's event time to ``offset_seconds``."""
    return [
        report(98, offset_seconds, "success"),
        report(99, offset_seconds + 0.5, "success"),
    ]


def build_orchestrator(rig):
    input_streams = rig.stream("notifications"), rig.stream("delivery_results")
    return delivery.orchestrator(rig.store, *input_streams, rig.preferences)


@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_before_or_after_commit_preserves_exactly_once_output(
    rig, monkeypatch, after_commit
):
    job = delivery.report_deduplicator(rig.store, rig.stream("delivery_results"))
    rig.run(job, delivery_results=[report(1, 1, "success")])
    original_commit = rig.store.commit

    def simulate_crash(*changes):
        if after_commit:
            original_commit(*changes)
        raise ConnectionError("made-up outage")

    monkeypatch.setattr(rig.store, "commit", simulate_crash)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        rig.run(
            job, delivery_results=[report(1, 2, "success"), report(2, 3, "success")]
        )

    restarted_job = delivery.report_deduplicator(
        Store(rig.spark, rig.store.root), job.rows
    )
    rig.run(
        restarted_job,
        delivery_results=[report(2, 4, "success"), report(3, -1e7, "success")],
    )
    output_rows = rig.table("attempts", "notification_id", "ts")
    assert output_rows == [(1, at(1)), (2, at(3)), (3, at(-1e7))]


def test_resume_fails_without_checkpoint(rig):
    rig.store.commit(CommitMarker("batch_id", 5))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        delivery.report_deduplicator(rig.store, rig.stream("delivery_results")).drain()


def test_micro_batch_plan_uses_aqe_and_has_no_union(rig):
    plans = []

    def capture_plan(batch_df):
        plans.append(get_query_plan(batch_df.distinct()))
        return []

    job = delivery.report_deduplicator(rig.store, rig.stream("delivery_results"))
    rig.run(
        replace(job, on_batch=capture_plan), delivery_results=[report(1, 1, "success")]
    )
    assert "AdaptiveSparkPlan" in plans[0] and "Union" not in plans[0]


def test_deduplicates_within_horizon_and_evicts_expired_keys(rig):
    job = delivery.report_deduplicator(
        rig.store, rig.stream("delivery_results"), horizon="1 minute"
    )
    rig.run(job, delivery_results=[report(1, 0, "success")])
    rig.run(job, delivery_results=[report(1, 30, "success"), report(2, 600, "success")])
    rig.run(job, delivery_results=[report(1, 601, "success")])
    output_rows = rig.table("attempts", "notification_id", "ts")
    assert output_rows == [(1, at(0)), (1, at(601)), (2, at(600))]


def test_dedup_keeps_one_unmodified_report_per_attempt(spark, data_dir):
    reports_by_seq = {
        row["seq"]: row for row in read_stored_rows(data_dir, "delivery_results")
    }
    result_df = streams.dedup_results_stream(spark, data_dir)
    attempt_keys = {
        tuple(row[name] for name in ATTEMPT_KEY) for row in reports_by_seq.values()
    }
    assert collect_sorted_tuples(result_df, *ATTEMPT_KEY) == sorted(attempt_keys)
    assert all(row == reports_by_seq[row["seq"]] for row in collect_rows(result_df))


def test_dedup_keeps_one_unmodified_message_per_campaign_and_user(spark, data_dir):
    requests = {
        (row["campaign_id"], row["user_id"], row["notification_id"], row["received_at"])
        for row in read_stored_rows(data_dir, "notifications")
        if row["accepted"] and row["kind"] == "marketing"
    }
    output_rows = collect_sorted_tuples(streams.campaign_dedup_stream(spark, data_dir))
    assert [row[:2] for row in output_rows] == sorted(
        {row[:2] for row in requests if None not in row}
    )
    assert set(output_rows) <= requests


def test_intake_quarantines_invalid_records_and_partitions_tasks_by_lane(rig):
    initial_preferences = [make_preference(2, preferred_channel="email")]
    job = delivery.notification_intake(
        rig.store, rig.stream("notifications"), rig.preferences
    )
    first_batch = [notification(1), notification(2, kind="marketing")]
    rig.run(job, notifications=first_batch, preference_changes=initial_preferences)
    opted_out_request = notification(3, kind="service")
    invalid_request = notification(4, kind="?", message="m")
    opt_out = [make_preference(3, service_on=False)]
    rig.run(
        job,
        notifications=[notification(1), opted_out_request, invalid_request],
        preference_changes=opt_out,
    )

    assert rig.table("quarantine", "notification_id", "message") == [(4, "m")]
    assert rig.table("delivery_state") == [
        (1, "PENDING", "push"),
        (2, "PENDING", "email"),
    ]
    assert rig.table("tasks", "notification_id", "topic", "lane") == [
        (1, "delivery.push", "critical"),
        (2, "delivery.email", "bulk"),
    ]
    assert list(
        Path(rig.store.root).glob("tasks/*/topic=delivery.push/lane=critical/*.parquet")
    )


def test_delivered_state_is_terminal_and_emitted_once(rig):
    requests_df = make_df(
        rig.spark, "notifications", [notification(1), notification(2)]
    )
    planned_df = plan_notifications(
        requests_df, get_current_settings(rig.preferences())
    )
    job = delivery.state_tracker(rig.store, rig.stream("delivery_results"), planned_df)

    rig.run(job, delivery_results=[report(1, 1, "retryable")])
    rig.run(
        job,
        delivery_results=[
            report(1, 2, "retryable"),
            report(1, 3, "permanent", "push", 2),
        ],
    )
    assert rig.table("delivery_state") == [
        (1, "PUSH_FAILED", "email"),
        (2, "PENDING", "push"),
    ]
    rig.run(job, delivery_results=[report(1, 4, "success", "email")])
    rig.run(
        job,
        delivery_results=[report(1, 5, "permanent", "email"), report(1, 6, "success")],
    )

    assert rig.table("announcements") == [(1, "DELIVERED", "email")]
    assert rig.table("delivery_state") == [
        (1, "DELIVERED", "email"),
        (2, "PENDING", "push"),
    ]
    assert rig.table("tasks", *ATTEMPT_KEY, "backoff_ms") == [
        (1, "email", 1, 0),
        (1, "push", 2, 100),
    ]


def test_timeout_fires_once_when_report_event_time_passes_deadline(rig):
    input_streams = rig.stream("delivery_commands"), rig.stream("delivery_results")
    job = delivery.timeout_monitor(rig.store, *input_streams)

    commands = [make_task(1, 0), make_task(2, 0), make_task(3, 500)]
    rig.run(
        job, delivery_commands=commands, delivery_results=[report(9, 30, "success")]
    )
    assert rig.table("timeouts") == []
    rig.run(
        job, delivery_results=[report(1, 30, "retryable"), report(2, 31, "success")]
    )
    rig.run(job, delivery_results=[report(8, 32, "success")])
    assert rig.table("timeouts", "notification_id", "deadline") == [(2, at(30))]
    rig.run(
        job, delivery_commands=[make_task(1, 600), make_task(2, 600), make_task(9, 600)]
    )
    job.close()
    assert rig.table("timeouts", "notification_id", "deadline") == [
        (2, at(30)),
        (3, at(530)),
    ]


def test_outlier_timestamp_and_late_task_do_not_cause_false_timeouts(rig):
    input_streams = rig.stream("delivery_commands"), rig.stream("delivery_results")
    job = delivery.timeout_monitor(rig.store, *input_streams)

    rig.run(
        job,
        delivery_results=[
            *make_clock_advancing_reports(100),
            report(7, 86_400, "success"),
        ],
    )
    rig.run(
        job,
        delivery_commands=[make_task(1, 101), make_task(2, 0)],
        delivery_results=make_clock_advancing_reports(101),
    )
    assert len(rig.table("open_cases")) == 2
    rig.run(job, delivery_results=[report(1, 102, "success"), report(2, 1, "success")])

    assert rig.table("timeouts") == rig.table("open_cases") == []


def test_late_request_gets_one_task_and_full_timeout_period(rig):
    job = build_orchestrator(rig)
    rig.run(job, notifications=[notification(1, 120)])
    rig.run(job, notifications=[notification(2, 0), notification(3, 0)])
    rig.run(
        job,
        delivery_results=[
            report(3, 125, "retryable"),
            *make_clock_advancing_reports(149),
        ],
    )
    tasks_before_timeout = [
        (1, "push", 1),
        (2, "push", 1),
        (3, "push", 1),
        (3, "push", 2),
    ]
    assert rig.table("tasks", *ATTEMPT_KEY) == tasks_before_timeout

    rig.run(
        job,
        delivery_results=[
            report(1, 150, "success"),
            *make_clock_advancing_reports(151),
        ],
    )
    assert rig.table("tasks", *ATTEMPT_KEY) == sorted(
        [*tasks_before_timeout, (2, "email", 1)]
    )
    assert {key for (key,) in rig.table("open_cases", "notification_id")} == {2, 3}


def test_lagging_report_stream_does_not_trigger_sms_failover(rig):
    job = build_orchestrator(rig)
    rig.run(job, notifications=[notification(1, 0)])
    rig.run(job, notifications=[notification(2, 599), notification(3, 600)])
    rig.run(job, delivery_results=make_clock_advancing_reports(500))
    rig.run(
        job,
        delivery_results=[
            report(1, 601, "success", "email"),
            *make_clock_advancing_reports(602),
        ],
    )
    assert [
        row for row in rig.table("journal", "notification_id", "entry") if row[0] == 1
    ] == [
        (1, "DELIVERED"),
        (1, "email 1"),
        (1, "push 1"),
    ]


def test_orchestrator_emits_tasks_when_due(rig):
    job = build_orchestrator(rig)

    rig.run(job, notifications=[notification(1), notification(2)])
    assert rig.table("tasks", *ATTEMPT_KEY) == [(1, "push", 1), (2, "push", 1)]
    reports = [report(1, 20, "retryable"), report(3, 40, "success")]
    rig.run(job, delivery_results=reports + make_clock_advancing_reports(40))
    due_tasks = [(1, "push", 1), (1, "push", 2), (2, "email", 1), (2, "push", 1)]
    assert rig.table("tasks", *ATTEMPT_KEY) == due_tasks

    rig.run(
        job,
        notifications=[notification(3, 39)],
        delivery_results=[report(2, 5, "success")],
    )
    job.close()
    assert rig.table("journal", "notification_id", "step", "event") == [
        (1, 1, "FIRST_TRY"),
        (1, 2, "RETRY"),
        (1, 4, "TIMEOUT_FAILOVER"),
        (1, 7, "TIMEOUT_FAILOVER"),
        (1, 11, "EXHAUSTED"),
        (2, 1, "FIRST_TRY"),
        (2, 4, "TIMEOUT_FAILOVER"),
        (2, 12, "DELIVERED"),
        (3, 1, "FIRST_TRY"),
        (3, 12, "DELIVERED"),
    ]


def test_delivered_or_declined_notifications_are_not_reprocessed(rig):
    job = build_orchestrator(rig)
    requests = [notification(1), notification(2, kind="marketing")]

    rig.run(
        job,
        notifications=requests,
        delivery_results=[report(1, 20, "success")],
        preference_changes=[make_preference(2, marketing_on=False)],
    )
    rig.run(
        job,
        notifications=requests,
        delivery_results=[report(1, 10, "permanent")],
        preference_changes=[make_preference(2, seq=3, marketing_on=True)],
    )
    job.close()

    entries = rig.table("journal", "notification_id", "entry")
    assert entries == [(1, "DELIVERED"), (1, "push 1"), (2, "DECLINED")]


def test_throughput_counts_late_requests_and_ignores_duplicates(rig):
    job = monitoring.throughput_monitor(rig.store, rig.stream("notifications"))
    rig.run(
        job,
        notifications=[notification(1, 0, kind=None), notification(2, 59, kind=None)],
    )
    rig.run(
        job, notifications=[notification(key, 3e6, accepted=False) for key in (4, 5, 6)]
    )
    rig.run(
        job,
        notifications=[notification(1, 0, kind=None), notification(3, 59, kind=None)],
    )
    later_window_row = at(3e6), "transactional", 3, 3, 0.05
    assert rig.table("throughput") == [(at(), None, 3, 0, 0.05), later_window_row]


def test_alert_aggregates_across_batches_and_fires_when_window_closes(rig):
    job = monitoring.provider_monitor(rig.store, rig.stream("delivery_results"))
    rig.run(job, delivery_results=[report(key, key, "permanent") for key in (1, 2, 3)])
    rig.run(job, delivery_results=[report(key, key, "success") for key in (4, 5)])
    assert rig.table("alerts") == []
    rig.run(job, delivery_results=make_clock_advancing_reports(95 * 60))
    assert rig.table("alerts") == [
        (at(minutes=start), "one", 5, 3) for start in (-45, -30)
    ]
    rig.run(
        job, delivery_results=[report(1, 1, "permanent"), report(6, 6, "permanent")]
    )
    job.close()
    assert rig.table("alerts")[2:] == [
        (at(minutes=start), "one", 6, 4) for start in (-15, 0)
    ]
    assert rig.table("late_reports", "notification_id") == [(6,)]


def test_stock_is_deducted_once_per_order_with_out_of_order_events(rig, monkeypatch):
    monkeypatch.setattr("seatpost.sources.store.FAN_IN", 3)
    job = market.stock_tracker(rig.store, rig.stream("market_events"))
    restock = market_event(1, 0, "StockAdded", p1=10)
    order = market_event(2, 1, "OrderCreated", 7, p1=3)
    early_payment = market_event(3, 2, "PaymentCompleted", 8)
    rig.run(job, market_events=[restock, order, early_payment])
    assert rig.table("stock") == [(1, 10)]
    payment = market_event(4, 3, "PaymentCompleted", 7)
    late_order = market_event(5, 4, "OrderCreated", 8, p2=1)
    rig.run(job, market_events=[payment, late_order])
    duplicate_events = [
        market_event(6, 5, "PaymentCompleted", 7),
        market_event(7, 6, "OrderCreated", 8, p2=5),
    ]
    rig.run(job, market_events=[restock, *duplicate_events])
    assert rig.table("stock") == [(1, 7), (2, -1)]
    dedup_markers = [(1, None), (7, None), (8, None)]
    assert rig.table("case_history", "document_id", "products") == dedup_markers


@pytest.mark.parametrize(
    "job",
    [
        streams.throughput_windows_stream,
        streams.provider_alerts_stream,
        orders.unpaid_orders_stream,
    ],
)
def test_replay_with_different_batch_count_is_idempotent(spark, odd_dir, out_dir, job):
    job(spark, odd_dir, out_dir, batches=6)
    assert_same_rows(
        job(spark, odd_dir, out_dir, batches=1), query(odd_dir, result_sql(job))
    )


def test_job_consumes_live_inbox_until_stopped(spark, odd_dir, out_dir, tmp_path):
    inbox = Inbox(spark, str(tmp_path), "market_events")
    for key in (0, 1):
        inbox.deliver(
            make_df(spark, "market_events", [market_event(key, 0, "StockAdded", p1=5)])
        )

    with overridden(
        spark, {MAX_BATCH_BYTES_SETTING: "1"}
    ), ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            orders.stock_levels_stream, spark, odd_dir, out_dir, str(tmp_path)
        )
        while not spark.streams.active and not job_future.done():
            time.sleep(0.1)
        for active_query in spark.streams.active:
            inbox.deliver(
                make_df(
                    spark, "market_events", [market_event(2, 1, "StockAdded", p1=5)]
                )
            )
            active_query.processAllAvailable()
            active_query.stop()

    assert collect_sorted_tuples(job_future.result()) == [(1, 15)]
    assert Store(spark, out_dir).version == 3
