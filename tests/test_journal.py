"""Tests for the delivery journal, using explicit scenarios and a sequential reference model."""

from collections import defaultdict
from datetime import timedelta

from seatpost.operators.delivery.journal import TASK_EVENTS, summarize_journal
from seatpost.operators.delivery.policy import ATTEMPT_KEY
from seatpost.plans.catalog import result_sql
from seatpost.plans.delivery.decisions import channel_plan, delivery_journal
from seatpost.plans.delivery.streams import orchestrate_delivery
from seatpost.sources.store import Store
from tests.builders import notification, make_preference, report
from tests.support import (
    assert_same_rows,
    at,
    query,
    read_receipt_times,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

TIMEOUT = timedelta(seconds=30)


def get_journal_entries(
    received_at, channels: list[str], reports: list[dict]
) -> list[tuple]:
    """Return the expected (time, event, channel, attempt) journal entries for one notification."""
    entries, now, event = [], received_at, "FIRST_TRY"
    for channel in channels:
        for attempt in (1, 2, 3):
            entries.append((now, event, channel, attempt))
            failures = [
                row
                for row in reports
                if (row["channel"], row["attempt_num"], row["result"])
                == (channel, attempt, "FAIL")
                and row["ts"] <= now + TIMEOUT
            ]
            if not failures:
                now, event = now + TIMEOUT, "TIMEOUT_FAILOVER"
                break
            now, event = max(now, min(row["ts"] for row in failures)), "FAILOVER"
            if attempt == 3 or any(
                row["ts"] <= now and not row["retryable"] for row in failures
            ):
                break
            now, event = now + timedelta(milliseconds=100 * attempt), "RETRY"
    entries.append((now, "EXHAUSTED", None, None))
    if successes := [row for row in reports if row["result"] == "SUCCESS"]:
        first_success = min(successes, key=lambda row: (row["ts"], row["seq"]))
        delivered_at = max(first_success["ts"], received_at)
        entries[1:] = [entry for entry in entries[1:] if entry[0] < delivered_at]
        entries.append(
            (
                delivered_at,
                "DELIVERED",
                first_success["channel"],
                first_success["attempt_num"],
            )
        )
    return entries


def test_journal_entries_for_common_delivery_scenarios(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        notifications=[
            *map(notification, range(1, 6)),
            notification(6, kind="marketing"),
        ],
        preference_changes=[
            make_preference(3, email_on=False),
            make_preference(5, push_on=False, email_on=False, sms_on=False),
            make_preference(6, marketing_on=False),
        ],
        delivery_results=[
            report(1, 1, "success"),
            report(2, 1, "permanent"),
            report(2, 2, "success", "email"),
            report(3, 1, "permanent"),
            report(3, 2, "success", "sms"),
            *(
                report(4, attempt, "retryable", "push", attempt)
                for attempt in (1, 2, 3)
            ),
            report(4, 4, "success", "email"),
            report(5, 90, "success"),
        ],
    )
    columns = "notification_id", "due_at", "event", "state", "channel"
    assert collect_sorted_tuples(delivery_journal(spark, input_dir), *columns) == [
        (1, at(0), "FIRST_TRY", "PENDING", "push"),
        (1, at(1), "DELIVERED", "DELIVERED", "push"),
        (2, at(0), "FIRST_TRY", "PENDING", "push"),
        (2, at(1), "FAILOVER", "PUSH_FAILED", "email"),
        (2, at(2), "DELIVERED", "DELIVERED", "email"),
        (3, at(0), "FIRST_TRY", "PENDING", "push"),
        (3, at(1), "FAILOVER", "PUSH_FAILED", "sms"),
        (3, at(2), "DELIVERED", "DELIVERED", "sms"),
        (4, at(0), "FIRST_TRY", "PENDING", "push"),
        (4, at(1.1), "RETRY", "PENDING", "push"),
        (4, at(2.2), "RETRY", "PENDING", "push"),
        (4, at(3), "FAILOVER", "PUSH_FAILED", "email"),
        (4, at(4), "DELIVERED", "DELIVERED", "email"),
        (5, at(0), "FIRST_TRY", "PENDING", "push"),
        (5, at(30), "EXHAUSTED", "EXHAUSTED", None),
        (5, at(90), "DELIVERED", "DELIVERED", "push"),
        (6, at(0), "DECLINED", "OPTED_OUT", None),
    ]


def test_batch_and_streaming_journals_match_reference(spark, data_dir, out_dir):
    channel_plans = defaultdict(list)
    reports = defaultdict(list)
    for row in sorted(
        query(data_dir, result_sql(channel_plan)), key=lambda row: row["plan_rank"]
    ):
        channel_plans[row["notification_id"]].append(row["channel"])
    for row in read_stored_rows(data_dir, "delivery_results"):
        reports[row["notification_id"]].append(row)
    receipt_times = read_receipt_times(data_dir)
    columns = "notification_id", "due_at", "event", "channel", "attempt_num"
    expected = [
        dict(zip(columns, (notification_id, *entry)))
        for notification_id, channels in channel_plans.items()
        for entry in get_journal_entries(
            receipt_times[notification_id], channels, reports[notification_id]
        )
    ]

    batch_df = delivery_journal(spark, data_dir)
    summary_df = orchestrate_delivery(spark, data_dir, out_dir, batches=4)

    assert_same_rows(batch_df.where("event != 'DECLINED'").select(*columns), expected)
    store = Store(spark, out_dir)
    assert_same_rows(store.read("journal"), batch_df)
    tasks_df = batch_df.where(batch_df.event.isin(*TASK_EVENTS))
    assert collect_sorted_tuples(
        store.read("tasks"), *ATTEMPT_KEY
    ) == collect_sorted_tuples(tasks_df, *ATTEMPT_KEY)
    assert collect_sorted_tuples(
        summary_df, "notification_id", "received_at"
    ) == sorted(receipt_times.items())
    assert_same_rows(summary_df, summarize_journal(batch_df))
