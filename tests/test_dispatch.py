"""Tests that quotas and the SMS priority queue match a sequential reference dispatcher."""

from collections import Counter
from datetime import timedelta

from seatpost.plans.catalog import result_sql
from seatpost.plans.delivery import streams
from seatpost.sources.store import Store
from seatpost.streaming.dispatch import dispatcher
from tests.builders import notification, make_preference
from tests.support import (
    assert_same_rows,
    at,
    query,
    read_stored_rows,
    collect_sorted_tuples,
)

MINUTE = timedelta(minutes=1)


def reference_dispatch(
    data_dir: str, quotas: dict[str, int], sms_interval: timedelta
) -> list[dict]:
    requests = {
        row["notification_id"]: row
        for row in read_stored_rows(data_dir, "notifications")
    }
    decisions = query(data_dir, result_sql(streams.ingest_notifications))
    pending = [
        requests[row["notification_id"]] | row for row in decisions if row["priority"]
    ]
    quota_usage = Counter()
    for row in sorted(
        pending, key=lambda row: (row["received_at"], row["notification_id"])
    ):
        minute = row["received_at"].replace(second=0, microsecond=0)
        while quota_usage[row["sender"], row["kind"], minute] == quotas.get(
            row["kind"]
        ):
            minute += MINUTE
        quota_usage[row["sender"], row["kind"], minute] += 1
        row["admitted_at"] = row["send_at"] = max(row["received_at"], minute)

    sms_queue, now = [row for row in pending if row["first_channel"] == "sms"], None
    while sms_queue:
        earliest = min(row["admitted_at"] for row in sms_queue)
        now = max(earliest, now + sms_interval) if now else earliest
        eligible = [row for row in sms_queue if row["admitted_at"] <= now]
        next_sms = min(
            eligible,
            key=lambda r: (r["priority"], r["admitted_at"], r["notification_id"]),
        )
        next_sms["send_at"] = now
        sms_queue.remove(next_sms)
    columns = "notification_id", "priority", "first_channel", "admitted_at", "send_at"
    return [{name: row[name] for name in columns} for row in pending]


def test_schedule_matches_reference_under_tight_rate_limits(spark, data_dir, out_dir):
    sms_interval = timedelta(hours=30)
    expected = reference_dispatch(
        data_dir, {"service": 2, "marketing": 1}, sms_interval
    )

    result = streams.throttled_dispatch_stream(
        spark,
        data_dir,
        out_dir,
        None,
        3,
        2,
        1,
        sms_per_second=1 / sms_interval.total_seconds(),
    )

    assert any(row["send_at"] > row["admitted_at"] for row in expected)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
    tasks_df = Store(spark, out_dir).read("tasks")
    assert collect_sorted_tuples(
        tasks_df, "notification_id", "channel"
    ) == collect_sorted_tuples(result, "notification_id", "first_channel")


def test_urgent_sms_is_prioritized_and_future_dated_message_does_not_block_queue(rig):
    stream = rig.stream("notifications")
    sms_interval = timedelta(seconds=10)
    job = dispatcher(rig.store, stream, rig.preferences, {"marketing": 3}, sms_interval)
    sms_only = [
        make_preference(key, push_on=False, email_on=False) for key in range(1, 5)
    ]
    campaign = [notification(key, key, kind="marketing") for key in (1, 2, 3)]
    future_dated = notification(9, 86_400, kind="marketing")

    rig.run(job, notifications=[*campaign, future_dated], preference_changes=sms_only)
    assert rig.table("dispatched", "notification_id") == [(1,)]
    new_notifications = [notification(4, 5), notification(5, 6, kind="marketing")]
    rig.run(job, notifications=new_notifications + campaign)
    job.close()

    schedule = [(1, 1), (4, 11), (2, 21), (3, 31), (5, 60), (9, 86_400)]
    expected = [(at(seconds), key) for key, seconds in schedule]
    assert rig.table("dispatched", "send_at", "notification_id") == expected
