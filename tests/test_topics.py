"""Tests that tasks and reports round-trip through their topics with per-key ordering."""

import json
from collections import defaultdict
from datetime import datetime

from seatpost.operators.delivery.policy import CHANNELS
from seatpost.plans.delivery import decisions, streams
from seatpost.sources.store import Store
from seatpost.streaming.topics import to_topic_records, build_topic_consumer
from tests.support import (
    assert_same_rows,
    at,
    query,
    collect_rows,
    read_stored_rows,
    collect_sorted_tuples,
)

TASK = {
    "notification_id": 7,
    "channel": "sms",
    "attempt_num": 1,
    "ts": "2025-03-01T01:00:00+01:00",
}
REPORT = TASK | {"seq": 1, "result": "FAIL", "provider": None, "other": []}

# Synthetic, intentionally malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    json.dumps(REPORT)[:-1],
    json.dumps(TASK),
    *(
        json.dumps(REPORT | overrides)
        for overrides in [
            {"notification_id": 8},
            {"seq": "1"},
            {"seq": 1.5},
            {"attempt_num": 2**31},
            {"result": 5},
            {"retryable": "true"},
            {"ts": "2025-03-01 00:00:00"},
            {"ts": "2025-02-30T00:00:00Z"},
        ]
    ),
]


def test_topic_round_trip_preserves_rows_types_and_per_key_order(
    spark, data_dir, out_dir
):
    commands = query(
        data_dir, "SELECT DISTINCT * FROM delivery_commands ORDER BY ts, attempt_num"
    )
    tasks = [row for row in commands if row["channel"] in CHANNELS]
    reports = sorted(
        read_stored_rows(data_dir, "delivery_results"), key=lambda row: row["seq"]
    )
    expected = defaultdict(list)
    actual = defaultdict(list)
    for row in tasks + reports:
        topic = "delivery." + ("results" if "seq" in row else row["channel"])
        non_null_fields = {
            name: value for name, value in row.items() if value is not None
        }
        expected[topic, str(row["notification_id"])].append(non_null_fields)

    result_df = streams.relay_delivery_topics(spark, data_dir, out_dir)

    for row in collect_rows(result_df.orderBy("topic_offset")):
        value = json.loads(row["record_value"])
        value["ts"] = datetime.fromisoformat(value["ts"])
        assert value == {
            name: row[name] for name in reports[0] if row[name] is not None
        }
        actual[row["topic"], row["record_key"]].append(value)
        assert row["key_position"] == len(actual[row["topic"], row["record_key"]])
    assert actual == expected
    assert (
        len(
            set(
                collect_sorted_tuples(
                    result_df, "topic", "topic_partition", "topic_offset"
                )
            )
        )
        == result_df.count()
    )
    assert len(
        set(collect_sorted_tuples(result_df, "topic", "record_key", "topic_partition"))
    ) == len(expected)
    store = Store(spark, out_dir)
    assert_same_rows(store.read("delivery_commands"), tasks)
    assert store.read("quarantined_commands").count() == len(commands) - len(tasks)
    assert_same_rows(
        *(
            decisions.delivery_state(spark, input_dir)
            for input_dir in (out_dir, data_dir)
        )
    )


def test_malformed_records_are_quarantined_with_raw_payload(rig):
    payloads = [
        None if text is None else text.encode()
        for text in [json.dumps(REPORT), *MALFORMED_PAYLOADS]
    ]
    messages_df = rig.spark.createDataFrame(
        [
            (b"7", payload, "delivery.results", 0, offset)
            for offset, payload in enumerate(payloads)
        ],
        "key binary, value binary, topic string, partition int, offset long",
    )
    job = build_topic_consumer(rig.store, rig.stream("topic_records"))

    rig.run(job, topic_records=collect_rows(to_topic_records(messages_df)) * 2)

    assert rig.table("delivery_results", "seq", "ts", "provider") == [(1, at(), None)]
    assert rig.table("quarantine", "topic_offset", "record_value") == list(
        enumerate(MALFORMED_PAYLOADS, 1)
    )
