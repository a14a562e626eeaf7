"""Streaming delivery jobs. Each returns its stored output on termination.

Jobs replay the stored logs, or consume ``inbox_dir`` until stopped; see ``StreamRunner``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seatpost.functions.times import MINUTE, SECOND
from seatpost.operators.delivery import topics
from seatpost.operators.delivery.journal import summarize_journal
from seatpost.operators.delivery.policy import ATTEMPT_KEY
from seatpost.plans.delivery.inputs import read_planned
from seatpost.sources import outputs
from seatpost.sources.store import CommitMarker, Store, Table
from seatpost.sources.tables import read_table, read_tables
from seatpost.sources.workspace import checkpointed
from seatpost.streaming import delivery, dispatch, monitoring
from seatpost.streaming.runner import DEFAULT_BATCHES, StreamRunner
from seatpost.streaming.topics import CONSUMED_RECORDS, build_topic_consumer

TOPIC_RECORDS = Table(
    "topic_records",
    partition_by=("topic", "topic_partition"),
    lookup_by=("topic_offset",),
)
QUARANTINED_COMMANDS = Table("quarantined_commands", key=(*ATTEMPT_KEY, "ts"))


def ingest_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Validate notifications, apply opt-outs, record pending state and enqueue first tasks."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    read_preferences = partial(read_table, spark, data_dir, "preference_changes")
    requests = runner.stream("notifications", order="received_at")
    runner.run(delivery.notification_intake(runner.store, requests, read_preferences))
    return runner.store.read(delivery.DECISIONS.name)


def orchestrate_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Run delivery end to end: intake, tasks, results, timers, retries and failover.

    Returns each notification's final state with its task, retry and failover counts.
    """
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    read_preferences = partial(read_table, spark, data_dir, "preference_changes")
    requests = runner.stream("notifications", order="received_at")
    results = runner.stream("delivery_results", order="ts")
    job = delivery.orchestrator(
        runner.store, requests, results, read_preferences, live=runner.is_live
    )
    runner.run(job)
    return summarize_journal(runner.store.read(delivery.JOURNAL.name))


def delivery_state_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each notification's state as reports arrive, emitting DELIVERED only once."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    channel_plans = checkpointed(read_planned(spark, data_dir))
    results = runner.stream("delivery_results", order="seq")
    runner.run(delivery.state_tracker(runner.store, results, channel_plans))
    return runner.store.read(outputs.DELIVERY_STATE.name)


def dedup_results_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate redelivered worker reports in the result stream."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    runner.run(
        delivery.report_deduplicator(
            runner.store, runner.stream("delivery_results", order="seq")
        )
    )
    deduped_df = runner.store.read(outputs.ATTEMPTS.name)
    return deduped_df.select(*ATTEMPT_KEY, *deduped_df.drop(*ATTEMPT_KEY).columns)


def campaign_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate incoming marketing messages by user and campaign."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    requests = runner.stream("notifications", order="received_at")
    runner.run(delivery.campaign_deduplicator(runner.store, requests))
    return runner.store.read(outputs.SEND_QUEUE.name)


def attempt_timeouts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Detect tasks that time out without a result, for downstream failover."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    commands = runner.stream("delivery_commands", order="ts")
    results = runner.stream("delivery_results", order="ts")
    runner.run(delivery.timeout_monitor(runner.store, commands, results))
    return runner.store.read(delivery.TIMEOUTS.name)


def throughput_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count incoming notifications by kind in one-minute windows, including all late data."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    requests = runner.stream("notifications", order="received_at")
    runner.run(monitoring.throughput_monitor(runner.store, requests))
    return runner.store.read(monitoring.THROUGHPUT.name)


def provider_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    lateness_minutes: int = monitoring.ALLOWED_LATENESS // MINUTE,
) -> DataFrame:
    """Raise an alert when a provider's hourly failure rate is at least 50%.

    Each window is evaluated ``lateness_minutes`` after it ends. Reports arriving after that are
    written to ``late_reports``.
    """
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    results = runner.stream("delivery_results", order="ts")
    runner.run(
        monitoring.provider_monitor(runner.store, results, lateness_minutes * MINUTE)
    )
    return runner.store.read(monitoring.ALERTS.name)


def throttled_dispatch_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    service_quota: int = 100,
    marketing_quota: int = 20,
    sms_per_second: float = 1.0,
) -> DataFrame:
    """Dispatch first tasks by priority, within per-minute sender quotas and the SMS rate limit."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    read_preferences = partial(read_table, spark, data_dir, "preference_changes")
    requests = runner.stream("notifications", order="received_at")
    rate_limits = {
        "service": service_quota,
        "marketing": marketing_quota,
    }, SECOND / sms_per_second
    runner.run(
        dispatch.dispatcher(runner.store, requests, read_preferences, *rate_limits)
    )
    return runner.store.read(dispatch.DISPATCHED.name)


def relay_delivery_topics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    partitions: int = 4,
) -> DataFrame:
    """Publish tasks and reports as keyed JSON records, then consume them back into typed logs.

    The files in ``<out_dir>/topics`` simulate the broker. Each topic's number of ``partitions``
    is fixed at creation. If ``inbox_dir`` is set, the job only consumes.
    """
    store = Store(spark, out_dir, source=data_dir)
    broker = Store(spark, f"{store.root}/topics")
    if not inbox_dir:
        commands, results = read_tables(
            spark, data_dir, "delivery_commands", "delivery_results"
        )
        partitions = broker.marks.get("partitions", partitions)
        published_df = broker.read(TOPIC_RECORDS.name) if broker.version else None
        new_records = topics.build_unpublished_records(
            commands, results, partitions, published_df
        )
        broker.commit(
            TOPIC_RECORDS.append(new_records), CommitMarker("partitions", partitions)
        )
        store.commit(
            QUARANTINED_COMMANDS.add_new(commands.where(~topics.has_topic()).distinct())
        )
    runner = StreamRunner(spark, broker.root, store.root, inbox_dir, batches)
    runner.run(
        build_topic_consumer(
            runner.store, runner.stream("topic_records", order="topic_offset")
        )
    )
    return topics.with_key_position(runner.store.read(CONSUMED_RECORDS.name))
