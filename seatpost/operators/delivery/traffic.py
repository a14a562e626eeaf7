"""Rate limiting, traffic shaping and pilot rollout assignment."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from seatpost.functions.codes import translate
from seatpost.functions.times import to_micros, period_start
from seatpost.operators.delivery.attempts import get_issued_tasks
from seatpost.operators.delivery.policy import KINDS, priority
from seatpost.operators.keyed import union_by_name
from seatpost.operators.ordered import (
    OrderedGroups,
    with_running_totals,
    running_count,
    running_max,
)
from seatpost.sources.workspace import checkpointed

_PILOT_BUCKETS = 1_000_000


def apply_rate_limits(
    notifications: DataFrame, quotas: Mapping[str, int], window: timedelta
) -> DataFrame:
    """Number messages per sender, kind and window, and flag those that exceed the kind's quota."""
    messages = notifications.where(col("accepted") & col("kind").isin(*KINDS)).select(
        "notification_id",
        "sender",
        "kind",
        unix_micros("received_at").alias("received"),
        period_start("received_at", window).alias("window_start"),
    )
    numbered = with_running_totals(
        messages.distinct(),
        ["sender", "kind", "window_start"],
        ["received", "notification_id"],
        stand_in=messages,
        slot_num=running_count(),
    )
    over_limit = col("slot_num") > translate(col("kind"), quotas)
    return numbered.select(
        "notification_id",
        priority(col("kind")).alias("priority"),
        "window_start",
        "slot_num",
        over_limit.eqNullSafe(True).alias("over_limit"),
    )


def shape_traffic(commands: DataFrame, channel: str, spacing: timedelta) -> DataFrame:
    """Throttle a channel's tasks so they are sent in issue order, at least ``spacing`` apart.

    The send time of task n is the maximum of issued(k) + (n - k) * spacing over all k <= n,
    so a running maximum computes it without simulating the queue.
    """
    tasks = get_issued_tasks(commands.where(col("channel") == channel)).drop("channel")
    issued_us = unix_micros("issued_at")
    offset_us = col("place") * to_micros(spacing)
    queue = (
        OrderedGroups.of(tasks, [], [issued_us, "notification_id", "attempt_num"])
        .add(place=running_count())
        .add(lead=running_max(issued_us - offset_us))
    )
    send_us = col("lead") + offset_us
    return queue.rows.select(
        *tasks.columns,
        timestamp_micros(send_us).alias("send_at"),
        (send_us - issued_us).alias("delay_us"),
    )


def defer_over_quota(
    messages: DataFrame, quotas: Mapping[str, int], window: timedelta
) -> DataFrame:
    """Assign each message, in arrival order, an ``admitted_at`` in the first window with quota left.

    For each sender and kind, the slots of window w start at w * quota. A message's ``slot`` is
    the later of its arrival window's first slot and the previous message's slot + 1, computed as
    a running maximum. ``last_slot`` is the last slot assigned to earlier messages, if any.
    """
    if min(quotas.values(), default=1) < 1:
        raise ValueError(
            "a quota must be at least 1, or its messages would wait for ever"
        )
    quota = translate(col("kind"), quotas)
    row_num = col("place")
    arrival_window = floor(
        unix_micros(period_start("received_at", window)) / to_micros(window)
    )
    order = [unix_micros("received_at"), "notification_id"]
    queue = (
        OrderedGroups.of(messages, ["sender", "kind"], order)
        .add(place=running_count())
        .add(lead=running_max(arrival_window * quota - row_num))
    )
    slot = greatest("lead", "last_slot") + row_num
    window_start = timestamp_micros(floor(slot / quota) * to_micros(window))
    admission_cols = {
        "admitted_at": greatest("received_at", window_start),
        "slot": slot,
    }
    return queue.rows.withColumns(admission_cols).drop("place", "lead")


def schedule_by_priority(
    messages: DataFrame, spacing: timedelta, start_us: int | None = None
) -> DataFrame:
    """Assign each message a ``send_at`` from a single priority queue, no earlier than ``start_us``.

    A message is sent as soon as one is waiting and ``spacing`` has elapsed since the last send,
    ordered by ``priority``, then ``admitted_at``, then id. No simulation is needed, because the
    send slots are the same as for a FIFO queue. Each priority level, from highest to lowest, takes
    the earliest eligible slots that remain.

    ``messages`` is scanned several times, so it should be cheap to read.
    """
    arrival_us = unix_micros("admitted_at")
    offset_us = (col("place") - 1) * to_micros(spacing)
    queue = (
        OrderedGroups.of(
            messages, [], [arrival_us, "notification_id"], stand_in=messages
        )
        .add(place=running_count())
        .add(lead=running_max(arrival_us - offset_us))
    )
    send_us = greatest("lead", lit(start_us)) + offset_us
    free_slots = checkpointed(queue.rows.select(send_us.alias("at")))
    scheduled = []
    is_slot = isnull("it")
    for level in range(1, len(KINDS) + 1):
        pending = messages.where(col("priority") == level)
        events = union_by_name(
            free_slots, pending.select(arrival_us.alias("at"), struct("*").alias("it"))
        )
        order = ["at", is_slot.cast("int"), zeroifnull("it.notification_id")]
        timeline = (
            OrderedGroups.of(events, [], order, stand_in=events)
            .add(turns=running_count(is_slot), nth=running_count(~is_slot))
            .add(lead=running_max(when(~is_slot, col("turns") + 1 - col("nth"))))
        )
        slot_num = when(is_slot, col("turns")).otherwise(col("lead") + col("nth"))
        aggregates = F.max(when(is_slot, col("at"))).alias("at"), F.max("it").alias(
            "it"
        )
        assignments = checkpointed(
            timeline.rows.groupBy(slot_num.alias("turn")).agg(*aggregates)
        )
        scheduled.append(assignments.where(~is_slot))
        free_slots = assignments.where(is_slot).select("at")
    return union_by_name(*scheduled).select(
        "it.*", timestamp_micros("at").alias("send_at")
    )


def in_pilot(user_id: Column, fraction: float, pilot_name: str = "delivery") -> Column:
    """Return whether a user is in the pilot. Increasing ``fraction`` never removes existing members."""
    bucket = pmod(xxhash64(lit(pilot_name), user_id), lit(_PILOT_BUCKETS))
    return user_id.isNotNull() & (bucket < fraction * _PILOT_BUCKETS)


def assign_pilot_users(notifications: DataFrame, fraction: float) -> DataFrame:
    """Return each user's notification count and pilot membership."""
    return (
        notifications.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(count_distinct("notification_id").alias("notification_count"))
        .withColumn("in_pilot", in_pilot(col("user_id"), fraction))
    )
