"""Validate notification requests and plan their delivery channels."""

import json
from functools import cache, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, get, lit, posexplode, when

from seatpost.functions.codes import translate
from seatpost.operators.delivery.policy import CHANNELS, KINDS, priority, channel_topic
from seatpost.operators.delivery.preferences import with_settings

# The only request columns that intake requires.
REQUEST_COLUMNS = ["notification_id", "user_id", "kind", "accepted"]


def _build_channel_plan(
    email_first: bool, push: bool, email: bool, sms: bool
) -> list[str]:
    enabled = {"push": push, "email": email, "sms": sms}
    order = ("email", "push", "sms") if email_first else CHANNELS
    return [channel for channel in order if enabled[channel]]


# Plans for every combination of the four flags, indexed by bitmask.
_CHANNEL_PLANS = [
    _build_channel_plan(*flags) for flags in product([False, True], repeat=4)
]


def is_opted_out() -> Column:
    """Check whether the user opted out of this kind. Transactional notifications have no opt-out."""
    flags = {"service": col("service_on"), "marketing": col("marketing_on")}
    return ~translate(col("kind"), flags).otherwise(True)


def is_push_forced() -> Column:
    """Check whether push is forced: the kind is transactional and all channels are disabled."""
    return col("kind").eqNullSafe("transactional") & _all_channels_disabled()


def _all_channels_disabled() -> Column:
    return ~(col("push_on") | col("email_on") | col("sms_on"))


def apply_opt_outs(notifications: DataFrame, settings: DataFrame) -> DataFrame:
    """Drop notifications whose kind the user opted out of, preserving the input schema."""
    opted_in = with_settings(notifications, settings).where(~is_opted_out())
    return opted_in.select(notifications.columns)


def screen_notifications(notifications: DataFrame, settings: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` and, if accepted, valid and opted in, its channel ``plan``.

    Channels are ordered by ascending cost. A preference can move email ahead of push, but SMS is
    always last. A transactional notification with all channels disabled is ``forced`` to use push.
    """
    return with_settings(notifications, settings).select(
        *notifications.columns, *_build_screening_columns()
    )


@cache
def _build_screening_columns() -> tuple[Column, ...]:
    """Build the columns that ``screen_notifications`` adds. Cached across micro-batches."""
    is_known_kind = coalesce(col("kind").isin(*KINDS), lit(False))
    outcome = (
        when(~col("accepted"), "REFUSED")
        .when(col("user_id").isNull() | ~is_known_kind, "INVALID")
        .when(is_opted_out(), "OPTED_OUT")
        .when(_all_channels_disabled() & ~is_push_forced(), "NO_CHANNEL")
        .otherwise("PENDING")
    )
    flags = [
        col("preferred_channel").eqNullSafe("email"),
        col("push_on") | is_push_forced(),
        col("email_on"),
        col("sms_on"),
    ]
    bitmask = reduce(lambda acc, flag: acc * 2 + flag.cast("int"), flags, 0)
    plan = get(
        from_json(lit(json.dumps(_CHANNEL_PLANS)), "array<array<string>>"), bitmask
    )
    return (
        outcome.alias("outcome"),
        when(outcome.isin("PENDING", "NO_CHANNEL"), plan).alias("plan"),
        is_push_forced().alias("forced"),
    )


def plan_notifications(notifications: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the channel ``plan`` for each distinct, valid, opted-in notification.

    The plan is empty if all channels are disabled and push is not forced.
    """
    screened = screen_notifications(
        notifications.where("accepted").select(REQUEST_COLUMNS).distinct(), settings
    )
    return screened.where("plan IS NOT NULL").select(
        "notification_id", "plan", "forced"
    )


def explode_channel_plan(plans: DataFrame) -> DataFrame:
    """Explode ``plan_notifications`` output into one row per channel, ranked from 1."""
    exploded = plans.select("*", posexplode("plan").alias("index", "channel"))
    rank = col("index") + 1
    return exploded.select(
        "notification_id", rank.alias("plan_rank"), "channel", "forced"
    )


def build_intake_decisions(screened: DataFrame) -> DataFrame:
    """Return ``screen_notifications`` outcomes with the first task's channel, topic and priority."""
    first_channel = get("plan", 0)
    return screened.select(
        "notification_id",
        "outcome",
        first_channel.alias("first_channel"),
        channel_topic(first_channel).alias("topic"),
        when(col("outcome") == "PENDING", priority(col("kind"))).alias("priority"),
    )
