"""Reconcile orders with their payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    format_string,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from seatpost.functions.times import add_duration
from seatpost.operators.keyed import first_per_key, lookup_join

ORDER_CREATED = "OrderCreated"
PAYMENT_COMPLETED = "PaymentCompleted"
STOCK_ADDED = "StockAdded"

PAYMENT_PERIOD = timedelta(hours=1)

MESSAGE_TEMPLATES = {
    "order_created": "We have received your order %d.",
    "order_paid": "Your order %d is paid. Thank you!",
}

_ARRIVAL_ORDER = ["ts", "event_id"]


def is_event(event_type: str) -> Column:
    """Return whether an event's type exactly matches ``event_type``."""
    return col("event_type") == event_type


def is_order_event() -> Column:
    """Return whether an event is an order creation or payment with a non-null ``order_id``."""
    return (is_event(ORDER_CREATED) | is_event(PAYMENT_COMPLETED)) & col(
        "order_id"
    ).isNotNull()


def is_real_line(line: Column) -> Column:
    """Return whether a line item in ``products`` has a product id and a positive quantity."""
    return line["product_id"].isNotNull() & (line["quantity"] > 0)


def get_placed_orders(events: DataFrame, *columns: str) -> DataFrame:
    """Return each order with ``columns`` from its earliest creation event; later ones are duplicates."""
    created = events.where(is_event(ORDER_CREATED) & col("order_id").isNotNull())
    created = created.select("order_id", *_ARRIVAL_ORDER, *columns)
    earliest = first_per_key(created, ["order_id"], _ARRIVAL_ORDER)
    return earliest.select("order_id", *columns, col("ts").alias("created_at"))


def aggregate_order_progress(
    events: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Like ``get_placed_orders``, adding the earliest ``paid_at`` and ``aggregates`` in the same pass.

    ``created_at`` and ``columns`` are null for orders that so far have only payment events.
    """
    order_fields = struct(*columns, col("ts").alias("created_at"))
    return (
        events.where(is_order_event())
        .groupBy("order_id")
        .agg(
            min_by(
                order_fields, when(is_event(ORDER_CREATED), struct(*_ARRIVAL_ORDER))
            ).alias("order"),
            F.min(when(is_event(PAYMENT_COMPLETED), col("ts"))).alias("paid_at"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select("order_id", "order.*", "paid_at", *aggregates)
    )


def unpaid_orders(progress: DataFrame, period: timedelta = PAYMENT_PERIOD) -> DataFrame:
    """Filter ``aggregate_order_progress`` output to orders not paid by their ``deadline``."""
    orders = progress.dropna(subset="created_at")
    orders = orders.withColumn("deadline", add_duration("created_at", period))
    return orders.where("paid_at IS NULL OR paid_at > deadline").drop("paid_at")


def compute_payment_status(
    events: DataFrame, period: timedelta = PAYMENT_PERIOD
) -> DataFrame:
    """Classify each order as UNPAID, PAID (within ``period``) or PAID_LATE."""
    payment_stats = (
        _get_distinct_payments(events)
        .groupBy("order_id")
        .agg(count("*").alias("payments"), F.min("ts").alias("paid_at"))
    )
    status = (
        when(col("paid_at").isNull(), "UNPAID")
        .when(col("paid_at") <= add_duration("created_at", period), "PAID")
        .otherwise("PAID_LATE")
    )
    orders = get_placed_orders(events, "buyer_id", "amount").join(
        payment_stats, "order_id", "left"
    )
    return orders.fillna(0, "payments").withColumn("status", status)


def find_payment_exceptions(events: DataFrame) -> DataFrame:
    """Find payments with no matching order, repeat payments and amount mismatches."""
    payments = _get_distinct_payments(events)
    first_payments = payments.groupBy("order_id").agg(
        F.min(struct(*_ARRIVAL_ORDER)).alias("first_payment")
    )
    orders = get_placed_orders(events, "amount").withColumnRenamed(
        "amount", "order_amount"
    )
    exception_type = (
        when(col("created_at").isNull(), "UNKNOWN_ORDER")
        .when(col("first_payment.event_id") != col("event_id"), "REPEATED")
        .when(expr("(amount = order_amount) IS NOT TRUE"), "WRONG_AMOUNT")
    )
    classified = lookup_join(
        payments, orders.join(first_payments, "order_id"), ["order_id"]
    ).select(
        "event_id",
        "order_id",
        exception_type.alias("problem"),
        col("amount").alias("paid_amount"),
        "order_amount",
    )
    return classified.dropna(subset="problem")


def build_order_messages(events: DataFrame) -> DataFrame:
    """Build the buyer's confirmation messages: one when an order is placed and one when it is paid."""
    due_times = {
        "order_created": col("created_at"),
        "order_paid": when(
            col("paid_at").isNotNull(), greatest("paid_at", "created_at")
        ),
    }
    messages = [
        struct(
            lit(template).alias("template"),
            "buyer_id",
            due_times[template].alias("due_at"),
            format_string(text, "order_id").alias("message"),
        )
        for template, text in MESSAGE_TEMPLATES.items()
    ]
    orders = aggregate_order_progress(events, "buyer_id").dropna(subset="buyer_id")
    return orders.select("order_id", inline(array(*messages))).dropna(subset="due_at")


def _get_distinct_payments(events: DataFrame) -> DataFrame:
    payments = events.where(is_event(PAYMENT_COMPLETED))
    return payments.select("order_id", *_ARRIVAL_ORDER, "amount").distinct()
