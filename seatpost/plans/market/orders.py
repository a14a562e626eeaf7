"""Batch and streaming jobs for orders, payments and stock."""

from pyspark.sql import DataFrame, SparkSession

from seatpost.operators.market import baskets, orders, stock
from seatpost.sources.outputs import STOCK
from seatpost.sources.store import Store, Table
from seatpost.sources.tables import read_table
from seatpost.sources.workspace import checkpointed
from seatpost.streaming import market
from seatpost.streaming.runner import DEFAULT_BATCHES, StreamRunner

ORDER_STATUS = Table("order_status", key=("order_id",))
SEND_HISTORY = Table("send_history", key=("order_id", "template"))


def order_payment_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each order's status by matching it to payment events."""
    store = Store(spark, out_dir)
    events = read_table(spark, data_dir, "market_events")
    store.commit(ORDER_STATUS.replace(orders.compute_payment_status(events)))
    return store.read(ORDER_STATUS.name)


def stock_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each product's stock after paid orders, and when it was first oversold."""
    store = Store(spark, out_dir)
    events = read_table(spark, data_dir, "market_events")
    store.commit(STOCK.replace(stock.stock_levels(events)))
    return store.read(STOCK.name)


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with no matching order, duplicate payments and amount mismatches."""
    return orders.find_payment_exceptions(read_table(spark, data_dir, "market_events"))


def order_notifications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build buyer messages from order events and insert new ones into the send history."""
    messages = checkpointed(
        orders.build_order_messages(read_table(spark, data_dir, "market_events"))
    )
    Store(spark, out_dir).commit(SEND_HISTORY.add_new(messages))
    return messages


def bought_together(
    spark: SparkSession, data_dir: str, top: int = 5, min_shared: int = 2
) -> DataFrame:
    """Recommend the products most frequently bought together with each product."""
    return baskets.find_bought_together(
        read_table(spark, data_dir, "market_events"), top, min_shared
    )


def unpaid_orders_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Detect orders in the event stream that are not paid within one hour."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    runner.run(
        market.payment_monitor(runner.store, runner.stream("market_events", order="ts"))
    )
    return runner.store.read(market.OVERDUE_ORDERS.name)


def stock_levels_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update stock levels from the event stream, deducting each paid order once."""
    runner = StreamRunner(spark, data_dir, out_dir, inbox_dir, batches)
    runner.run(
        market.stock_tracker(runner.store, runner.stream("market_events", order="ts"))
    )
    return runner.store.read(STOCK.name)
