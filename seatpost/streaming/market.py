"""Streaming jobs for marketplace payments and stock levels."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from seatpost.operators.keyed import BatchKeys
from seatpost.operators.market import orders, stock
from seatpost.sources.outputs import STOCK
from seatpost.sources.store import Store, Table
from seatpost.sources.workspace import checkpointed
from seatpost.streaming.cases import CaseStore, deadline_monitor
from seatpost.streaming.job import Changes, StreamJob

OVERDUE_ORDERS = Table("overdue_orders", key=("order_id",))


def payment_monitor(
    store: Store, events: DataFrame, period: timedelta = orders.PAYMENT_PERIOD
) -> StreamJob:
    """Build a job that appends orders not paid within ``period`` to ``overdue_orders``."""

    def aggregate_placed_orders(df: DataFrame, **aggregates: Column) -> DataFrame:
        progress = orders.aggregate_order_progress(
            df, "buyer_id", "amount", **aggregates
        )
        return progress.dropna(subset="created_at")

    order_events = events.where(orders.is_order_event()).drop("products")
    return deadline_monitor(
        store,
        order_events,
        "ts",
        aggregate_placed_orders,
        orders.unpaid_orders,
        period,
        OVERDUE_ORDERS,
    )


def stock_tracker(store: Store, events: DataFrame) -> StreamJob:
    """Build a job that upserts each product's ``remaining`` quantity into ``stock``.

    Each delivery and paid order is applied exactly once.
    """
    case_store = CaseStore(store, ["document_id", "sold"])
    is_sale = orders.is_order_event()

    def process_batch(batch: DataFrame) -> Changes:
        case_events = case_store.gather(batch)
        documents = checkpointed(stock.get_stock_documents(case_events))
        movements = stock.explode_stock_movements(documents).drop("ts")
        if STOCK.name in store:
            previous_levels = store.read(
                STOCK.name, BatchKeys(movements, "product_id").narrow
            )
            movements = movements.union(
                previous_levels.select("product_id", "remaining")
            )
        stock_levels = movements.groupBy("product_id").agg(
            F.sum("change").alias("remaining")
        )
        closed_documents = documents.withColumn("closed", lit(True))
        return [
            STOCK.upsert(stock_levels),
            *case_store.settle(case_events, closed_documents),
        ]

    document_id = when(is_sale, col("order_id")).otherwise(col("event_id"))
    stock_events = events.where(is_sale | orders.is_event(orders.STOCK_ADDED)).drop(
        "buyer_id", "amount"
    )
    return StreamJob(
        store,
        stock_events.withColumns({"document_id": document_id, "sold": is_sale}),
        process_batch,
    )
