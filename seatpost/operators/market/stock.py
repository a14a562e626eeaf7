"""Product stock levels: deliveries increase stock, and each paid order decreases it once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, unix_micros, when

from seatpost.operators.keyed import union_by_name
from seatpost.operators.market.orders import (
    STOCK_ADDED,
    is_event,
    is_real_line,
    aggregate_order_progress,
)
from seatpost.operators.ordered import with_running_totals, running_sum


def get_stock_documents(events: DataFrame) -> DataFrame:
    """Return unique deliveries and paid orders as ``sold``, ``document_id``, ``ts`` and ``products``."""
    deliveries = events.where(is_event(STOCK_ADDED)).dropDuplicates(["event_id"])
    paid_orders = aggregate_order_progress(events, "products").dropna(
        subset=["created_at", "paid_at"]
    )
    columns = ["sold", "document_id", "ts", "products"]
    return union_by_name(
        deliveries.select(lit(False), "event_id", "ts", "products").toDF(*columns),
        paid_orders.select(lit(True), "order_id", "paid_at", "products").toDF(*columns),
    )


def explode_stock_movements(documents: DataFrame) -> DataFrame:
    """Explode ``get_stock_documents`` output into ``product_id``, ``ts`` and a signed ``change``."""
    lines = documents.select("sold", "ts", explode("products").alias("line"))
    quantity = col("line.quantity").cast("bigint")
    change = when(col("sold"), -quantity).otherwise(quantity)
    valid_lines = lines.where(is_real_line(col("line")))
    return valid_lines.select("line.product_id", "ts", change.alias("change"))


def stock_levels(events: DataFrame) -> DataFrame:
    """Compute each product's added, sold and remaining stock, and when it first went negative."""
    changes_by_ts = (
        explode_stock_movements(get_stock_documents(events))
        .groupBy("product_id", "ts")
        .agg(
            F.sum(greatest("change", lit(0))).alias("added"),
            F.sum("change").alias("net"),
        )
    )
    ledger = with_running_totals(
        changes_by_ts, ["product_id"], [unix_micros("ts")], balance=running_sum("net")
    )
    return ledger.groupBy("product_id").agg(
        F.sum("added").alias("added"),
        F.sum(col("added") - col("net")).alias("sold"),
        F.sum("net").alias("remaining"),
        F.min(when(col("balance") < 0, col("ts"))).alias("first_oversold_at"),
    )
