"""Output table definitions shared by multiple jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from seatpost.operators.delivery.campaigns import RECIPIENT_KEY
from seatpost.operators.delivery.policy import ATTEMPT_KEY
from seatpost.sources.store import Table

QUARANTINE = Table("quarantine")

ATTEMPTS = Table("attempts", key=ATTEMPT_KEY)
DELIVERY_STATE = Table("delivery_state", key=("notification_id",))
TASKS = Table("tasks", key=ATTEMPT_KEY, partition_by=("topic",))
LANED_TASKS = Table("tasks", key=ATTEMPT_KEY, partition_by=("topic", "lane"))
SEND_QUEUE = Table("send_queue", key=RECIPIENT_KEY, lookup_by=("user_id",))

STOCK = Table("stock", key=("product_id",))


def with_priority_lane(tasks: DataFrame) -> DataFrame:
    """Add a priority-based ``lane`` for ``LANED_TASKS`` so campaigns cannot delay urgent tasks."""
    return tasks.withColumn(
        "lane", when(col("priority") == 1, "critical").otherwise("bulk")
    )
