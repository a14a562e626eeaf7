"""Consume the delivery topics into typed logs for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seatpost.operators.delivery import topics
from seatpost.sources.outputs import QUARANTINE
from seatpost.sources.schemas import COLUMNS
from seatpost.sources.store import Store, Table
from seatpost.sources.workspace import checkpointed
from seatpost.streaming.job import Changes, StreamJob

CONSUMED_RECORDS = Table(
    "consumed_records", key=("topic_offset", "topic", "topic_partition")
)
DELIVERY_COMMANDS = Table("delivery_commands", lookup_by=("notification_id",))
DELIVERY_RESULTS = Table("delivery_results", key=("seq",))


def to_topic_records(messages: DataFrame) -> DataFrame:
    """Convert a DataFrame with Spark's Kafka source columns to the ``topic_records`` schema."""
    string_cols = [col(name).cast("string") for name in ("key", "value")]
    return messages.select("topic", "partition", "offset", *string_cols).toDF(
        *topics.RECORD_COLUMNS
    )


def build_topic_consumer(store: Store, records: DataFrame) -> StreamJob:
    """Build a job that decodes each record once into ``delivery_commands`` or ``delivery_results``.

    Invalid records are written to ``quarantine`` with their raw values.
    """

    def process_batch(batch: DataFrame) -> Changes:
        new_records = store.unseen(CONSUMED_RECORDS, batch).distinct()
        decoded = checkpointed(topics.decode_records(new_records))
        valid_records = decoded.where("sound")
        return [
            CONSUMED_RECORDS.append(decoded),
            DELIVERY_COMMANDS.append(
                valid_records.where(~topics.is_report()).select(
                    *COLUMNS[DELIVERY_COMMANDS.name]
                )
            ),
            DELIVERY_RESULTS.append(
                valid_records.where(topics.is_report()).select(
                    *COLUMNS[DELIVERY_RESULTS.name]
                )
            ),
            QUARANTINE.append(decoded.where("NOT sound").select(topics.RECORD_COLUMNS)),
        ]

    return StreamJob(store, records, process_batch)
