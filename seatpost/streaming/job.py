"""A Structured Streaming query that writes each micro-batch to a store as one atomic commit."""

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from seatpost.operators.keyed import first_per_key, union_by_name
from seatpost.session import overridden, get_stream_settings
from seatpost.sources.files import FileSystemClient
from seatpost.sources.store import CommitMarker, Store, Table, Write
from seatpost.sources.workspace import checkpointed

Changes = Iterable[Write | CommitMarker]

_BATCH_ID_MARKER = "batch_id"

# Small batches are coalesced into fewer partitions to avoid writing many small files.
_MIN_TASK_ROWS = 10_000

# A query copies the session config on startup, so only one may override it at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job where ``on_batch`` maps each micro-batch of ``rows`` to ``store`` changes.

    Spark's checkpoint is kept under the store's root and tracks source offsets. Each commit
    records its batch id, so a batch replayed after a restart is not applied twice. ``on_close``
    returns the final changes to commit once the input has permanently ended.
    """

    store: Store
    rows: DataFrame
    on_batch: Callable[[DataFrame], Changes]
    on_close: Callable[[], Changes] | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        spark = self.store.spark
        checkpoint_path = f"{self.store.root}/_stream"
        if _BATCH_ID_MARKER in self.store.marks and not FileSystemClient(
            spark, checkpoint_path
        ).exists(checkpoint_path):
            raise FileNotFoundError(
                f"cannot resume without the stream's checkpoint {checkpoint_path}"
            )
        writer = self.rows.writeStream.foreachBatch(self._commit)
        if trigger:
            writer = writer.trigger(**trigger)
        with _start_lock, overridden(spark, get_stream_settings(spark)):
            return writer.start(checkpointLocation=checkpoint_path)

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def close(self) -> None:
        """Signal end of input and flush any state that was waiting for later events."""
        if self.on_close:
            self.store.commit(*self.on_close())

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the state of stateful operators, so do it exactly once.
        batch_df = checkpointed(batch_df)
        last_batch_id = self.store.marks.get(_BATCH_ID_MARKER)
        row_count = batch_df.count()
        if last_batch_id is not None and (batch_id <= last_batch_id or not row_count):
            return
        batch_df = _rebind_to_session(self.store.spark, batch_df).coalesce(
            row_count // _MIN_TASK_ROWS + 1
        )
        self.store.commit(
            *self.on_batch(batch_df), CommitMarker(_BATCH_ID_MARKER, batch_id)
        )


def deduplicate_against_seen(
    store: Store, seen_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Return one row for each key in the batch that is not already in ``seen_table``.

    Checking stored keys drops duplicates however late they arrive, without losing late rows.
    Duplicates within the batch are combined map-side, before the shuffle.
    """
    non_key_columns = batch_df.drop(*seen_table.key).columns
    return first_per_key(
        store.unseen(seen_table, batch_df), seen_table.key, non_key_columns
    ).select(batch_df.columns)


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark`` so adaptive query execution (AQE) can split skewed joins.

    AQE is disabled in the streaming query's own session. A union uses the session of its first
    input, and the optimizer removes the empty input.
    """
    return union_by_name(spark.range(1).where(lit(False)).drop("id"), batch_df)
