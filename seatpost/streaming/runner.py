"""Run an incremental job on live input, or replay a stored log through it in batches."""

from collections.abc import Callable
from functools import partial
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros

from seatpost.operators.keyed import get_shuffle_parallelism, union_by_name
from seatpost.sources.inbox import Inbox
from seatpost.sources.schemas import COLUMNS
from seatpost.sources.store import CommitMarker, Store, Table
from seatpost.sources.tables import read_tables
from seatpost.sources.workspace import checkpointed, map_concurrently
from seatpost.streaming.job import Changes, StreamJob

DEFAULT_BATCHES = 3
LAST_SEQ_MARKER = "last_seq"
APPLIED_SEQS = Table("applied_seqs", key=("seq",))

# Config key for the maximum number of bytes a live micro-batch reads from each log.
MAX_BATCH_BYTES_SETTING = "spark.seatpost.stream.maxBatchBytes"
_BATCH_BYTES_PER_CORE = 64 << 20

# Large logs are replayed in more batches to keep micro-batch size proportional to the cluster.
_BATCH_ROWS_PER_TASK = 2_000_000


class StreamRunner:
    """Provides the store and input streams for a streaming job, and runs it.

    With ``inbox_dir``, the job processes files arriving in ``<inbox_dir>/<log>`` until it is
    stopped. Otherwise, the logs in ``data_dir`` are replayed unchanged in at least ``batches``
    batches, with boundaries aligned across logs, and the job is closed after the last batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        inbox_dir: str | None = None,
        batches: int = DEFAULT_BATCHES,
    ):
        self.store = Store(spark, out_dir)
        self._data_dir = data_dir
        self._inbox_dir = inbox_dir
        self._batches = batches
        self._logs: dict[str, tuple[Inbox, Column]] = {}

    @property
    def is_live(self) -> bool:
        """Whether input is live, rather than replayed in ordered batches aligned across logs."""
        return bool(self._inbox_dir)

    def stream(self, name: str, order: str) -> DataFrame:
        """Open log ``name`` as a stream.

        ``order`` names the numeric or timestamp column that determines replay order.
        """
        spark = self.store.spark
        is_timestamp = COLUMNS[name][order] == "timestamp"
        inbox = Inbox(spark, self._inbox_dir or f"{self.store.root}/inbox", name)
        self._logs[name] = inbox, unix_micros(order) if is_timestamp else col(order)
        if not self.is_live:
            return inbox.stream()
        default_max_bytes = (
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, str(default_max_bytes))
        return inbox.stream(maxBytesPerTrigger=max_bytes)

    def run(self, job: StreamJob) -> None:
        """Run a job on the logs that were opened through this runner."""
        if self.is_live:
            job.start().awaitTermination()
        else:
            self._replay(job)

    def _replay(self, job: StreamJob) -> None:
        """Replay the stored logs, restarting the job from its checkpoint for each batch.

        The job skips rows it has already processed, so an interrupted replay is safe to rerun.
        The staged copy of each batch is removed as soon as the job has committed it.
        """
        spark = self.store.spark
        inboxes, order_cols = zip(*self._logs.values())
        logs = read_tables(spark, self._data_dir, *self._logs)
        positions = union_by_name(
            *(
                log.select(order_col.alias("at"))
                for log, order_col in zip(logs, order_cols)
            )
        )
        required_batches = ceil(
            positions.count()
            / (_BATCH_ROWS_PER_TASK * get_shuffle_parallelism(positions))
        )
        boundaries = _compute_batch_boundaries(
            positions, "at", max(self._batches, required_batches)
        )[:-1]

        run_id = uuid4().hex
        batch_index_cols = [
            _get_bucket_index(order_col, boundaries) for order_col in order_cols
        ]
        try:
            map_concurrently(
                spark, partial(Inbox.hold, run=run_id), inboxes, logs, batch_index_cols
            )
            for batch_index in range(len(boundaries) + 1):
                for inbox in inboxes:
                    inbox.release(batch_index, run_id)
                job.drain()
                for inbox in inboxes:
                    inbox.discard_batch(batch_index, run_id)
        finally:
            for inbox in inboxes:
                inbox.discard_held(run_id)
        job.close()


def catch_up(
    store: Store,
    log: DataFrame,
    on_batch: Callable[[DataFrame], Changes],
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Apply unprocessed log rows to the store, committing one version per ``seq`` range.

    Late-arriving rows below the last applied ``seq`` are processed first, as a single batch.
    """

    def commit_batch(batch: DataFrame, last_seq: int | None) -> None:
        store.commit(
            *on_batch(batch),
            APPLIED_SEQS.append(batch.select("seq")),
            CommitMarker(LAST_SEQ_MARKER, last_seq),
        )

    def get_pending_rows() -> DataFrame:
        last_seq = store.marks.get(LAST_SEQ_MARKER)
        return log if last_seq is None else log.where(col("seq") > last_seq)

    if (high_water_mark := store.marks.get(LAST_SEQ_MARKER)) is not None:
        late_seqs = checkpointed(
            store.unseen(
                APPLIED_SEQS, log.select("seq").where(col("seq") <= high_water_mark)
            )
        )
        if not late_seqs.isEmpty():
            commit_batch(
                checkpointed(log.join(late_seqs, "seq", "left_semi")), high_water_mark
            )
    for end_seq in _compute_batch_boundaries(get_pending_rows(), "seq", batches):
        commit_batch(get_pending_rows().where(col("seq") <= end_seq), end_seq)
    if LAST_SEQ_MARKER not in store.marks:
        commit_batch(log.limit(0), None)


def _compute_batch_boundaries(df: DataFrame, order_col: str, batches: int) -> list[int]:
    """Return the inclusive upper bounds of up to ``batches`` ranges with similar row counts."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds, max_value = df.agg(
        percentile_approx(order_col, quantiles), F.max(order_col)
    ).first()
    return sorted({*upper_bounds[:-1], max_value}) if upper_bounds else []


def _get_bucket_index(order_col: Column, boundaries: list[int]) -> Column:
    return size(
        F.filter(
            lit(boundaries).cast("array<bigint>"), lambda boundary: boundary < order_col
        )
    )
