"""Helpers for corpus operators to run Python tasks and materialize intermediate tables."""

import io
import os
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import urlsplit
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seatpost.llm.arrays import split_batches
from seatpost.operators.keyed import MAX_BROADCAST_KEYS, lookup_join
from seatpost.session import overridden
from seatpost.sources.files import FileSystemClient
from seatpost.sources.workspace import new_scratch_path, materialize_to_parquet

Batches = Iterator[pa.RecordBatch]

# On-disk input below the minimum does not justify a task; Spark already splits above the maximum.
_MIN_TASK_BYTES = 2 << 20
_MAX_TASK_BYTES = 128 << 20

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ("doc_id", "text_hash")

_COUNTS_PER_SLICE = 1 << 12

# The JVM and the Python worker each buffer several copies of a batch off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_contexts_with_library = WeakSet()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, unless it was already distributed as an archive."""
    package = Path(__file__).parents[1]
    context = spark.sparkContext
    if context in _contexts_with_library or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/seatpost-tasks.zip"
    FileSystemClient(spark, path).create_bytes(path, zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def _prepare_tasks(spark: SparkSession) -> None:
    """Distribute the library, and cap the Arrow batch size unless the session already sets it."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused memory to the OS so idle workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, partition_fn: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``partition_fn`` to the Arrow batches of each partition."""
    _prepare_tasks(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from partition_fn(batches)
        _release_memory()

    return rows.mapInArrow(process_partition, from_arrow_schema(schema))


def map_texts(
    spark: SparkSession, judge: Callable[[pa.Array], np.ndarray], kind: str
) -> Column:
    """Apply ``judge`` to ``text`` as an Arrow UDF returning ``kind``, treating nulls as empty."""
    _prepare_tasks(spark)

    @arrow_udf(kind)
    def evaluate_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            pa.record_batch({"text": column}) for column in columns
        ):
            yield pa.array(judge(batch["text"]))
        _release_memory()

    # Mark as nondeterministic so Spark does not push an expensive filter below the repartition.
    return evaluate_texts.asNondeterministic()(text_bytes())


def aggregate_counts(
    rows: DataFrame, count_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum per-partition count vectors of length ``size``, reducing each slice on the executors."""
    schema = pa.schema({"start": pa.int64(), "counts": pa.binary()})

    def emit_slices(batches: Batches) -> Batches:
        counts = count_fn(batches).astype(np.uint32)
        starts = (
            np.unique(np.flatnonzero(counts) // _COUNTS_PER_SLICE) * _COUNTS_PER_SLICE
        )
        slices = [
            counts[start : start + _COUNTS_PER_SLICE].tobytes() for start in starts
        ]
        yield pa.record_batch([starts, slices], schema)

    def sum_slices(batches: Batches) -> Batches:
        sums = defaultdict(np.int64)
        for batch in batches:
            for start, counts in zip(*batch.to_pydict().values()):
                sums[start] += np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.record_batch(
            [list(sums), [counts.tobytes() for counts in sums.values()]], schema
        )

    totals = np.zeros(size, np.int64)
    partial_counts = map_batches(rows, emit_slices, schema).repartition("start")
    for start, counts in map_batches(partial_counts, sum_slices, schema).collect():
        totals[start : start + _COUNTS_PER_SLICE] = np.frombuffer(counts, np.int64)
    return totals


def text_bytes(column: str = "text") -> Column:
    """Return ``column`` as UTF-8 bytes aliased to ``text``, treating nulls as empty."""
    return coalesce(col(column), lit("")).cast("binary").alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, the only columns most tasks need."""
    return docs.select(col("doc_id").cast("long"), text_bytes())


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns from ``doc_id`` and ``text``."""
    return [col("doc_id").cast("long"), xxhash64(text_bytes()).alias("text_hash")]


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Join documents to ``findings`` on ``ROW_KEY`` using null-safe equality.

    Document columns are nested in a ``row`` struct to avoid column name collisions.
    """
    keyed = docs.select(struct("*").alias("row"), *row_key())
    return lookup_join(keyed, findings, ROW_KEY, match_nulls=True)


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``ROW_KEY`` appears in the materialized table ``rejected``."""
    keyed = docs.select(struct("*").alias("row"), *row_key())
    rejected_keys = broadcast_if_small(rejected.select(*ROW_KEY))
    return lookup_join(
        keyed, rejected_keys, ROW_KEY, "left_anti", match_nulls=True
    ).select("row.*")


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input read from a few small files, which would otherwise leave cores idle."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return rows
    input_bytes = sum(FileSystemClient(spark, file).size(file) for file in files)
    n_partitions = min(cores, input_bytes // _MIN_TASK_BYTES + 1)
    should_repartition = n_partitions > 1 and input_bytes < cores * _MAX_TASK_BYTES
    return rows.repartition(n_partitions) if should_repartition else rows


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(rows.sparkSession, cleanup_conf):
        return materialize_to_parquet(rows)


def broadcast_if_small(keys: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if it is small enough.

    This avoids shuffling the text side of the join. Larger tables fall back to a shuffle join.
    """
    row_count = keys.count() if row_count is None else row_count
    return broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys
