"""Persist intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from seatpost.session import is_local_mode
from seatpost.sources.files import FileSystemClient


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="seatpost-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/seatpost/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing a temporary Parquet table and reading it back.

    Use this instead of ``checkpointed`` in loops. A checkpoint inherits its plan's size estimate,
    which compounds across iterations, whereas a table gives the optimizer its actual size. The
    table is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    FileSystemClient(rows.sparkSession, path).remove_at_exit(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_concurrently(spark: SparkSession, func: Callable, *iterables: Iterable) -> list:
    """Map ``func`` in a thread pool so its Spark jobs run concurrently, and wait for all calls."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in zip(*iterables)
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
