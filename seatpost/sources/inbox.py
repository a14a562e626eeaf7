"""File-based input source for streaming jobs."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from seatpost.sources.files import FileSystemClient
from seatpost.sources.schemas import COLUMNS, to_ddl


class Inbox:
    """Parquet landing directory for log ``name``, read recursively from ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.folder = f"{root}/{name}"
        self._held = f"{root}/{name}.held"
        self._schema = to_ddl(COLUMNS[name])
        self._files = FileSystemClient(spark, self.folder)
        self._files.make_folder(self.folder)

    def stream(self, **options: str) -> DataFrame:
        """Stream the log with its declared schema, passing ``options`` to the file source."""
        reader = self.spark.readStream.schema(self._schema).options(**options)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read the current contents of the inbox as a batch DataFrame."""
        return self.spark.read.schema(self._schema).parquet(
            self.folder, recursiveFileLookup=True
        )

    def deliver(self, df: DataFrame, subdir: str | None = None) -> None:
        """Atomically publish ``df`` to the inbox in a new subdirectory, ``subdir``."""
        subdir = subdir or uuid4().hex
        df.write.parquet(f"{self._held}/{subdir}")
        self._files.move(f"{self._held}/{subdir}", f"{self.folder}/{subdir}")

    def hold(self, df: DataFrame, batch_col: Column, run: str) -> None:
        """Stage ``df`` outside the inbox in a single write, partitioned by batch ID."""
        df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
            f"{self._held}/{run}"
        )

    def release(self, batch_id: int, run: str) -> None:
        """Publish a batch staged by ``hold`` to the inbox, even if it is empty."""
        staged_path = f"{self._held}/{run}/batch={batch_id}"
        if self._files.exists(staged_path):
            self._files.move(staged_path, f"{self.folder}/{run}-{batch_id}")
        else:
            self.deliver(self.read().limit(0), f"{run}-{batch_id}")

    def discard_batch(self, batch_id: int, run: str) -> None:
        """Delete a batch published by this run, once it has been processed."""
        self._files.remove(f"{self.folder}/{run}-{batch_id}")

    def discard_held(self, run: str) -> None:
        """Delete this run's remaining staged batches."""
        self._files.remove(f"{self._held}/{run}")
