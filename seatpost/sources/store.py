"""A versioned table store with atomic multi-table commits.

Each commit writes its data to new folders and then adds a small version file (the manifest) that
lists the folders making up every table::

    <root>/_versions/00000002.json
    <root>/<table>/commit_id=00000002-<random>/part-*.parquet

Readers use the latest manifest, so they never see partial writes from a failed run. Nothing is
overwritten or deleted, so earlier versions stay readable. Tiered compaction merges folders of
similar age, so a table's folder count grows logarithmically with its number of writes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from seatpost.operators.keyed import BatchKeys, last_per_key, upsert_rows, anti_join
from seatpost.sources.files import FileSystemClient
from seatpost.sources.workspace import new_scratch_path, map_concurrently

# Number of folders in the same tier that are compacted into one.
FAN_IN = 8

_COMMIT_COLUMN = "commit_id"


@dataclass(frozen=True)
class Table:
    """The name, key and file layout of a stored table.

    ``partition_by`` creates one folder per value. ``cluster_by`` range-partitions and sorts the
    data so that lookups can skip files using their statistics. ``lookup_by`` clusters only where
    it helps most: on a full replace, and during compaction, where it defaults to the key.
    ``tidy`` is a compaction hook that may drop obsolete rows.
    """

    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()
    tidy: Callable[[DataFrame], DataFrame] = lambda rows: rows
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, rows: DataFrame) -> Write:
        """Overwrite the table with ``rows``."""
        return Write(self, "replace", rows)

    def append(self, rows: DataFrame) -> Write:
        """Append ``rows`` to the table."""
        return Write(self, "append", rows)

    def add_new(self, rows: DataFrame) -> Write:
        """Insert only ``rows`` with new keys (see ``Store.unseen``), so reruns are idempotent."""
        return Write(self, "add_new", rows)

    def upsert(self, rows: DataFrame) -> Write:
        """Insert ``rows``, replacing existing rows with the same key."""
        return Write(self, "upsert", rows)


class Write(NamedTuple):
    """A pending write to one table, applied by ``Store.commit``."""

    table: Table
    mode: Literal["replace", "append", "add_new", "upsert"]
    rows: DataFrame


class CommitMarker(NamedTuple):
    """A metadata value recorded with a version, such as the last applied log offset."""

    name: str
    value: int | float | str | None


class Store:
    """The tables under ``root`` as of the given version, or the latest by default.

    If ``root`` is omitted, a new path under the cluster's shared folder is used. Only one writer
    is supported at a time: a commit fails if another writer has committed since the store was
    opened. If a job's ``source`` folder is given, commits reference it for unmodified tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        version: int | None = None,
        source: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._files = FileSystemClient(spark, self.root)
        self.version = self._newest_version() if version is None else version
        self._tables: dict[str, dict] = {}
        self.marks: dict[str, int | float | str | None] = {}
        self.sources: list[str] = []
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
            self._tables = manifest["tables"]
            self.marks = manifest["marks"]
            self.sources = manifest.get("sources", [])
        if source:
            new_sources = [
                FileSystemClient(spark, source).qualified(source),
                *Store(spark, source).sources,
            ]
            self.sources = list(dict.fromkeys(new_sources + self.sources))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        return [self._folder(name, commit) for commit in self._tables[name]["commits"]]

    def read(
        self, name: str, prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows of a table.

        ``prefilter`` is applied before upserts are resolved, so it must filter on immutable
        columns only.
        """
        entry = self._tables[name]
        folders = self.folders(name)
        if not entry["upserted"]:
            return prefilter(self._scan(name, folders)).drop(_COMMIT_COLUMN)
        base_df, updates_df = (
            prefilter(self._scan(name, paths)) for paths in (folders[:1], folders[1:])
        )
        if len(folders) <= 2:
            return upsert_rows(base_df, updates_df, entry["key"]).drop(_COMMIT_COLUMN)
        # Unlike aggregating whole rows, row_number still allows column pruning.
        row_num = row_number().over(
            Window.partitionBy(*entry["key"]).orderBy(desc(_COMMIT_COLUMN))
        )
        latest_df = (
            updates_df.withColumn("_age", row_num).where(col("_age") == 1).drop("_age")
        )
        return (
            anti_join(base_df, updates_df, entry["key"])
            .unionByName(latest_df)
            .drop(_COMMIT_COLUMN)
        )

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in ``table``; ``rows`` should be cheap to read.

        The table's ``lookup_by``, or its key if unset, must start with an integer column.
        """
        if table.name not in self:
            return rows
        batch_keys = BatchKeys(rows, (table.lookup_by or table.key)[0])
        return anti_join(rows, self.read(table.name, batch_keys.narrow), table.key)

    def commit(self, *changes: Write | CommitMarker) -> None:
        """Write the tables concurrently, then publish them and the markers as one new version."""
        version = self.version + 1
        commit = f"{version:08d}-{uuid4().hex}"
        writes = {
            change.table.name: change for change in changes if isinstance(change, Write)
        }
        markers = self.marks | dict(
            change for change in changes if isinstance(change, CommitMarker)
        )
        entries = map_concurrently(
            self.spark, partial(self._write, commit=commit), writes.values()
        )
        tables = self._tables | dict(zip(writes, entries))
        manifest = json.dumps(
            {"tables": tables, "marks": markers, "sources": self.sources}
        )
        self._files.create_text(self._version_file(version), manifest)
        self.version, self._tables, self.marks = version, tables, markers

    def _write(self, write: Write, commit: str) -> dict:
        """Write one table's files and return its manifest entry."""
        table, mode, rows = write
        previous_entry = self._tables.get(table.name, {})
        previous_commits = (
            [] if mode == "replace" else previous_entry.get("commits", [])
        )
        write_count = (
            previous_entry.get("writes", len(previous_commits)) + 1
            if previous_commits
            else 1
        )
        sort_columns = table.cluster_by or (
            table.lookup_by if mode == "replace" else ()
        )
        if mode == "add_new":
            rows = self.unseen(table, rows)
        if num_to_compact := _count_folders_to_compact(write_count):
            rows = self._merged(write._replace(rows=rows), num_to_compact)
            previous_commits = previous_commits[:-num_to_compact]
            sort_columns = sort_columns or table.lookup_by or table.key
        if sort_columns:
            sort_columns = (*table.partition_by, *sort_columns)
            rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        writer = rows.write.format(table.format).options(**table.options)
        writer.partitionBy(*table.partition_by).save(self._folder(table.name, commit))
        return {
            "schema": rows.schema.jsonValue(),
            "key": list(table.key),
            "format": table.format,
            "options": dict(table.options),
            "upserted": bool(previous_commits)
            and (mode == "upsert" or previous_entry["upserted"]),
            "commits": [*previous_commits, commit],
            "writes": write_count,
        }

    def _merged(self, write: Write, num_folders: int) -> DataFrame:
        """Merge a write's rows with the table's latest ``num_folders`` folders for compaction."""
        table, mode, rows = write
        existing_df = self._scan(table.name, self.folders(table.name)[-num_folders:])
        if mode == "upsert" or self._tables[table.name]["upserted"]:
            existing_df = anti_join(
                last_per_key(existing_df, table.key, [_COMMIT_COLUMN]), rows, table.key
            )
        return table.tidy(rows.unionByName(existing_df.drop(_COMMIT_COLUMN)))

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        entry = self._tables[name]
        schema = StructType.fromJson(entry["schema"]).add(_COMMIT_COLUMN, "string")
        reader = (
            self.spark.read.schema(schema)
            .format(entry["format"])
            .options(**entry["options"])
        )
        return reader.load(folders, basePath=f"{self.root}/{name}").select(
            *schema.names
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on consecutive version numbers."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"

    def _folder(self, name: str, commit: str) -> str:
        return f"{self.root}/{name}/{_COMMIT_COLUMN}={commit}"


def _count_folders_to_compact(writes: int) -> int:
    """Return how many folders to compact, using base-``FAN_IN`` tiers to limit write amplification."""
    return (
        0
        if writes % FAN_IN
        else FAN_IN - 1 + _count_folders_to_compact(writes // FAN_IN)
    )
