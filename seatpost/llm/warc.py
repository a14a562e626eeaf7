"""Read and write indexed web archives (WARC).

Writing produces ``archives/*.warc.gz`` and a Parquet ``index`` with the file, offset, length, URL
and digest of each record. Reading takes any subset of index rows and fetches only their byte
ranges, coalescing nearby ranges into one request. The index is the source of truth for a
collection: each task attempt writes uniquely named files, and Spark commits the index rows of only
one attempt.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, sha2, struct, unhex, when

from seatpost.llm.arrays import split_batches
from seatpost.llm.runtime import (
    Batches,
    resolve_filesystem,
    map_batches,
    repartition_small_input,
    stored,
    text_bytes,
)
from seatpost.llm.warc_records import (
    PageMetadata,
    decode_record,
    encode_record,
    payload_digest,
)
from seatpost.operators.keyed import lookup_join, get_shuffle_parallelism
from seatpost.sources.files import FileSystemClient

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def _mark_duplicate_payloads(pages: DataFrame) -> DataFrame:
    """Set ``original`` on each duplicate page to the first page with the same payload."""
    hashed = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        text_bytes("html"),
    ).withColumn("identity", unhex(sha2("text", 256)))
    groups = hashed.groupBy("identity").agg(
        F.min("page").alias("first"), count("*").alias("n")
    )
    duplicates = stored(groups.where("n > 1").drop("n"))
    original = when(col("first") != col("page"), col("first")).alias("original")
    return lookup_join(
        repartition_small_input(hashed), duplicates, ["identity"]
    ).select("page", "text", original)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime = EPOCH,
    file_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads,
    the smallest ``page_id`` gets a response record and the rest get revisit records. Null ids sort
    first, the URL breaks ties, and exact duplicate rows produce identical records. Empty input
    produces an empty index. Files roll over once they reach ``file_bytes``; ``gzip_level`` sets
    the compression level.
    """
    archives_uri = FileSystemClient(pages.sparkSession, folder).qualified(
        f"{folder}/archives"
    )
    date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_records(batches: Batches) -> Iterator[dict]:
        filename, offset = None, file_bytes
        for batch in split_batches(batches):
            for row in batch.to_pylist():
                if offset >= file_bytes:
                    filename, offset = f"{uuid4().hex}.warc.gz", 0
                page = PageMetadata(**row["page"])
                digest = payload_digest(row["text"])
                original = row["original"] and PageMetadata(**row["original"])
                member = encode_record(
                    page, row["text"], digest, original, date, gzip_level
                )
                record_type = "revisit" if original else "response"
                entry = (
                    page.page_id,
                    page.uri,
                    digest,
                    record_type,
                    filename,
                    offset,
                    len(member),
                )
                yield dict(zip(_INDEX_SCHEMA.names, entry), member=member)
                offset += len(member)

    def write_partition(batches: Batches) -> Batches:
        fs, path = resolve_filesystem(archives_uri)
        for filename, entries in groupby(encode_records(batches), itemgetter("file")):
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{filename}", None, 1 << 20) as file:
                index = []
                for entry in entries:
                    file.write(entry.pop("member"))
                    index.append(entry)
                    if len(index) == 10_000:
                        yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)
                        index = []
            yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)

    map_batches(
        _mark_duplicate_payloads(pages), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``write_archives`` index, one row per record. Filter or join to select records."""
    return spark.read.parquet(f"{folder}/index")


def coalesce_ranges(
    spans: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) spans into reads with gaps of at most ``max_gap`` bytes.

    Neither a read nor the sum of its spans exceeds ``max_read``, unless a single span does.
    """
    group, total_bytes = [], 0
    for start, end in spans:
        total_bytes += end - start
        if group and (
            start - group[-1][1] > max_gap
            or max(total_bytes, end - group[0][0]) > max_read
        ):
            yield group
            group, total_bytes = [], end - start
        group.append((start, end))
    if group:
        yield group


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 2 << 20
) -> DataFrame:
    """Fetch, parse and verify the record for each row in ``index_rows``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload even for a revisit record,
    whose ``payload`` is null and whose ``refers_to`` is the ``page_id`` of the response record.
    """
    archives_uri = FileSystemClient(index_rows.sparkSession, folder).qualified(
        f"{folder}/archives"
    )

    def fetch_records(batches: Batches) -> Batches:
        fs, path = resolve_filesystem(archives_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for filename, entries in groupby(rows, itemgetter(0)):
            spans = ((offset, offset + length) for _, offset, length in entries)
            with fs.open_input_file(f"{path}/{filename}") as file:
                for group in coalesce_ranges(spans, max_gap, max_read):
                    read_start = group[0][0]
                    data = file.read_at(group[-1][1] - read_start, read_start)
                    members = (
                        data[start - read_start : end - read_start]
                        for start, end in group
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(decode_record, members)), _RECORD_SCHEMA
                    )

    offset_bucket = floor(col("offset") / (4 * max_read))
    ranges = index_rows.select("file", "offset", "length")
    ranges = ranges.repartition(
        get_shuffle_parallelism(index_rows), "file", offset_bucket
    )
    return map_batches(
        ranges.sortWithinPartitions("file", "offset"), fetch_records, _RECORD_SCHEMA
    )
