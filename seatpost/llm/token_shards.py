"""Store a tokenized corpus in Re-Pair compressed shards, with random access to each document.

A shard folder holds two Parquet tables. ``shards`` has one row per shard: its grammar (see
``grammar.Grammar``) and an index of its documents. Each task writes one *part*, a range partition
of ``doc_id``; ``parts`` records each part's starting token offset in the corpus.
"""

import zlib
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    crc32,
    sort_array,
    spark_partition_id,
    struct,
)

from seatpost.llm.arrays import (
    Texts,
    to_binary_array,
    lengths_to_offsets,
    split_batches,
)
from seatpost.llm.grammar import Grammar
from seatpost.llm.runtime import Batches, select_id_and_text, map_batches
from seatpost.llm.tokens import Encoder

# A shard index entry: the span of one document within one shard.
_DOC_SPAN_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "skipped": pa.int64(),
        "length": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "position": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
    }
    | {"stretches": pa.list_(_DOC_SPAN_TYPE)}
    | {field.name: pa.binary() for field in fields(Grammar)}
)
_DECODED_SCHEMA = pa.schema(
    [*_DOC_SPAN_TYPE, ("start", pa.int64()), ("ids", pa.binary())]
)


def write_shards(
    docs: DataFrame, encoder: Encoder, folder: str, shard_tokens: int = 1 << 19
) -> None:
    """Tokenize each text and write the token ids to a new ``folder``, sorted by ``doc_id``.

    A null or empty text encodes to just the end token. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by the CRC-32 of their text. A shard holds at most
    ``shard_tokens`` tokens, so a document may span shards. Empty input produces a folder with no
    shards.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shards(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        position = 0
        for batch in split_batches(batches, 4 << 20):
            ids, offsets = broadcast_encoder.value.encode(Texts.of(batch["text"]))
            for start, stop in _shard_spans(offsets, shard_tokens):
                shard = {"part": partition_id, "position": position + start}
                shard |= _build_shard_index(batch["doc_id"], offsets, start, stop)
                shard |= Grammar.of(ids[start:stop]).to_columns()
                yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
            position += len(ids)

    shards = map_batches(_range_partition_docs(docs), encode_shards, _SHARD_SCHEMA)
    writer = shards.write.option("parquet.block.size", 8 << 20)
    writer.option("parquet.enable.dictionary", False).parquet(f"{folder}/shards")

    shard_end = aggregate("stretches.length", col("position"), lambda acc, x: acc + x)
    part_sizes = (
        spark.read.parquet(f"{folder}/shards").groupBy("part").agg(F.max(shard_end))
    )
    part_ids, token_counts = (
        np.array(sorted(part_sizes.collect()), np.int64).reshape(-1, 2).T
    )
    starts = pa.table(
        {
            "part": part_ids.astype(np.int32),
            "part_start": lengths_to_offsets(token_counts)[:-1],
        }
    )
    spark.createDataFrame(starts).coalesce(1).write.parquet(f"{folder}/parts")


def _range_partition_docs(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents, spreading skewed ids or rows across partitions."""
    sort_cols = ["doc_id", "checksum"]
    tie_breakers = {"checksum": crc32("text"), "origin": spark_partition_id()}
    partitioned = (
        select_id_and_text(docs)
        .withColumns(tie_breakers)
        .repartitionByRange(*sort_cols, "origin")
    )
    return partitioned.sortWithinPartitions(*sort_cols, "text").drop(*tie_breakers)


def _shard_spans(offsets: np.ndarray, shard_tokens: int) -> Iterator[tuple[int, int]]:
    """Yield each shard's (start, stop) offsets, splitting only documents larger than a shard."""
    start = 0
    while start < offsets[-1]:
        boundary = offsets[np.searchsorted(offsets, start + shard_tokens, "right") - 1]
        stop = int(boundary) if boundary > start else start + shard_tokens
        yield start, stop
        start = stop


def _build_shard_index(
    doc_ids: pa.Array, offsets: np.ndarray, start: int, stop: int
) -> dict:
    first = np.searchsorted(offsets, start, "right") - 1
    end = np.searchsorted(offsets, stop)
    doc_ids = doc_ids[first:end]
    doc_offsets = offsets[first : end + 1]
    clipped = np.clip(doc_offsets, start, stop)
    columns = [
        doc_ids,
        (clipped - doc_offsets)[:-1],
        np.diff(clipped),
        np.diff(doc_offsets),
    ]
    id_range = pc.min_max(doc_ids).as_py()
    return {
        "min_doc_id": id_range["min"],
        "max_doc_id": id_range["max"],
        "stretches": pa.StructArray.from_arrays(
            columns, fields=list(_DOC_SPAN_TYPE)
        ).to_pylist(),
    }


def read_shards(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode all documents, or only those in an inclusive range of ``doc_id``.

    ``start`` is the document's token offset in the corpus and ``n_tokens`` is its token count.
    ``ids`` holds ``length`` token ids as little-endian 32-bit integers, starting at offset
    ``skipped`` within the document. Only documents longer than a shard produce multiple rows.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    if doc_id_range:
        low, high = doc_id_range
        shards = shards.where((col("max_doc_id") >= low) & (col("min_doc_id") <= high))

    def decode_shards(batches: Batches) -> Batches:
        for batch in batches:
            for row in range(len(batch)):
                yield _decode_shard(batch.slice(row, 1), doc_id_range)

    # ``parts`` has one row per write task, so it is small enough to broadcast.
    shards_with_offsets = shards.join(
        broadcast(spark.read.parquet(f"{folder}/parts")), "part"
    )
    return map_batches(shards_with_offsets, decode_shards, _DECODED_SCHEMA)


def _decode_shard(
    row: pa.RecordBatch, doc_id_range: tuple[int, int] | None
) -> pa.RecordBatch:
    spans, (shard,) = (
        row["stretches"].flatten(),
        row.drop_columns("stretches").to_pylist(),
    )
    offsets = lengths_to_offsets(spans.field("length").to_numpy())
    if doc_id_range:
        doc_ids = spans.field("doc_id")
        non_null_ids = doc_ids.drop_null().to_numpy()
        first = doc_ids.null_count + np.searchsorted(non_null_ids, doc_id_range[0])
        end = doc_ids.null_count + np.searchsorted(
            non_null_ids, doc_id_range[1], "right"
        )
        spans = spans[first:end]
        offsets = offsets[first : max(first, end) + 1]
    ids = Grammar.from_columns(shard).decode(offsets[0], offsets[-1])
    corpus_offsets = shard["part_start"] + shard["position"] + offsets[:-1]
    doc_starts = corpus_offsets - spans.field("skipped").to_numpy()
    columns = [
        *spans.flatten(),
        doc_starts,
        to_binary_array(ids, 4 * (offsets - offsets[0])),
    ]
    return pa.record_batch(columns, _DECODED_SCHEMA)


def document_digests(decoded: DataFrame) -> DataFrame:
    """Return each document's offset, token count and token CRC-32 from ``read_shards`` output."""
    schema = pa.schema(
        dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
    )

    def combine_checksums(batches: Batches) -> Batches:
        for batch in batches:
            digests = pa.array(
                map(_combine_crc32, batch["stretches"].to_pylist()), pa.int64()
            )
            yield pa.record_batch([*batch.columns[:3], digests], schema)

    by_doc = decoded.withColumn("crc", crc32("ids")).groupBy(
        "doc_id", "start", "n_tokens"
    )
    spans = sort_array(collect_list(struct("skipped", "length", "crc")))
    return map_batches(by_doc.agg(spans.alias("stretches")), combine_checksums, schema)


def _combine_crc32(stretches: list[dict]) -> int:
    """Combine the CRC-32 values of consecutive spans into that of their concatenation.

    CRC is affine, so each later span can be replaced with zeros and corrected using its own CRC.
    """
    crc = stretches[0]["crc"]
    for span in stretches[1:]:
        zeros = bytes(4 * span["length"])
        crc = zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) ^ span["crc"]
    return crc
