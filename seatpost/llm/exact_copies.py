"""Find exact duplicate texts with a two-pass Bloom filter, so unique rows are never shuffled.

The first pass builds two blocked Bloom filters over the text hashes: one for bits set at least
once and one for bits set at least twice. The second pass probes the latter for each row. Rows that
miss are unique and skip the shuffle; only the remaining candidates are grouped by full SHA-256.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    xxhash64,
)

from seatpost.llm.arrays import to_binary_array, mix64, run_offsets
from seatpost.llm.runtime import Batches, select_id_and_text, map_batches, stored
from seatpost.operators.keyed import lookup_join, get_shuffle_parallelism

# Equivalent DuckDB query, which groups all rows without prefiltering.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

_BITS_PER_HASH = 5

# One 64-bit word from each filter, with its index. Tasks emit only the words they updated.
_FILTER_WORD_DTYPE = np.dtype([("index", "<u4"), ("once", "<u8"), ("twice", "<u8")])
_SLICE_SCHEMA = pa.schema({"slice": pa.int64(), "words": pa.binary()})


def _probe_masks(hashes: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter word index and bit mask for each hash."""
    hashes = hashes.to_numpy().view(np.uint64)
    mixed = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for probe in range(_BITS_PER_HASH):
        masks |= np.uint64(1) << ((mixed >> np.uint64(6 * probe)) & np.uint64(63))
    return (hashes % np.uint64(n_words)).astype(np.int64), masks


def _build_partial_filter(hashes: pa.Array, n_words: int) -> np.ndarray:
    index, masks = _probe_masks(hashes, n_words)
    order = np.argsort(index)
    index, masks = index[order], masks[order]
    starts = run_offsets(index)[:-1]
    bit_counts = np.add.reduceat(
        np.unpackbits(masks.view(np.uint8)).reshape(-1, 64), starts, dtype="i4"
    )
    words = np.empty(len(starts), _FILTER_WORD_DTYPE)
    words["index"] = index[starts]
    words["once"], words["twice"] = (
        np.packbits(bit_counts >= n).view(np.uint64) for n in (1, 2)
    )
    return words


def build_duplicate_filter(hashed_df: DataFrame, n_words: int) -> np.ndarray:
    """Build a Bloom filter of the bits set by two or more ``hash`` values, merging it in slices."""
    words_per_slice = min(n_words // get_shuffle_parallelism(hashed_df) + 1, 1 << 18)

    def build_partial_filters(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            words = _build_partial_filter(batch["hash"], n_words)
            slice_ids = words["index"].astype(np.int64) // words_per_slice
            offsets = run_offsets(slice_ids)
            payload = to_binary_array(
                words.tobytes(), offsets * _FILTER_WORD_DTYPE.itemsize
            )
            yield pa.record_batch([slice_ids[offsets[:-1]], payload], _SLICE_SCHEMA)

    def merge_partial_filters(batches: Batches) -> Batches:
        filters = defaultdict(lambda: np.zeros((2, words_per_slice), np.uint64))
        for batch in batches:
            for slice_id, payload in zip(*batch.to_pydict().values()):
                (seen_once, seen_twice), words = filters[slice_id], np.frombuffer(
                    payload, _FILTER_WORD_DTYPE
                )
                index = words["index"] % words_per_slice
                seen_twice[index] |= words["twice"] | (seen_once[index] & words["once"])
                seen_once[index] |= words["once"]
        for slice_id, (_, seen_twice) in filters.items():
            yield pa.record_batch([[slice_id], [seen_twice.tobytes()]], _SLICE_SCHEMA)

    partials_df = map_batches(
        hashed_df.select("hash"), build_partial_filters, _SLICE_SCHEMA
    ).repartition("slice")
    merged_filter = np.zeros(
        (n_words // words_per_slice + 1, words_per_slice), np.uint64
    )
    for slice_id, payload in map_batches(
        partials_df, merge_partial_filters, _SLICE_SCHEMA
    ).collect():
        merged_filter[slice_id] = np.frombuffer(payload, np.uint64)
    return merged_filter.ravel()[:n_words]


def may_be_duplicate(hashes: pa.Array, duplicate_filter: np.ndarray) -> np.ndarray:
    """Test each hash against a ``build_duplicate_filter`` result, with no false negatives."""
    index, masks = _probe_masks(hashes, len(duplicate_filter))
    return (duplicate_filter[index] & masks) == masks


def mark_exact_duplicates(
    docs: DataFrame, bits_per_row: int = 12, max_filter_bytes: int = 256 << 20
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Exactly one row is kept per distinct text: the one with the largest ``doc_id``, even if that id
    is duplicated. Null ids sort lowest, and null text is treated as empty. Empty input returns no
    rows. The Bloom filter is broadcast and capped at ``max_filter_bytes``; a corpus too large for
    it sends more rows to the exact comparison, but the result is the same.
    """
    hashed_df = stored(
        select_id_and_text(docs).select(
            "doc_id",
            sha2("text", 256).alias("text_sha256"),
            xxhash64("text").alias("hash"),
            monotonically_increasing_id().alias("row"),
        )
    )
    n_words = max(1, min(hashed_df.count() * bits_per_row // 64, max_filter_bytes // 8))
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(hashed_df, n_words)
    )

    @arrow_udf("boolean")
    def is_candidate(hashes: pa.Array) -> pa.Array:
        return pa.array(may_be_duplicate(hashes, broadcast_filter.value))

    row_identity = struct("doc_id", "row")
    candidates_df = hashed_df.where(is_candidate("hash"))
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(row_identity).alias("keeper"), count("*").alias("group_size")
    )
    unique_df = hashed_df.where(~is_candidate("hash"))
    unique_df = unique_df.withColumns(
        {"keeper": row_identity, "group_size": lit(1).cast("long")}
    )
    return unique_df.unionByName(
        lookup_join(candidates_df, groups_df, ["text_sha256"])
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper.row") == col("row")).alias("kept"),
        "text_sha256",
    )
