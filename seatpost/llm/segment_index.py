"""Candidate generation for the partition-based similarity join; see ``segments``."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    inline,
    length,
    lit,
    struct,
    when,
)

from seatpost.llm.arrays import (
    Texts,
    to_binary_array,
    mix64,
    offsets_to_parent_indices,
    split_batches,
    concat_ranges,
    run_offsets,
)
from seatpost.llm.runtime import (
    Batches,
    broadcast_if_small,
    map_batches,
    repartition_small_input,
    stored,
)
from seatpost.llm.segments import SimilarityConfig
from seatpost.operators.keyed import lookup_join, get_shuffle_parallelism
from seatpost.session import overridden

# Target input text size per bucket, and the number of subsets a task buffers before flushing.
_TEXT_BYTES_PER_BUCKET = 10 << 20
_SUBSETS_PER_MESSAGE = 1 << 19

# Task limit, unless the session's shuffle parallelism is higher. Past the limit, tasks process
# multiple buckets.
_PLENTY_OF_TASKS = 2000

# ``_bucket_subsets`` assigns duplicate subsets to buckets based on row order. If a retried task
# buckets them differently, all downstream tasks must rerun, or a subset could go uncounted.
_SHUFFLE_CHECKSUM_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}

_SUBSET_DTYPE = np.dtype(
    [
        ("signature", "u8"),
        ("doc_id", "i8"),
        ("segments", "i4"),
        ("reach", "i4"),
        ("shared", "?"),
    ]
)
_MESSAGE_SCHEMA = pa.schema({"bucket": pa.int32(), "subsets": pa.binary()})
_OWNER_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "segments": pa.int32(), "reach": pa.int32()}
)
_POSTING_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "size": pa.int64(), "spare": pa.int64()}
    | {"at_home": pa.bool_(), "deletion": pa.bool_()}
    | {"segment": pa.int64(), "signature": pa.int64()}
)


def _find_duplicate_signatures(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two index arrays that pair up equal signatures.

    The second array covers all but one occurrence of each signature.
    """
    order = np.argsort(signatures)
    sorted_signatures = signatures[order]
    matches = np.flatnonzero(sorted_signatures[1:] == sorted_signatures[:-1])
    return order[matches], order[matches + 1]


def _buffer_subsets(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk.tobytes()
        if len(buffer) >= _SUBSETS_PER_MESSAGE * _SUBSET_DTYPE.itemsize:
            yield np.frombuffer(buffer, _SUBSET_DTYPE)
            buffer = bytearray()
    yield np.frombuffer(buffer, _SUBSET_DTYPE)


def _bucket_subsets(subsets: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Bucket subsets by signature and serialize them into one message per bucket.

    Duplicates within the batch are already known to be shared. All but one occurrence get a
    salted signature, so that frequent signatures do not skew the buckets.
    """
    matched_indices, duplicate_indices = _find_duplicate_signatures(
        subsets["signature"].copy()
    )
    subsets["shared"][matched_indices] = subsets["shared"][duplicate_indices] = True
    subsets["signature"][duplicate_indices] = mix64(
        subsets["signature"][duplicate_indices] + duplicate_indices.view(np.uint64)
    )
    bucket_ids = (subsets["signature"] % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    payloads = to_binary_array(
        subsets.take(order).view(np.uint8), offsets * _SUBSET_DTYPE.itemsize
    )
    return pa.record_batch(
        [bucket_ids[order[offsets[:-1]]].astype(np.int32), payloads], _MESSAGE_SCHEMA
    )


def _find_shared_subset_owners(batches: Batches) -> Batches:
    """Yield the document of each shared subset, per bucket. Input must be sorted by bucket."""
    messages = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, bucket_messages in groupby(messages, itemgetter(0)):
        subsets = np.frombuffer(
            b"".join(payload for _, payload in bucket_messages), _SUBSET_DTYPE
        )
        is_shared = subsets["shared"].copy()
        is_shared[
            np.concatenate(_find_duplicate_signatures(subsets["signature"].copy()))
        ] = True
        yield pa.record_batch(
            [subsets[name][is_shared] for name in _OWNER_SCHEMA.names], _OWNER_SCHEMA
        )


def find_candidate_docs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``doc_id`` of each text that may have a near-duplicate.

    Each subset unique to a text adds at least one to its distance from every other text. A text
    with more unique subsets than its maximum distance (``reach``) can be pruned before indexing.
    """
    total_bytes = texts.agg(F.sum(length("text") + 16)).first()[0] or 0
    n_buckets = (
        max(
            total_bytes // _TEXT_BYTES_PER_BUCKET,
            min(total_bytes >> 20, get_shuffle_parallelism(texts)),
        )
        + 1
    )
    n_partitions = min(n_buckets, max(get_shuffle_parallelism(texts), _PLENTY_OF_TASKS))

    def extract_subsets(batch: pa.RecordBatch) -> np.ndarray:
        segmented = similarity.split(Texts.of(batch["text"]))
        owners = np.zeros(len(segmented.row), _SUBSET_DTYPE)
        owners["doc_id"] = batch["doc_id"].to_numpy()[segmented.row]
        owners["segments"], owners["reach"] = (
            np.diff(segmented.offsets),
            segmented.reach,
        )
        subsets = np.repeat(owners, owners["segments"])
        subsets["signature"] = segmented.signatures
        return subsets

    def emit_messages(batches: Batches) -> Batches:
        return (
            _bucket_subsets(chunk, n_buckets)
            for chunk in _buffer_subsets(map(extract_subsets, split_batches(batches)))
        )

    messages = map_batches(
        repartition_small_input(texts), emit_messages, _MESSAGE_SCHEMA
    ).repartitionById(n_partitions, "bucket")
    owners = map_batches(
        messages.sortWithinPartitions("bucket"),
        _find_shared_subset_owners,
        _OWNER_SCHEMA,
    )
    unique_counts = owners.groupBy(_OWNER_SCHEMA.names).agg(
        (col("segments") - count("*")).alias("private")
    )
    with overridden(texts.sparkSession, _SHUFFLE_CHECKSUM_RETRY_CONF):
        return stored(
            unique_counts.where("private <= reach").select("doc_id").distinct()
        )


def _build_postings(
    sets: DataFrame, similarity: SimilarityConfig, deletions: bool
) -> DataFrame:
    """Build a posting per subset and, if ``deletions`` is set, per single-shingle deletion."""

    def emit_postings(batches: Batches) -> Batches:
        for batch in split_batches(batches, 1 << 18):
            segmented = similarity.split(Texts.of(batch["text"]))
            n_segments = np.diff(segmented.offsets)
            signatures = segmented.signatures
            subsets = np.arange(len(signatures))
            if deletions:
                subsets = np.append(subsets, segmented.subset_of)
                signatures = np.append(
                    signatures, signatures[segmented.subset_of] - segmented.terms
                )
            parent_indices = offsets_to_parent_indices(segmented.offsets)[subsets]
            spare_levels = 2 * n_segments - (segmented.reach_down + 1)
            columns = [
                batch["set_id"].take(segmented.row[parent_indices]),
                *(
                    values[parent_indices]
                    for values in (segmented.size, spare_levels, segmented.at_home)
                ),
                np.arange(len(subsets)) >= len(segmented.signatures),
                concat_ranges(0, n_segments)[subsets],
                signatures.view(np.int64),
            ]
            yield pa.record_batch(columns, _POSTING_SCHEMA)

    return map_batches(sets.select("set_id", "text"), emit_postings, _POSTING_SCHEMA)


def _prefer_shuffled_hash_joins(spark: SparkSession) -> AbstractContextManager:
    """Avoid sorts by using a hash join when all build-side partitions fit the advisory size."""
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    return overridden(
        spark,
        {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size},
    )


def _list_id(is_deletion_list: Column) -> Column:
    return when(is_deletion_list, bitwise_not("signature")).otherwise(col("signature"))


def _select_probe_lists(postings: DataFrame) -> DataFrame:
    """Select the posting lists each set must probe to find all matches of equal or smaller size.

    Probing a segment at level 1 finds equal subsets, and level 2 also finds subsets with one
    shingle added or removed. A set missed at level ``v`` differs by at least ``v`` in that
    segment, so no match is missed if the levels sum to more than the maximum allowed distance.
    The ``spare`` levels beyond that are used to skip the longest lists.
    """
    is_deletion = col("deletion")
    in_own_band = col("at_home")
    deletions_by_signature = postings.where(is_deletion & in_own_band).groupBy(
        "signature"
    )
    postings = lookup_join(
        postings,
        deletions_by_signature.agg(count("*").alias("n_larger")),
        ["signature"],
    )
    n_equal = col("n_equal") - (in_own_band & ~is_deletion).cast("int")
    n_larger = coalesce("n_larger", lit(0))

    def build_probe(level: int, is_deletion_list: bool, cost: Column) -> Column:
        list_id = _list_id(lit(is_deletion_list))
        return struct(
            lit(level).alias("level"), list_id.alias("list_id"), cost.alias("cost")
        )

    subset_probes = array(
        build_probe(1, False, n_equal), build_probe(2, True, n_larger)
    )
    probes = when(is_deletion, array(build_probe(2, False, n_equal))).otherwise(
        subset_probes
    )
    subset_cols = ["set_id", "size", "at_home", "spare", "segment"]
    matched_postings = postings.where(
        n_equal + when(is_deletion, 0).otherwise(n_larger) > 0
    )
    candidate_probes = matched_postings.repartition("set_id").select(
        *subset_cols, inline(probes)
    )

    segment_window = Window.partitionBy("set_id", "at_home", "segment").orderBy("level")
    by_cost_desc = [desc("price"), "segment", desc("level")]
    rank = dense_rank().over(
        Window.partitionBy("set_id", "at_home").orderBy(*by_cost_desc)
    )
    ranked = candidate_probes.withColumn(
        "price", F.sum("cost").over(segment_window)
    ).withColumn("rank", rank)
    return ranked.where("rank > spare AND cost > 0").select("list_id", "set_id", "size")


def build_inverted_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index ``sets`` (``set_id``, ``text``) and return the posting lists with their probes.

    Each row is a set that either probes list ``list_id`` (``reads`` is true) or is indexed in it.
    For any similar pair, a set of equal or greater size probes a list containing the other.
    """
    # Prune again: a text that only shared subsets with its exact duplicates has no match now
    # that they are deduplicated into one set.
    candidate_ids = find_candidate_docs(
        sets.select(col("set_id").alias("doc_id"), "text"), similarity
    )
    sets = lookup_join(
        repartition_small_input(sets),
        broadcast_if_small(candidate_ids.toDF("set_id")),
        ["set_id"],
        "left_semi",
    )
    signature_counts = _build_postings(sets, similarity, deletions=False).groupBy(
        "signature"
    )
    signature_counts = signature_counts.agg(count_if("at_home").alias("n_equal"))
    all_postings = _build_postings(sets, similarity, deletions=True)
    with _prefer_shuffled_hash_joins(sets.sparkSession):
        postings = stored(
            lookup_join(all_postings, signature_counts, ["signature"], "inner")
        )

    probes = stored(_select_probe_lists(postings))
    indexed = postings.where("at_home").withColumn("list_id", _list_id(col("deletion")))
    indexed = lookup_join(
        indexed, probes.select("list_id").distinct(), ["list_id"], "left_semi"
    )
    indexed = stored(indexed.select(*probes.columns)).withColumn("reads", lit(False))
    return indexed.unionByName(probes.withColumn("reads", lit(True)))
