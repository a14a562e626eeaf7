"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

``segment_index`` generates candidates by the pigeonhole principle, so there are no false
negatives, and ``tiles`` verifies them against the actual words. Large workloads are verified in
rounds. Each round skips pairs that earlier links already connect, which avoids an all-pairs
comparison within large groups of duplicates.
"""

import logging
from string import whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from seatpost.llm import tiles
from seatpost.llm.arrays import Texts, split_batches
from seatpost.llm.runtime import (
    ROW_KEY,
    Batches,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    row_key,
    repartition_small_input,
    stored,
    text_bytes,
    join_findings,
    drop_rejected_rows,
)
from seatpost.llm.segment_index import build_inverted_index, find_candidate_docs
from seatpost.llm.segments import SimilarityConfig
from seatpost.operators.components import connected_components, apply_component_labels
from seatpost.operators.keyed import lookup_join, union_by_name

# Budget for the first round: the average number of tiles each index entry may be replicated to.
_TILES_PER_ENTRY = 8

_SHINGLE_COUNT_SCHEMA = pa.schema(dict.fromkeys([*ROW_KEY, "n_shingles"], pa.int64()))

_log = logging.getLogger(__name__)


class _Index(NamedTuple):
    """Candidate documents, their distinct texts, and the inverted index over those texts."""

    members: DataFrame
    sets: DataFrame
    lists: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, similarity: SimilarityConfig) -> "_Index":
        texts = select_id_and_text(docs).where(col("doc_id").isNotNull())
        candidate_ids = broadcast_if_small(find_candidate_docs(texts, similarity))
        digest = unhex(sha2("text", 256)).alias("digest")
        has_words = ltrim(col("text").cast("string"), lit(whitespace)) != ""
        candidates = lookup_join(
            texts.where(has_words), candidate_ids, ["doc_id"], "left_semi"
        )
        candidates = stored(candidates.select(*row_key(), digest, "text"))
        sets = candidates.groupBy("digest", "text_hash", "text").agg(
            F.min("doc_id").alias("first_id")
        )
        sets = stored(sets.withColumn("set_id", monotonically_increasing_id()))
        members = lookup_join(
            candidates.drop("text"), sets.select("digest", "set_id"), ["digest"]
        )
        return cls(members, sets, build_inverted_index(sets, similarity))

    def clusters(self) -> DataFrame:
        """Assign an initial ``group`` and ``cluster`` to each set that shares a posting list.

        Each set starts in its own group. Its cluster is the smallest ``set_id`` on its lists.
        """
        min_set_ids = self.lists.groupBy("list_id").agg(F.min("set_id").alias("least"))
        by_set = lookup_join(self.lists, min_set_ids, ["list_id"]).groupBy(
            "set_id", "size"
        )
        return stored(
            by_set.agg(F.min("least").alias("cluster"), F.min("set_id").alias("group"))
        )

    def entries(self, clusters: DataFrame) -> DataFrame:
        """Join each row of ``lists`` to the ``group`` and ``block`` of its set."""
        blocks = stored(
            tiles.assign_blocks(clusters).select("set_id", "group", "block")
        )
        return lookup_join(self.lists, broadcast_if_small(blocks), ["set_id"])


def _find_set_components(index: _Index, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected components of the set similarity graph.

    Each round processes as many probes as its budget allows. The budget quadruples after each
    round until all probes have been processed.
    """
    clusters, links = index.clusters(), []
    budget = _TILES_PER_ENTRY * index.lists.count()
    processed_fraction = 0.0
    while True:
        entries = index.entries(clusters).where(
            ~col("reads") | (tiles.turn() >= processed_fraction)
        )
        block_counts = stored(tiles.count_block_entries(entries))
        workload = tiles.workload(block_counts)
        if is_partial := workload > budget:
            processed_fraction += (1 - processed_fraction) * budget / workload
            entries = entries.where(~col("reads") | (tiles.turn() < processed_fraction))
            block_counts = stored(tiles.count_block_entries(entries))
        _log.info("a wave takes up to %d of %d entries in tiles", budget, workload)
        links.append(
            tiles.find_verified_links(
                entries, block_counts, index.sets, similarity, spanning=True
            )
        )
        components = connected_components(union_by_name(*links))
        if not is_partial:
            return components
        clusters = _reassign_large_components(clusters, components)
        budget = 4 * budget


def _reassign_large_components(clusters: DataFrame, components: DataFrame) -> DataFrame:
    """Move each multi-block group to its own cluster, so its blocks are never compared pairwise."""
    clusters = apply_component_labels(clusters, "set_id", components, "group")
    groups = clusters.groupBy("group").agg((tiles.n_blocks() > 1).alias("is_large"))
    cluster = when(col("is_large"), bitwise_not("group")).otherwise(col("cluster"))
    clusters = lookup_join(clusters, groups, ["group"]).withColumn("cluster", cluster)
    return stored(clusters.drop("is_large"))


def _find_document_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component_id`` and ``n_rows`` for each candidate duplicate's ``ROW_KEY``.

    ``leads`` flags the representative of each group, which is its smallest key.
    """
    index = _Index.of(docs, similarity)
    components = broadcast_if_small(_find_set_components(index, similarity))
    members = apply_component_labels(index.members, "set_id", components, "group")
    key, leader = struct(*ROW_KEY), col("leader")
    set_keys = index.sets.select("set_id", col("first_id").alias("doc_id"), "text_hash")
    keys_by_group = apply_component_labels(
        set_keys, "set_id", components, "group"
    ).groupBy("group")
    with_leader = lookup_join(
        members, keys_by_group.agg(F.min(key).alias("leader")), ["group"]
    )
    component_cols = leader["doc_id"].alias("component_id"), (leader == key).alias(
        "leads"
    )
    return stored(
        with_leader.groupBy(*ROW_KEY, *component_cols).agg(count("*").alias("n_rows"))
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for all similar, non-identical text pairs.

    Each text is identified by its smallest ``doc_id``, and ``left_id <= right_id``. The output
    is quadratic in group size, which ``group_near_duplicates`` avoids.
    """
    index = _Index.of(docs, similarity)
    entries = index.entries(index.clusters())
    block_counts = stored(tiles.count_block_entries(entries))
    links = tiles.find_verified_links(
        entries, block_counts, index.sets, similarity, spanning=False
    )
    pairs = links.select(
        sort_array(array("left", "right")).alias("ends"), "jaccard"
    ).distinct()
    pairs = pairs.withColumns({"left": col("ends")[0], "right": col("ends")[1]})
    id_mapping = index.sets.select("set_id", "first_id").toDF("node", "component")
    doc_pairs = apply_component_labels(
        apply_component_labels(pairs, "left", id_mapping, "left"),
        "right",
        id_mapping,
        "right",
    )
    id_cols = least("left", "right").alias("left_id"), greatest("left", "right").alias(
        "right_id"
    )
    return doc_pairs.select(*id_cols, "jaccard")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Texts that are null or
    have no words never match, even each other. Rows with a null id are excluded from matching
    and get a null component. Rows that share an id are matched on their own texts, and exact
    duplicates get the same result. Empty input returns no rows.
    """

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sizes = np.diff(similarity.hashed_sets(Texts.of(batch["text"]))[1])
            yield pa.record_batch([*batch.columns[:2], sizes], _SHINGLE_COUNT_SCHEMA)

    shingle_counts = map_batches(
        repartition_small_input(docs.select(*row_key(), text_bytes())),
        count_shingles,
        _SHINGLE_COUNT_SCHEMA,
    )
    with_components = lookup_join(
        shingle_counts,
        broadcast_if_small(_find_document_components(docs, similarity)),
        ROW_KEY,
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return with_components.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by text hash and then by the remaining
    columns, so identical rows are deduplicated too. Rows with a null id or no words belong to no
    group and are always kept.
    """
    groups = _find_document_components(docs, similarity)
    untied_docs = drop_rejected_rows(docs, groups.where("NOT leads OR n_rows > 1"))
    tied_keys = groups.where("leads AND n_rows > 1")
    if not (n_tied := tied_keys.count()):
        return untied_docs
    tied_docs = join_findings(docs, broadcast_if_small(tied_keys, n_tied)).where(
        "leads"
    )
    deduplicated = tied_docs.groupBy(*ROW_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return untied_docs.union(deduplicated.select("row.*"))
