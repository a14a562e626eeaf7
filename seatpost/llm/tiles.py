"""Verify similarity join candidates in tiles, without materializing candidate pairs as rows.

Sets are partitioned into blocks of bounded size, and sets that share posting lists mostly land in
the same block. A tile pairs a block of probe sets (``reads``) with a block of indexed sets. It
receives one copy of each text involved in a match between the two blocks, and generates the
candidate pairs locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seatpost.llm.arrays import lengths_to_offsets, concat_ranges
from seatpost.llm.runtime import stored, hash_to_uniform
from seatpost.llm.segments import SimilarityConfig
from seatpost.operators.keyed import lookup_join

# Target number of shingles per block, and the fixed overhead of each set, also in shingles.
BLOCK_SHINGLES = 250_000
_SET_OVERHEAD = 32

LINK_SCHEMA = pa.schema(
    {"left": pa.int64(), "right": pa.int64(), "jaccard": pa.float64()}
)


def turn() -> Column:
    """Return a set's position in the pseudorandom probe order, as a value in [0, 1)."""
    return hash_to_uniform("set_id")


def n_blocks() -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the sets."""
    return ceil(F.sum(col("size") + _SET_OVERHEAD) / BLOCK_SHINGLES)


def assign_blocks(sets: DataFrame) -> DataFrame:
    """Add a ``block`` column to a materialized table of ``set_id``, ``size`` and ``cluster``.

    A cluster stays in one block if it fits. Larger clusters are split by ``turn``, so that a small
    sample of their probe sets touches only a small fraction of their blocks.
    """
    total_blocks = sets.agg(n_blocks()).first()[0] or 1
    blocks_per_cluster = sets.groupBy("cluster").agg(n_blocks().alias("parts"))
    block = pmod(F.hash("cluster") + floor(turn() * col("parts")), lit(total_blocks))
    return (
        lookup_join(sets, blocks_per_cluster, ["cluster"])
        .withColumn("block", block)
        .drop("parts")
    )


def count_block_entries(entries: DataFrame) -> DataFrame:
    """Count ``entries`` per posting list, side and block. ``group`` is null if groups differ."""
    single_group = when(F.min("group") == F.max("group"), F.min("group")).alias("group")
    sides = entries.groupBy("list_id", "reads", "block")
    return sides.agg(count("*").alias("entries"), single_group)


def workload(sides: DataFrame) -> float:
    """Return an upper bound on the number of entries shuffled to tiles.

    ``sides`` is the output of ``count_block_entries``. Returns 0 if no two groups share a list.
    """
    is_probe = col("reads")
    entries = col("entries").cast("double")
    shuffled = sum(
        F.sum(when(side, entries)) * count_if(~side) for side in (is_probe, ~is_probe)
    )
    has_multiple_groups = bool_or(col("group").isNull()) | (
        F.min("group") != F.max("group")
    )
    per_list = sides.groupBy("list_id").agg(
        when(has_multiple_groups, shuffled).alias("sent")
    )
    return per_list.agg(F.sum("sent")).first()[0] or 0


def find_verified_links(
    entries: DataFrame,
    sides: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return similar (probe, indexed) pairs that share a posting list but differ in ``group``.

    ``sides`` is ``count_block_entries(entries)``. With ``spanning``, each tile skips pairs that
    are already connected by its earlier links.
    """
    probes = sides.where("reads").select("list_id", col("block").alias("row"), "group")
    indexed = sides.where("NOT reads").select(
        "list_id", "block", col("group").alias("other")
    )
    block_pairs = probes.join(indexed, "list_id").where("(group = other) IS NOT TRUE")
    both_sides = expr("stack(2, true, row, false, block) AS (reads, block)")
    block_pairs = block_pairs.select(
        "list_id", struct("row", "block").alias("tile"), both_sides
    )

    def collect_list_ids(side: Column) -> Column:
        return collect_list(when(side, col("list_id")))

    tile_sets = (
        entries.join(block_pairs, ["list_id", "reads", "block"])
        .groupBy("set_id", "group", xxhash64("tile").alias("tile"))
        .agg(
            collect_list_ids(col("reads")).alias("reads"),
            collect_list_ids(~col("reads")).alias("stands_on"),
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_tile_links(tile, similarity, spanning), LINK_SCHEMA
        )

    tiles = lookup_join(
        tile_sets, texts.select("set_id", "text"), ["set_id"], "inner"
    ).groupBy("tile")
    return stored(tiles.applyInArrow(verify_tile, from_arrow_schema(LINK_SCHEMA)))


def _iter_candidates(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe's row index with the indices of the rows in its posting lists."""
    postings = tile["stands_on"].combine_chunks()
    list_ids, rows = (
        postings.flatten().to_numpy(),
        postings.value_parent_indices().to_numpy(),
    )
    order = np.argsort(list_ids)
    list_ids, rows = list_ids[order], rows[order]
    for probe, probe_lists in enumerate(tile["reads"].to_numpy()):
        if len(probe_lists):
            starts, ends = (
                np.searchsorted(list_ids, probe_lists, side)
                for side in ("left", "right")
            )
            yield probe, np.flatnonzero(
                np.bincount(rows[concat_ranges(starts, ends - starts)])
            )


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs in a tile that meet the Jaccard threshold.

    Candidates are checked in growing batches because, with ``spanning``, a single link lets the
    probe skip the rest of that group.
    """
    shingles, offsets = similarity.numbered_sets(tile["text"].to_pylist())
    set_ids = tile["set_id"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    sizes = np.diff(offsets)
    last_probe = np.full(shingles.max() + 1, -1, np.int32)
    for probe, pending in _iter_candidates(tile):
        size, batch_size = sizes[probe], 16
        last_probe[shingles[offsets[probe] : offsets[probe + 1]]] = probe
        size_mask = (sizes[pending] <= size) & (
            100 * sizes[pending] >= similarity.percent * size
        )
        pending = pending[size_mask]
        while len(pending := pending[groups[pending] != groups[probe]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            hits = (
                last_probe[shingles[concat_ranges(offsets[batch], sizes[batch])]]
                == probe
            )
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            union = size + sizes[batch] - overlap
            if not len(
                matches := np.flatnonzero(100 * overlap >= similarity.percent * union)
            ):
                continue
            if spanning:
                linked_groups, first_indices = np.unique(
                    groups[batch[matches]], return_index=True
                )
                matches, groups[np.isin(groups, linked_groups)] = (
                    matches[first_indices],
                    groups[probe],
                )
            endpoints = np.full(len(matches), set_ids[probe]), set_ids[batch[matches]]
            yield pa.record_batch([*endpoints, (overlap / union)[matches]], LINK_SCHEMA)
