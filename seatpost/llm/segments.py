"""Build and segment shingle sets for the partition-based similarity join.

The shingle universe is hash-partitioned into segments, which splits each set into subsets. Two
sets that differ in ``d`` shingles differ in at most ``d`` subsets. Larger sets allow a greater
distance, so each size band has its own number of segments (Deng, Li, Wen and Feng, 2015).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatpost.llm.arrays import (
    Texts,
    Words,
    to_binary_array,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)

_WORD_BYTE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))


def _deduplicate_per_set(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    unique_indices = run_offsets(offsets_to_parent_indices(offsets), values)[:-1]
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


class SegmentedSets(NamedTuple):
    """Sets split into subsets for their own size band, and the band below if it may hold a match.

    The first five arrays have one value per (set, band) pair. ``signatures`` has one value per
    segment, with ``offsets`` delimiting each pair. ``subset_of`` and ``terms`` have one value per
    shingle in each pair: its index into ``signatures`` and its contribution to that signature.
    """

    row: np.ndarray
    size: np.ndarray
    at_home: np.ndarray
    reach_down: np.ndarray
    reach: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    subset_of: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and Jaccard similarity threshold (``percent``) for matching texts.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``words``
    words forms a single shingle. A text with no words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def _padded(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad non-empty word sequences that are shorter than one shingle."""
        counts = np.diff(offsets)
        pad_lengths = np.where(counts > 0, np.maximum(self.words - counts, 0), 0)
        return np.insert(words, offsets[1:].repeat(pad_lengths), 0), lengths_to_offsets(
            counts + pad_lengths
        )

    def hashed_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with offsets."""
        words = Words.of(texts, _WORD_BYTE_TABLE)
        hashes, offsets = self._padded(words.hashes(texts.data.lower()), words.offsets)
        return _deduplicate_per_set(*ngram_hashes(hashes, offsets, self.words))

    def numbered_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``hashed_sets``, but dictionary-encode the shingles to rule out hash collisions."""
        word_lists = pa.array(
            [text.lower().split() for text in texts], pa.list_(pa.binary())
        )
        word_ids = pc.dictionary_encode(word_lists.flatten()).indices.to_numpy() + 1
        words, offsets = self._padded(word_ids, word_lists.offsets.to_numpy())
        counts = np.maximum(np.diff(offsets) - self.words + 1, 0)
        shingles = words[
            concat_ranges(offsets[:-1], counts)[:, None] + np.arange(self.words)
        ]
        byte_offsets = np.arange(len(shingles) + 1) * self.words * words.itemsize
        shingle_ids = pc.dictionary_encode(
            to_binary_array(shingles, byte_offsets)
        ).indices.to_numpy()
        return _deduplicate_per_set(
            shingle_ids.astype(np.int64), lengths_to_offsets(counts)
        )

    def distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for similar sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    @cached_property
    def _tops(self) -> np.ndarray:
        """The maximum set size of each band. Similar sets are never more than one band apart."""
        upper_bounds = [4]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                max(upper_bounds[-1] * 3 // 2, upper_bounds[-1] * 100 // self.percent)
            )
        return np.array(upper_bounds)

    def split(self, texts: Texts) -> SegmentedSets:
        """Split each text's shingle set into subsets and compute their segment-specific signatures.

        ``reach`` is the maximum distance to any similar set matched in that band, and
        ``reach_down`` is the maximum to one of equal or smaller size. Each band has an eighth more
        segments than its largest ``reach``, so a few empty or common subsets do not defeat pruning.
        """
        hashes, set_offsets = self.hashed_sets(texts)
        sizes = np.diff(set_offsets)
        own_band = np.searchsorted(self._tops, sizes)
        min_band = np.searchsorted(self._tops, -(-sizes * self.percent // 100))
        n_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        row = np.repeat(np.arange(len(sizes)), n_bands)
        band = concat_ranges(min_band, n_bands)
        size = sizes[row]
        upper_bound = self._tops[band]
        in_own_band = band == own_band[row]
        max_distance_to_smaller = self.distance(size, np.minimum(size, upper_bound))
        max_distance = np.where(
            in_own_band,
            self.distance(size, size * 100 // self.percent),
            max_distance_to_smaller,
        )
        n_segments = (
            self.distance(upper_bound, upper_bound * 100 // self.percent) * 9 // 8 + 1
        )

        offsets = lengths_to_offsets(n_segments)
        hashes = hashes[concat_ranges(set_offsets[row], size)]
        partition_hashes = (mix64(hashes) >> np.uint64(34)).view(np.int64)
        subset_indices = np.repeat(offsets[:-1], size) + (
            partition_hashes * np.repeat(n_segments, size) >> 30
        )
        signatures = mix64(concat_ranges((band + 1) << 40, n_segments).view(np.uint64))
        np.add.at(signatures, subset_indices, hashes)
        return SegmentedSets(
            row,
            size,
            in_own_band,
            max_distance_to_smaller,
            max_distance,
            offsets,
            signatures,
            subset_indices,
            hashes,
        )
