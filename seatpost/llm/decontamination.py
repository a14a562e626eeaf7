"""Detect benchmark test items in training documents, including edited or reworded copies.

The first pass over the corpus computes the document frequency of each benchmark word n-gram, and
the rare n-grams become seeds. The second pass looks up all n-grams, groups an item's hits on nearby
diagonals into a candidate passage, and scores seeded passages against the item by local alignment.
Many copies of an edited item make all its remaining n-grams common, so unseeded passages are also
aligned, unless they share too few words with the item to reach the score threshold. The benchmark
is broadcast in blocks of bounded size to avoid shuffling the documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from seatpost.llm.alignment import MATCH, align, score_upper_bounds
from seatpost.llm.arrays import (
    Texts,
    Words,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
    concat_ranges,
    run_offsets,
)
from seatpost.llm.runtime import (
    ROW_KEY,
    Batches,
    map_batches,
    map_texts,
    row_key,
    repartition_small_input,
    stored,
    text_bytes,
    aggregate_counts,
    hash_to_uniform,
    drop_rejected_rows,
)
from seatpost.operators.keyed import lookup_join

_WORD_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Non-ASCII whitespace and punctuation ranges: Latin-1, General Punctuation and CJK.
_UNICODE_PUNCTUATION = re.compile("[\u0080-¿ -⁯　-〿]")

_PREFILTER_BITS = 22

# Approximate number of hits or passage words processed per chunk.
_CHUNK_SIZE = 1 << 18

# Approximate size of each broadcast block of benchmark items.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A seed is an n-gram of ``seed_words`` words that occurs in at most ``rare_docs`` documents plus
    a ``rare_share`` fraction of the corpus. A passage needs ``min_seeds`` shared n-grams of that
    length, rare or not. It matches if it scores as high as a verbatim copy of a ``min_share``
    fraction of the item, with that word count clamped between ``least_words`` and ``enough_words``
    and capped at the item's length. A passage with fewer than ``min_seeds`` seeds may be
    boilerplate, so its required fraction is at least ``common_share``.
    """

    seed_words: int = 3
    rare_docs: int = 20
    rare_share: float = 1e-4
    min_seeds: int = 2
    min_share: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    common_share: float = 0.5

    def needed_score(self, n_words: int, seeded: bool = True) -> int:
        """Return the minimum alignment score to match an item of ``n_words`` words."""
        fraction = self.min_share if seeded else max(self.min_share, self.common_share)
        required_words = np.clip(
            fraction * n_words, self.least_words, self.enough_words
        )
        return int(np.ceil(MATCH * min(required_words, n_words)))


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    return _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode()


def _word_hashes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(list(map(_normalize_text, column.to_pylist())))
    words = Words.of(texts, _WORD_BYTE_TABLE)
    return words.hashes(texts.data), words.offsets


def _chunk_ranges(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into index ranges whose sizes total about ``_CHUNK_SIZE``."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // _CHUNK_SIZE))


class _NgramLookup:
    """Sorted n-gram hashes with a bitmap prefilter that rejects most non-matching hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._slots(hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & ((1 << _PREFILTER_BITS) - 1)

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, lookup start and match count of hashes passing the prefilter."""
        query_idx = np.flatnonzero(self._sieve[self._slots(hashes)])
        starts = np.searchsorted(self.hashes, hashes[query_idx])
        return (
            query_idx,
            starts,
            np.searchsorted(self.hashes, hashes[query_idx], "right") - starts,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and lookup index of every pair of equal hashes."""
        query_idx, starts, counts = self.locate(hashes)
        return np.repeat(query_idx, counts), concat_ranges(starts, counts)


def _count_document_frequencies(
    corpus: DataFrame, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each n-gram and the total document count."""
    distinct, inverse = np.unique(hashes, return_inverse=True)
    lookup = corpus.sparkSession.sparkContext.broadcast(_NgramLookup(distinct))
    size = len(distinct) + 1

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(size, np.int64)
        for batch in split_batches(batches):
            ngrams, offsets = ngram_hashes(*_word_hashes(batch["text"]), n)
            query_idx, lookup_idx = lookup.value.find(ngrams)
            pairs = np.unique(
                np.searchsorted(offsets, query_idx, "right") * size + lookup_idx
            )
            np.add.at(counts, pairs % size, 1)
            counts[-1] += len(batch)
        return counts

    totals = aggregate_counts(corpus.select("text"), count_partition, size)
    lookup.unpersist()
    return totals[inverse], int(totals[-1])


class _SeedIndex:
    """Inverted n-gram index over a block of benchmark items, with rare n-grams marked as seeds."""

    def __init__(self, items: pa.Table, corpus: DataFrame, config: MatchConfig):
        self._matching = config
        self._item_ids = items["item_id"].to_pylist()
        self._words, self._offsets = _word_hashes(items["text"])
        hashes, offsets = ngram_hashes(self._words, self._offsets, config.seed_words)
        doc_freqs, n_docs = _count_document_frequencies(
            corpus, hashes, config.seed_words
        )
        n_copies = np.array(
            [self._likely_copies(x) for x in np.split(doc_freqs, offsets[1:-1])]
        )
        item_idx = offsets_to_parent_indices(offsets)
        max_freqs = config.rare_docs + config.rare_share * n_docs + 2 * n_copies
        is_seed = doc_freqs <= max_freqs[item_idx]
        order = np.argsort(hashes, kind="stable")
        self._grams = _NgramLookup(hashes[order])
        self._item_of = item_idx[order]
        self._place_of = order - offsets[self._item_of]
        self._is_seed = is_seed[order]
        n_seeds = np.bincount(item_idx[is_seed], minlength=len(items))
        self._needed_seeds = np.clip(n_seeds, 1, config.min_seeds)
        self._needed_hits = np.minimum(np.diff(offsets), config.min_seeds)
        min_scores = [
            config.needed_score(length, False) for length in np.diff(self._offsets)
        ]
        self._unseeded_scores = np.array(min_scores, np.int64)
        self._item_words = _NgramLookup(
            np.unique(
                self._words + offsets_to_parent_indices(self._offsets).view(np.uint64)
            )
        )

    def _likely_copies(self, doc_freqs: np.ndarray) -> float:
        """Estimate an item's copy count as the maximum rolling median of its n-gram frequencies.

        This raises the rarity threshold, since a widely leaked item makes its own n-grams common.
        """
        if not len(doc_freqs):
            return 0.0
        window = min(
            len(doc_freqs),
            max(self._matching.enough_words - self._matching.seed_words, 0) + 1,
        )
        return np.sort(sliding_window_view(doc_freqs, window))[:, window // 2].max()

    def _may_reach_score(
        self,
        words: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return whether each span's score upper bound meets its item's unseeded threshold."""
        bounds = np.zeros(len(items), np.int64)
        for chunk in (slice(*chunk_range) for chunk_range in _chunk_ranges(lengths)):
            item_idx = np.repeat(items[chunk], lengths[chunk]).view(np.uint64)
            matched_idx, _ = self._item_words.find(
                words[concat_ranges(starts[chunk], lengths[chunk])] + item_idx
            )
            in_item = np.zeros(len(item_idx), bool)
            in_item[matched_idx] = True
            bounds[chunk] = score_upper_bounds(
                in_item, lengths_to_offsets(lengths[chunk])
            )
        return bounds >= self._unseeded_scores[items]

    def _hits(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the seed flag, diagonal, item and row of n-gram hits, in chunks of whole texts."""
        ngrams, ngram_offsets = ngram_hashes(words, offsets, self._matching.seed_words)
        query_idx, starts, counts = self._grams.locate(ngrams)
        text_offsets = np.searchsorted(query_idx, ngram_offsets)
        for start, end in _chunk_ranges(
            np.diff(lengths_to_offsets(counts)[text_offsets])
        ):
            chunk = slice(text_offsets[start], text_offsets[end])
            positions = query_idx[chunk].repeat(counts[chunk])
            lookup_idx = concat_ranges(starts[chunk], counts[chunk])
            rows = np.searchsorted(ngram_offsets, positions, "right") - 1
            diagonals = positions - ngram_offsets[rows] - self._place_of[lookup_idx]
            hits = np.array(
                [self._is_seed[lookup_idx], diagonals, self._item_of[lookup_idx], rows]
            )
            yield hits[:, np.lexsort(hits[1:])]

    def _passages(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield the row, item, start word, end word and seeded flag of each candidate passage."""
        for is_seed, diagonals, items, rows in self._hits(words, offsets):
            lengths = self._offsets[items + 1] - self._offsets[items]
            max_gap = 8 + lengths // 4
            boundaries = run_offsets(
                rows, items, np.cumsum(np.diff(diagonals, prepend=0) > max_gap)
            )
            first, last = boundaries[:-1], boundaries[1:] - 1
            rows, items = rows[first], items[first]
            starts = np.maximum(diagonals - max_gap, 0)[first]
            ends = np.minimum(
                (diagonals + lengths + max_gap)[last], np.diff(offsets)[rows]
            )
            seeded = (
                np.diff(lengths_to_offsets(is_seed)[boundaries])
                >= self._needed_seeds[items]
            )
            needs_check = ~seeded & (np.diff(boundaries) >= self._needed_hits[items])
            spans = np.array([items, offsets[rows] + starts, ends - starts])[
                :, needs_check
            ]
            is_candidate = seeded.copy()
            is_candidate[needs_check] = self._may_reach_score(words, *spans)
            yield from zip(
                *np.array([rows, items, starts, ends, seeded])[:, is_candidate].tolist()
            )

    def copies_in(self, texts: pa.Array) -> Iterator[tuple[int, dict]]:
        """Return the row index and best alignment for each matching (text, item) pair."""
        words, offsets = _word_hashes(texts)
        best = {}
        for row, item, start, end, seeded in self._passages(words, offsets):
            item_words = self._words[self._offsets[item] : self._offsets[item + 1]]
            passage = words[offsets[row] : offsets[row + 1]][start:end]
            min_score = self._matching.needed_score(len(item_words), seeded)
            min_score = (
                best[row, item]["score"] + 1 if (row, item) in best else min_score
            )
            if alignment := align(item_words, passage, min_score):
                score, match_start, match_end = alignment
                best[row, item] = {
                    "item_id": self._item_ids[item],
                    "score": score,
                    "similarity": score / (MATCH * len(item_words)),
                    "start_word": start + match_start,
                    "end_word": start + match_end,
                }
        return ((row, match) for (row, _), match in best.items())


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more deduplicated blocks of about ``block_bytes``."""
    items = benchmark.select("item_id", text_bytes())
    total_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    block_id = floor(hash_to_uniform("item_id", "text") * n_blocks)
    return [items.where(block_id == block).distinct() for block in range(n_blocks)]


def _search_block(corpus: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    index = corpus.sparkSession.sparkContext.broadcast(
        _SeedIndex(items, corpus, config)
    )
    schema = pa.schema(
        dict.fromkeys(ROW_KEY, pa.int64())
        | {
            "item_id": items["item_id"].type,
            "score": pa.int64(),
            "similarity": pa.float64(),
        }
        | {"start_word": pa.int64(), "end_word": pa.int64()}
    )

    def search_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            keys = batch.select(list(ROW_KEY)).to_pylist()
            records = [
                keys[row] | match for row, match in index.value.copies_in(batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    matches = stored(map_batches(corpus, search_partition, schema))
    index.unpersist()
    return matches


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    Each row has the best alignment's ``score``, ``similarity`` (1 for a full verbatim copy),
    ``start_word`` and exclusive ``end_word``; ties go to the earliest alignment. Case and
    punctuation are ignored. Items that are null or shorter than a seed never match, and duplicate
    items count once. Items are broadcast in blocks of about ``block_bytes``.
    """
    corpus = repartition_small_input(docs.select(*row_key(), text_bytes()))
    tables = (block.toArrow() for block in _split_benchmark(benchmark, block_bytes))
    return reduce(
        DataFrame.unionByName,
        (_search_block(corpus, table, config) for table in tables),
    )


def mark_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the most similar match for each row.

    Ties are broken by highest score, then largest ``item_id``. Null and empty texts are clean.
    Rows with null or duplicate ids are evaluated on their own text. An empty benchmark leaves
    all rows clean, and empty input returns no rows.
    """
    cols = ["similarity", "score", "item_id", "start_word", "end_word"]
    summary = matches.distinct().groupBy(*ROW_KEY)
    summary = summary.agg(
        count("*").alias("n_items"), F.max(struct(*cols)).alias("closest")
    )
    marked = lookup_join(docs.select(*row_key()), summary, ROW_KEY, match_nulls=True)
    contaminated = col("n_items").isNotNull().alias("contaminated")
    marked = marked.select("doc_id", contaminated, "n_items", "closest.*")
    return marked.fillna(0, ["n_items", "similarity", "score"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows matched by ``find_contamination``, preserving all columns.

    If the benchmark fits in one block, rows are filtered map-side, so no join shuffles the texts
    however many are contaminated. Otherwise, the matches from all blocks are joined back.
    """
    block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    if remaining_blocks:
        return drop_rejected_rows(
            docs, find_contamination(docs, benchmark, config, block_bytes)
        )
    seed_index = _SeedIndex(
        block.toArrow(), repartition_small_input(docs.select(text_bytes())), config
    )
    index = docs.sparkSession.sparkContext.broadcast(seed_index)

    def is_clean(texts: pa.Array) -> np.ndarray:
        clean_mask = np.ones(len(texts), bool)
        clean_mask[[row for row, _ in index.value.copies_in(texts)]] = False
        return clean_mask

    return repartition_small_input(docs).where(
        map_texts(docs.sparkSession, is_clean, "boolean")
    )
