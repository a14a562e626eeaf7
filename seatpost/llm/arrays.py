"""Vectorized building blocks for the work that a task does on a batch of texts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of the given lengths start when laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the part that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last ends."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edge)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 generator."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between byte ``offsets``, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Texts(NamedTuple):
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list[bytes]) -> "Texts":
        """From a binary column without nulls."""
        values = column if isinstance(column, list) else column.to_pylist()
        return cls(
            b"".join(values),
            lengths_to_offsets(np.fromiter(map(len, values), np.int64)),
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into portions of about ``size`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


class Words(NamedTuple):
    """The byte spans of all words; those of text ``i`` lie between two ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, kinds: bytes) -> "Words":
        """The runs of bytes that the table ``kinds`` maps to one and the same kind above 0."""
        kind = np.frombuffer(texts.data.translate(kinds), np.uint8)
        edge = np.ones(len(kind) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[texts.offsets] = True
        edges = np.flatnonzero(edge)
        runs = np.flatnonzero(kind[edges[:-1]] != 0)
        starts = edges[runs]
        return cls(starts, edges[runs + 1], np.searchsorted(starts, texts.offsets))

    def hashes(self, data: bytes) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, which are read eight at a time."""
        lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(1, further)
        remaining = np.minimum(lengths[word] - skipped, 8)
        lane = mix64(lanes[self.starts[word] + skipped] & _LOW_BYTE_MASKS[remaining])
        np.add.at(hashes, word, mix64(lane + skipped.view(np.uint64)))
        return mix64(hashes)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``n`` consecutive words of each text; also gives the texts' new offsets."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, n):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[step : step + count]
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix64(combined[concat_ranges(offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )
