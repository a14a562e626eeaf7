"""Pack documents into training sequences by online best fit with a bounded number of open bins."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, count, islice, pairwise
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, substring

from seatpost.llm.arrays import Texts, split_batches
from seatpost.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    repartition_small_input,
)
from seatpost.llm.tokens import Encoder

Item = TypeVar("Item")

_PLACEMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "piece": pa.int32()}
    | dict.fromkeys(["start", "length", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "pieces": pa.list_(_PLACEMENT_TYPE), "ids": pa.binary()}
)


class _Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_best_fit(
    items: Iterable[tuple[int, Item]], capacity: int, max_open: int
) -> Iterator[list[Item]]:
    """Place each (size, item) in the open bin with the tightest fit, and yield bins as they close.

    A full bin is closed immediately. If an item fits in no bin and ``max_open`` bins are open,
    the fullest is evicted. Bit ``r`` of a bitmask is set when an open bin has ``r`` free space,
    so both searches reduce to a shift and a lowest-set-bit lookup.
    """
    bins_by_space: dict[int, list[list[Item]]] = defaultdict(list)
    space_mask = n_open = 0

    def pop_best_fit(min_space: int) -> tuple[int, list[Item]]:
        nonlocal space_mask, n_open
        fit_mask = space_mask >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_items = bins_by_space[free_space].pop()
        if not bins_by_space[free_space]:
            space_mask ^= 1 << free_space
        n_open -= 1
        return free_space, bin_items

    for size, item in items:
        free_space, bin_items = (
            pop_best_fit(size) if space_mask >> size else (capacity, [])
        )
        bin_items.append(item)
        if free_space == size:
            yield bin_items
            continue
        if n_open == max_open:
            yield pop_best_fit(0)[1]
        bins_by_space[free_space - size].append(bin_items)
        space_mask |= 1 << (free_space - size)
        n_open += 1
    while space_mask:
        yield pop_best_fit(0)[1]


def pack_sequences(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, max_open: int = 1024
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id``, ``ids`` (little-endian 32-bit) and ``pieces``.

    Only documents longer than ``capacity`` are split. The first piece may be shorter, and the
    rest are full length. Each task packs its own partition a few megabytes at a time, longest
    piece first, so packing needs no shuffle and memory is bounded by ``max_open`` sequences.
    A null or empty text encodes to just the end token. Rows with a null or duplicate ``doc_id``
    are packed normally. Empty input returns no sequences.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def iter_pieces(batches: Batches) -> Iterator[tuple[int, _Piece]]:
        for batch in split_batches(batches, 4 << 20):
            pieces = sorted(
                _split_into_pieces(batch, broadcast_encoder.value, capacity),
                key=lambda piece: -piece.length,
            )
            yield from ((piece.length, piece) for piece in pieces)

    def pack_partition(batches: Batches) -> Batches:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        rows = map(
            _build_sequence,
            sequence_ids,
            pack_best_fit(iter_pieces(batches), capacity, max_open),
        )
        while batch_rows := list(islice(rows, (1 << 19) // capacity + 1)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    return map_batches(
        repartition_small_input(select_id_and_text(docs)),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int
) -> Iterator[_Piece]:
    token_ids, offsets = encoder.encode(Texts.of(batch["text"]))
    for doc_id, (doc_start, doc_end) in zip(
        batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
    ):
        boundaries = [
            doc_start,
            *range(
                doc_start + (doc_end - doc_start - 1) % capacity + 1,
                doc_end + 1,
                capacity,
            ),
        ]
        for piece_index, (start, stop) in enumerate(pairwise(boundaries)):
            token_bytes = token_ids[start:stop].astype("<u4", copy=False).tobytes()
            yield _Piece(
                doc_id, piece_index, start - doc_start, stop - start, token_bytes
            )


def _build_sequence(sequence_id: int, pieces: list[_Piece]) -> dict:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
        "ids": b"".join(piece.ids for piece in pieces),
    }


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_sequences`` output to one row per piece, with its ``ids`` and their CRC-32."""
    first_byte = (4 * col("offset") + 1).cast("int")
    n_bytes = (4 * col("length")).cast("int")
    token_ids = substring("ids", first_byte, n_bytes)
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32(token_ids).alias("ids_crc32"),
        "sequence_id",
        "offset",
        token_ids.alias("ids"),
    )
