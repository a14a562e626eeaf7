"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999)."""

from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from seatpost.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets

# A symbol pair and its position are packed into one 64-bit sort key.
_SYMBOL_BITS, _POSITION_BITS = 20, 23
MAX_TOKENS = 1 << 21

# Storing a rule costs three symbols, so it only saves space when used at least four times.
_MIN_PAIR_COUNT = 4

# Stop after the first pass that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols that expands to token ids.

    A symbol ``s`` below ``len(terminals)`` maps to token id ``terminals[s]``. Each higher symbol
    is a rule with children in ``lefts`` and ``rights`` and its expanded length in ``lengths``.
    """

    terminals: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "Grammar":
        """Build a grammar by replacing frequent pairs with new symbols until the gain is small."""
        if len(token_ids) > MAX_TOKENS:
            raise ValueError(f"a shard holds at most {MAX_TOKENS} ids")
        is_present = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(is_present)
        sequence = (np.cumsum(is_present) - 1)[token_ids]
        lefts = rights = np.empty(0, np.int64)
        lengths = np.ones(len(terminals), np.int64)
        while (
            _MIN_PAIR_COUNT
            < len(sequence)
            < _MIN_PAIR_COUNT * ((1 << _SYMBOL_BITS) - len(lengths))
        ):
            prev_length = len(sequence)
            sequence, new_lefts, new_rights = _replace_frequent_pairs(
                sequence, len(lengths)
            )
            lefts = np.append(lefts, new_lefts)
            rights = np.append(rights, new_rights)
            lengths = np.append(lengths, lengths[new_lefts] + lengths[new_rights])
            if len(sequence) > (1 - _MIN_GAIN) * prev_length:
                break
        return cls(terminals, lefts, rights, lengths[len(terminals) :], sequence)

    def to_columns(self) -> dict[str, bytes]:
        """Serialize each array as a width byte followed by little-endian unsigned integers."""
        columns = {}
        for field in fields(self):
            values = getattr(self, field.name)
            width = np.min_scalar_type(values.max(initial=0)).itemsize
            columns[field.name] = bytes([width]) + values.astype(f"<u{width}").tobytes()
        return columns

    @classmethod
    def from_columns(cls, columns: dict[str, bytes]) -> "Grammar":
        """Deserialize the output of ``to_columns``, ignoring any extra columns."""
        blobs = [columns[field.name] for field in fields(cls)]
        return cls(*(np.frombuffer(blob, f"<u{blob[0]}", offset=1) for blob in blobs))

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.append(np.ones(len(self.terminals), np.int64), self.lengths)

    @cached_property
    def _positions(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.sequence))

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        first = np.searchsorted(self._positions, start, "right") - 1
        last = np.searchsorted(self._positions, stop)
        base_offset = self._positions[first]
        symbols = self.sequence[first:last]
        offsets = self._positions[first:last] - base_offset
        expanded = np.empty(self._positions[last] - base_offset, np.int64)
        while len(symbols):
            expanded[offsets] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            rules = symbols[nonterminal_indices].astype(np.int64) - len(self.terminals)
            offsets = offsets[nonterminal_indices]
            lefts = self.lefts[rules]
            symbols = np.append(lefts, self.rights[rules])
            offsets = np.append(offsets, offsets + self._symbol_lengths.take(lefts))
        return self.terminals.astype("<u4")[
            expanded[start - base_offset : stop - base_offset]
        ]


def _find_long_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of ``_MIN_PAIR_COUNT`` or more in sorted values."""
    lag = _MIN_PAIR_COUNT - 1
    run_continues = values[lag:] == values[:-lag]
    boundaries = np.flatnonzero(np.diff(run_continues, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2] + lag


def _replace_frequent_pairs(
    sequence: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace each frequent pair wherever it is more frequent than both overlapping pairs.

    Sequential Re-Pair, which takes the most frequent pair first, would replace these positions
    before their neighbours. Return the shortened sequence and the new rules' left and right symbols.
    """
    keys = sequence[:-1] << _SYMBOL_BITS
    keys |= sequence[1:]
    keys <<= _POSITION_BITS
    keys |= np.arange(len(keys))
    keys.sort()
    starts, counts = _find_long_runs(keys >> _POSITION_BITS)
    frequent_pairs = keys[starts] >> _POSITION_BITS
    # Break ties by hash: by value, a repeated run of ascending ids would merge only one pair per pass.
    order = np.argsort(
        counts << 32
        | (mix64(frequent_pairs.view(np.uint64)).view(np.int64) & 0xFFFFFFFF)
    )
    pairs_by_rank = np.append(0, frequent_pairs[order])
    run_ranks = np.empty(len(order), np.int32)
    run_ranks[order] = np.arange(1, len(order) + 1)

    padded_ranks = np.zeros(len(keys) + 2, np.int32)
    prev_rank = padded_ranks[:-2]
    rank = padded_ranks[1:-1]
    next_rank = padded_ranks[2:]
    occurrences = keys[concat_ranges(starts, counts)]
    occurrences &= (1 << _POSITION_BITS) - 1
    rank[occurrences] = np.repeat(run_ranks, counts)

    # In a run of one symbol the pair overlaps itself, so only alternate positions can be replaced.
    overlaps = np.flatnonzero((rank == prev_rank) & (rank > 0))
    overlap_offsets = run_offsets(overlaps - np.arange(len(overlaps)))
    rank[overlaps[concat_ranges(0, np.diff(overlap_offsets)) % 2 == 0]] = 0

    positions = np.flatnonzero((rank > prev_rank) & (rank > next_rank))
    candidate_ranks = rank[positions].astype(np.int64)
    meets_min_count = (
        np.bincount(candidate_ranks, minlength=len(pairs_by_rank)) >= _MIN_PAIR_COUNT
    )
    selected = np.flatnonzero(meets_min_count[candidate_ranks])
    positions = positions[selected]
    sequence[positions] = (next_symbol - 1 + np.cumsum(meets_min_count))[
        candidate_ranks[selected]
    ]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence[np.flatnonzero(keep_mask)], *np.divmod(
        pairs_by_rank[meets_min_count], 1 << _SYMBOL_BITS
    )
