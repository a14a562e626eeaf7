"""Smith-Waterman local alignment of two sequences of words."""

import numpy as np

from seatpost.llm.arrays import offsets_to_parent_indices

MATCH, MISMATCH, GAP = 2, -1, -1


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best alignment's score and its exclusive end in ``item`` and ``passage``.

    With a linear gap penalty, gap scores along a row reduce to a running maximum, so each row
    takes a few vectorized operations and only one row is kept in memory.
    """
    gap_costs = -GAP * np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        scores = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row[1:] = np.maximum.accumulate(np.maximum(scores, 0) + gap_costs) - gap_costs
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), item_end, end
    return best


def score_upper_bounds(in_item: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an upper bound on the alignment score of each concatenated, non-empty passage.

    ``in_item`` flags the words that occur anywhere in the passage's item. At best those words
    match, and all others are mismatches or gaps, so the maximum subarray sum is an upper bound.
    """
    scores = np.where(in_item, MATCH, max(MISMATCH, GAP))
    # Shift each passage below all earlier ones to reset the running minimum.
    prefix_sums = (
        np.cumsum(scores) - offsets_to_parent_indices(offsets) * np.abs(scores).sum()
    )
    subarray_sums = prefix_sums - np.minimum.accumulate(prefix_sums - scores)
    return np.maximum.reduceat(subarray_sums, offsets[:-1]).clip(0)


def align(
    item: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> tuple[int, int, int] | None:
    """Return the best alignment's score, start and end in ``passage``; None below ``min_score``."""
    score, item_end, end = _find_best_alignment_end(item, passage)
    if score < min_score:
        return None
    length = _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])[2]
    return score, end - length, end
