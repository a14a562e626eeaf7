"""Count shared baskets within one tile of the product co-occurrence matrix; runs on executors.

Each input row is a basket fragment: a list of ``products``, a sorted list of ``partners``, and a
``weight``, the number of baskets with exactly this fragment.
"""

import numpy as np
import pyarrow as pa

RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["product_id", "other_product_id", "shared"], pa.int64())
)

# Approximate number of tile cells processed per chunk.
CHUNK_CELLS = 2_000_000


def top_cooccurrences_in_tile(tile: pa.Table, top: int, min_shared: int) -> pa.Table:
    """Return each product's ``top`` partners in the tile that share at least ``min_shared`` baskets."""
    products, partners = (
        tile[name].combine_chunks() for name in ("products", "partners")
    )
    weights = tile["weight"].to_numpy()
    lengths = partners.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    product_ids, rows = np.unique(products.flatten(), return_inverse=True)
    partner_ids, columns = np.unique(partners.flatten(), return_inverse=True)
    num_partners = len(partner_ids)
    membership_keys = (
        np.repeat(np.arange(len(lengths)), lengths) * num_partners + columns
    )

    # Sort each product's fragments by partner count, descending. The longest is binary-searched
    # rather than fully expanded: partners that appear only there all tie, so only its lowest ids
    # can rank in the top N. This keeps a single very large basket cheap to process.
    fragments = products.value_parent_indices().to_numpy()
    order = np.lexsort((-lengths[fragments], rows))
    rows, fragments = rows[order], fragments[order]
    is_longest = _positions_within_groups(rows) == 0
    longest_fragments = fragments[is_longest].astype(np.int64)
    candidate_counts = np.where(
        is_longest, np.minimum(lengths[fragments], top + 1), lengths[fragments]
    )
    candidate_weights = np.where(is_longest, 0, weights[fragments])

    chunk_ids = np.cumsum(candidate_counts)[is_longest] // CHUNK_CELLS
    top_pairs = []
    for chunk in np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(chunk_ids[rows])) + 1
    ):
        entries = np.repeat(chunk, candidate_counts[chunk])
        cells = (
            rows[entries] * num_partners
            + columns[offsets[fragments[entries]] + _positions_within_groups(entries)]
        )
        cells, cell_indices = np.unique(cells, return_inverse=True)
        row, column = np.divmod(cells, num_partners)
        lookup_keys = longest_fragments[row] * num_partners + column
        in_longest = (
            membership_keys[
                np.searchsorted(membership_keys, lookup_keys, side="right") - 1
            ]
            == lookup_keys
        )
        shared_counts = np.bincount(cell_indices, candidate_weights[entries]).astype(
            np.int64
        )
        shared_counts += in_longest * weights[longest_fragments[row]]

        pairs = np.stack([product_ids[row], partner_ids[column], shared_counts])
        pairs = pairs[:, (shared_counts >= min_shared) & (pairs[0] != pairs[1])]
        pairs = pairs[:, np.lexsort((-pairs[2], pairs[0]))]
        top_pairs.append(pairs[:, _positions_within_groups(pairs[0]) < top])
    return pa.table(list(np.concatenate(top_pairs, axis=1)), schema=RESULT_SCHEMA)


def _positions_within_groups(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
