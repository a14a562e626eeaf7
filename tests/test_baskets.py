"""Tests that tiled co-occurrence counting is exact and scales to very large baskets."""

import random
from collections import Counter
from itertools import permutations, product
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from seatpost.operators.market import baskets, tile_counts
from seatpost.operators.market.baskets import top_cooccurrences
from tests.support import collect_sorted_tuples

PRODUCTS = st.sets(st.integers(-3, 9), min_size=1).map(sorted)
FRAGMENTS = st.fixed_dictionaries(
    {"products": PRODUCTS, "partners": PRODUCTS, "weight": st.integers(1, 3)}
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(FRAGMENTS, min_size=1), st.integers(1, 4), st.integers(1, 4))
def test_tile_counts_match_brute_force(fragments, top_n, min_count):
    pair_counts = Counter()
    for fragment in fragments:
        for pair in product(fragment["products"], fragment["partners"]):
            pair_counts[pair] += fragment["weight"]
    expected, rows_per_product = [], Counter()
    for (product_id, other_id), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        if (
            product_id != other_id
            and count >= min_count
            and rows_per_product[product_id] < top_n
        ):
            rows_per_product[product_id] += 1
            expected.append((product_id, other_id, count))

    with patch.object(tile_counts, "CHUNK_CELLS", 20):
        actual = tile_counts.top_cooccurrences_in_tile(
            pa.Table.from_pylist(fragments), top_n, min_count
        )

    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(expected)


def test_very_large_basket_is_not_truncated(spark):
    large_df = spark.range(1).select(sequence(col("id"), lit(100_000)).alias("basket"))
    small_df = spark.createDataFrame(
        [([7, 99_999],), ([7, 8, -1],), ([8, 7],)], "basket array<long>"
    )

    result = top_cooccurrences(large_df.union(small_df), top=5, min_shared=2)

    assert collect_sorted_tuples(
        result, "product_id", "position", "other_product_id", "shared"
    ) == [
        (7, 1, 8, 3),
        (7, 2, 99_999, 2),
        (8, 1, 7, 3),
        (99_999, 1, 7, 2),
    ]


def test_tile_size_is_bounded_for_large_overlapping_baskets(spark, monkeypatch):
    tiled_dfs = []
    original_in_tiles = baskets._in_tiles
    monkeypatch.setattr(baskets, "LINES_PER_TILE", 3000)
    monkeypatch.setattr(
        baskets,
        "_in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[0],
    )
    basket_items = [random.Random(seed).sample(range(400), 119) for seed in range(150)]
    pair_counts = Counter(
        pair for basket in basket_items for pair in permutations(basket, 2)
    )
    top_pairs = {}
    for (product_id, other_id), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        top_pairs.setdefault(product_id, (product_id, other_id, count))

    result = top_cooccurrences(
        spark.createDataFrame(zip(basket_items), "basket array<long>"), 1, 1
    )

    assert collect_sorted_tuples(
        result, "product_id", "other_product_id", "shared"
    ) == sorted(top_pairs.values())
    tile_sizes_df = (
        tiled_dfs[0].groupBy("tile").agg(F.sum(F.size("products") + F.size("partners")))
    )
    assert max(size for _, size in tile_sizes_df.collect()) < 1.5 * 3000
