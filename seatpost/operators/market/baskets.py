"""Product co-occurrence counts for market basket analysis.

Enumerating every product pair is quadratic in basket size. Instead, products are hashed into
groups, which partitions the co-occurrence matrix into tiles. Each tile receives the basket
fragments for its two groups, with identical fragments merged, and returns only the top
co-occurrences per product. This spreads a hot product's baskets across a full row of tiles and
gives exact counts with no limit on basket size. Baskets with fewer products than there are groups
still expand into individual pairs, but large baskets, where the quadratic cost matters, do not.
"""

from math import ceil, sqrt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sort_array,
    transform,
    xxhash64,
)

from seatpost.operators.keyed import (
    fan_out_join,
    lookup_join,
    get_shuffle_parallelism,
    top_per_key,
)
from seatpost.operators.market import tile_counts
from seatpost.operators.market.orders import is_real_line, get_placed_orders
from seatpost.sources.workspace import checkpointed

# Pickle ``tile_counts`` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_counts)

# Target number of line items across a tile's fragments, sized to fit well within one task's memory.
LINES_PER_TILE = 1_000_000


def build_order_baskets(events: DataFrame) -> DataFrame:
    """Build each order's ``basket``: the distinct product ids of its valid line items."""
    product_ids = F.filter("products", is_real_line)["product_id"]
    return get_placed_orders(events, "products").select(
        array_distinct(product_ids).alias("basket")
    )


def top_cooccurrences(baskets: DataFrame, top: int, min_shared: int) -> DataFrame:
    """Return each product's ``top`` co-occurring products, breaking ties by lowest id.

    ``shared`` counts the baskets with both products; ``baskets`` counts those with ``product_id``.
    """
    weighted_baskets = checkpointed(
        baskets.where(F.size("basket") > 0)
        .groupBy(sort_array("basket").alias("basket"))
        .agg(count("*").alias("weight"))
    )
    groups = _estimate_product_group_count(
        weighted_baskets.select(F.size("basket").alias("size"))
    )

    def get_group_products(group_id: Column) -> Column:
        return F.filter("basket", lambda product: _group(product, groups) == group_id)

    group_ids = array_distinct(
        transform("basket", lambda product: _group(product, groups))
    )
    fragments = (
        weighted_baskets.where(F.size("basket") > 1)
        .select("weight", transform(group_ids, get_group_products).alias("pieces"))
        .withColumn("products", explode_outer("pieces"))
        .withColumn("partners", explode_outer("pieces"))
    )
    line_items = weighted_baskets.select(
        explode("basket").alias("product_id"), "weight"
    )
    return _rank_cooccurrences(fragments, line_items, groups, top, min_shared)


def top_weighted_cooccurrences(line_items: DataFrame, top: int) -> DataFrame:
    """Like ``top_cooccurrences``, for arbitrarily large baskets given as one row per product.

    Each row has a ``basket_id``, a ``product_id`` and the basket's integer ``weight``. A basket
    never has to be collected into a single row or partition.
    """
    groups = _estimate_product_group_count(
        line_items.groupBy("basket_id").agg(count("*").alias("size"))
    )
    group_id = _group(col("product_id"), groups).alias("part")
    grouped = line_items.groupBy("basket_id", "weight", group_id)
    sub_baskets = checkpointed(
        grouped.agg(sort_array(collect_list("product_id")).alias("products"))
    )
    other_sub_baskets = sub_baskets.select(
        "basket_id", col("products").alias("partners")
    )
    fragments = fan_out_join(
        sub_baskets, other_sub_baskets, ["basket_id"], spread_by="part"
    )
    return _rank_cooccurrences(fragments, line_items, groups, top, min_shared=1)


def find_bought_together(events: DataFrame, top: int, min_shared: int) -> DataFrame:
    """Find the products most often bought with each product, and the fraction of its orders they are in."""
    return top_cooccurrences(build_order_baskets(events), top, min_shared).select(
        "product_id",
        col("position").alias("list_position"),
        "other_product_id",
        col("shared").alias("shared_orders"),
        (col("shared") / col("baskets")).alias("confidence"),
    )


def _group(product_id: Column, groups: int) -> Column:
    return pmod(xxhash64(product_id), lit(groups))


def _estimate_product_group_count(basket_sizes: DataFrame) -> int:
    """Estimate the group count that keeps tiles within ``LINES_PER_TILE``, given each basket's ``size``.

    A line item is sent to two tiles for each group its basket spans. The groups spanned are bounded
    by both the basket size and the group count, and either bound gives a sufficient estimate.
    """
    size = col("size").cast("double")
    num_items, sum_squares = (
        total or 0
        for total in basket_sizes.agg(F.sum(size), F.sum(size * size)).first()
    )
    min_groups = min(
        sqrt(2 * sum_squares / LINES_PER_TILE), 2 * num_items / LINES_PER_TILE
    )
    return ceil(max(min_groups, sqrt(2 * get_shuffle_parallelism(basket_sizes))))


def _in_tiles(fragments: DataFrame, groups: int) -> DataFrame:
    """Assign a ``tile`` to fragments that contain a product pair, merging duplicates before the shuffle."""
    products = col("products")
    other_products = col("partners")
    return (
        fragments.where((products != other_products) | (F.size(products) > 1))
        .groupBy(products, other_products)
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "tile",
            _group(products[0], groups) * groups + _group(other_products[0], groups),
        )
    )


def _rank_cooccurrences(
    fragments: DataFrame, line_items: DataFrame, groups: int, top: int, min_shared: int
) -> DataFrame:
    def count_tile(tile: pa.Table) -> pa.Table:
        return tile_counts.top_cooccurrences_in_tile(tile, top, min_shared)

    candidates = (
        _in_tiles(fragments, groups)
        .groupBy("tile")
        .applyInArrow(
            count_tile, "product_id bigint, other_product_id bigint, shared bigint"
        )
    )
    top_pairs = top_per_key(
        candidates, ["product_id"], [desc("shared"), "other_product_id"], top
    )
    support = line_items.groupBy("product_id").agg(F.sum("weight").alias("baskets"))
    return lookup_join(top_pairs, support, ["product_id"])
