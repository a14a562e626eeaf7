"""Personalized recommendations using item-based collaborative filtering.

For each product, the model stores the products that its buyers also buy. A buyer's candidates
are the neighbours of their own purchases, so scoring scales with the number of purchases rather
than with buyers times products.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from seatpost.operators.keyed import lookup_join, union_by_name, top_per_key
from seatpost.operators.market.baskets import top_weighted_cooccurrences
from seatpost.operators.market.orders import ORDER_CREATED, is_event, is_real_line
from seatpost.operators.ordered import assign_ids
from seatpost.sources.store import CommitMarker, Store, Table
from seatpost.sources.workspace import checkpointed

# Number of neighbours stored per product, which determines the model size.
NUM_NEIGHBOURS = 20

# Purchase histories are never truncated. Those longer than this are down-weighted proportionally,
# so a wholesaler who buys everything contributes little to any one pair.
TYPICAL_HISTORY_LENGTH = 50
_FULL_WEIGHT = 10_000

# Exponent controlling how strongly a neighbour's weight is discounted for overall popularity.
POPULARITY_DISCOUNT = 0.25

_PURCHASE_KEY = ["buyer_id", "product_id"]


def get_first_purchases(events: DataFrame) -> DataFrame:
    """Return the earliest order ``ts`` for each buyer and product."""
    orders = events.where(is_event(ORDER_CREATED) & col("buyer_id").isNotNull())
    lines = orders.select("buyer_id", "ts", explode("products").alias("line"))
    valid_lines = lines.where(is_real_line(col("line")))
    return valid_lines.groupBy("buyer_id", "line.product_id").agg(
        F.min("ts").alias("ts")
    )


@dataclass(frozen=True)
class Recommender:
    """Maps each ``product_id`` to ``suggestions`` for the buyers who own it.

    Besides its neighbours, each product suggests the ``list_length`` next most popular products
    with zero weight. A null sentinel product, implicitly owned by every buyer, suggests the best
    sellers. These fallbacks always include the most popular products a buyer has not purchased,
    regardless of how many they own.
    """

    suggestions: DataFrame
    list_length: int

    @classmethod
    def train(
        cls, purchases: DataFrame, list_length: int, neighbours: int = NUM_NEIGHBOURS
    ) -> Recommender:
        """Train on ``get_first_purchases`` output, keeping the top ``neighbours`` per product."""
        buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
        ranking = assign_ids(
            buyer_counts, [-col("buyers"), "product_id"], after=0, name="rank"
        )
        nearest = _find_nearest_neighbours(purchases, ranking, neighbours)
        pairs = union_by_name(nearest, _next_most_popular(ranking, list_length))
        suggestion = struct(
            col("other_product_id").alias("product_id"), "rank", "weight"
        )
        suggestions = pairs.groupBy("product_id").agg(
            collect_list(suggestion).alias("suggestions")
        )
        return cls(suggestions, list_length)

    def candidates(self, purchases: DataFrame) -> DataFrame:
        """Return each buyer's unpurchased candidates, with ``score`` and popularity ``rank``."""
        owned = purchases.select(_PURCHASE_KEY)
        seed_items = union_by_name(owned, purchases.select("buyer_id").distinct())
        suggested = lookup_join(
            seed_items, self.suggestions, ["product_id"], "inner", match_nulls=True
        )
        return (
            union_by_name(suggested.select("buyer_id", inline("suggestions")), owned)
            .groupBy(_PURCHASE_KEY)
            .agg(
                F.sum("weight").alias("score"),
                F.min("rank").alias("rank"),
                bool_or(col("rank").isNull()).alias("owned"),
            )
            .where("NOT owned")
            .drop("owned")
        )

    def lists(self, candidates: DataFrame, personal: bool = True) -> DataFrame:
        """Return each buyer's top ``candidates``, by score if ``personal``, else by popularity."""
        order_by = [desc("score"), "rank"] if personal else ["rank"]
        top_candidates = top_per_key(
            candidates, ["buyer_id"], order_by, self.list_length
        )
        position = col("position").alias("list_position")
        return top_candidates.select("buyer_id", position, "product_id", "score")

    def save(self, store: Store) -> None:
        """Save this as the store's current model."""
        table = Table("suggestions").replace(self.suggestions)
        store.commit(table, CommitMarker("list_length", self.list_length))

    @classmethod
    def load(cls, store: Store) -> Recommender:
        """Load the most recently saved model from ``store``."""
        return cls(store.read("suggestions"), store.marks["list_length"])


def hit_rate(recommendations: DataFrame, later_purchases: DataFrame) -> float | None:
    """Return the fraction of buyers who later bought a product recommended to them.

    Only buyers with both recommendations and a later new purchase are counted.
    """
    flagged = union_by_name(
        recommendations.select(*_PURCHASE_KEY, lit(True).alias("listed")),
        later_purchases.select(*_PURCHASE_KEY, lit(True).alias("bought")),
    )
    flag_aggs = [bool_or("listed").alias("listed"), bool_or("bought").alias("bought")]
    buyers = (
        flagged.groupBy(_PURCHASE_KEY)
        .agg(*flag_aggs)
        .groupBy("buyer_id")
        .agg(*flag_aggs, count_if(col("listed") & col("bought")).alias("hits"))
    )
    eligible_buyers = buyers.where("listed AND bought")
    return eligible_buyers.agg(avg((col("hits") > 0).cast("double"))).first()[0]


def _find_nearest_neighbours(
    purchases: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Return each product's nearest neighbours, weighted by discounted co-purchase rate."""
    damping = least(lit(1.0), TYPICAL_HISTORY_LENGTH / F.count("*"))
    weights = purchases.groupBy("buyer_id").agg(
        ceil(_FULL_WEIGHT * damping).alias("weight")
    )
    lines = lookup_join(purchases.select(_PURCHASE_KEY), weights, ["buyer_id"])
    lines = checkpointed(lines.withColumnRenamed("buyer_id", "basket_id"))
    popularity = ranking.withColumnRenamed("product_id", "other_product_id")
    pairs = lookup_join(
        top_weighted_cooccurrences(lines, count), popularity, ["other_product_id"]
    )
    copurchase_rate = col("shared") / col("baskets")
    return pairs.withColumn(
        "weight", copurchase_rate / F.pow("buyers", POPULARITY_DISCOUNT)
    )


def _next_most_popular(ranking: DataFrame, count: int) -> DataFrame:
    """Pair each product with the next ``count`` by popularity; the null product has rank 0."""
    preceding_ranks = sequence(greatest(col("rank") - count, lit(0)), col("rank") - 1)
    successors = ranking.select(
        col("product_id").alias("other_product_id"),
        "rank",
        lit(0.0).alias("weight"),
        explode(preceding_ranks).alias("ahead"),
    )
    predecessors = ranking.select("product_id", col("rank").alias("ahead"))
    return successors.join(predecessors, "ahead", "left")
