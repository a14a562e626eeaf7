"""Tests that contraction preserves connected components in graphs too large for a single task."""

import random
from collections import defaultdict
from itertools import pairwise

from seatpost.operators.components import connected_components
from seatpost.session import overridden
from tests.support import collect_sorted_tuples


def test_finds_components_of_path_star_and_isolated_edges(spark):
    nodes = random.Random(0).sample(range(-500, 500), 500)
    path = nodes[:200]
    star = nodes[200:400]
    pairs = list(zip(nodes[400:450], nodes[450:]))
    edges = [*pairwise(path), *((star[0], node) for node in star), *pairs]
    edges_df = spark.createDataFrame(edges, "left long, right long")

    members = defaultdict(set)
    for node, component in collect_sorted_tuples(
        connected_components(edges_df, task_edges=120)
    ):
        members[component].add(node)

    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [path, star, *pairs])
    )
    assert all(component in members[component] for component in members)


def test_only_cross_partition_edges_are_coalesced(spark, monkeypatch):
    edges_df = spark.range(3000, numPartitions=3).selectExpr(
        "id AS left", "id + 1 AS right"
    )
    coalesced_counts = []
    original_coalesce = type(edges_df).coalesce

    def coalesce_spy(df, num_partitions):
        coalesced_counts.append(df.count())
        return original_coalesce(df, num_partitions)

    monkeypatch.setattr(type(edges_df), "coalesce", coalesce_spy)

    assert sorted(collect_sorted_tuples(connected_components(edges_df))) == [
        (node, 0) for node in range(3001)
    ]
    assert coalesced_counts == [2]


def test_large_partition_is_labelled_in_batches(spark):
    edges_df = spark.range(1000, numPartitions=2).selectExpr(
        "id AS left", "id + 2 AS right"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "800"}):
        labels = collect_sorted_tuples(connected_components(edges_df, task_edges=100))
    assert sorted(labels) == [(node, node % 2) for node in range(1002)]
