"""Connected components of a graph of any size or shape."""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from seatpost.operators import union_find
from seatpost.operators.keyed import lookup_join
from seatpost.sources.workspace import materialize_to_parquet

# Pickle union_find by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(union_find)

_LABELS_SCHEMA = "node bigint, component bigint"


def apply_component_labels(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component label of ``node_col``, defaulting to the node's id."""
    labels = labels.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    labelled = lookup_join(df, labels, [node_col])
    return labelled.withColumn(output_col, coalesce("_label", node_col)).drop("_label")


def connected_components(
    edges: DataFrame, task_edges: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Label each ``node`` with a representative node of its connected ``component``.

    ``edges`` must be a materialized table with ``left`` and ``right`` columns. Each partition is
    labelled locally in chunks of about ``task_edges`` edges. Labels that share a node are then
    linked, and only that label graph has to be resolved across partitions.
    """
    edges = edges.select("left", "right")
    if edges.rdd.getNumPartitions() <= 1:
        return _label_by_contraction(edges, task_edges, seed)
    local_labels = materialize_to_parquet(
        edges.mapInArrow(union_find.make_chunked_labeler(task_edges), _LABELS_SCHEMA)
    )
    labels = materialize_to_parquet(
        local_labels.groupBy("node").agg(F.min("component").alias("component"))
    )
    label_edges = apply_component_labels(
        local_labels.withColumnRenamed("component", "right"), "node", labels, "left"
    )
    label_edges = label_edges.where(col("left") != col("right")).select("left", "right")
    merged_labels = _label_by_contraction(
        materialize_to_parquet(label_edges.distinct()), task_edges, seed
    )
    return materialize_to_parquet(
        apply_component_labels(labels, "component", merged_labels, "component")
    )


def _label_by_contraction(edges: DataFrame, task_edges: int, seed: int) -> DataFrame:
    """Label connected components regardless of how the edges are partitioned.

    A graph with more than ``task_edges`` edges is contracted first: each node is relabelled with
    the lowest-hash node in its neighbourhood, shrinking any graph by a constant factor on average
    (Łącki, Mirrokni and Włodarczyk, 2018). Contraction uses only aggregations and lookup joins,
    so there is no limit on node degree.
    """
    if edges.count() <= task_edges:
        return materialize_to_parquet(
            edges.coalesce(1).mapInArrow(union_find.label_nodes, _LABELS_SCHEMA)
        )

    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    min_endpoint = least(build_sort_key("left"), build_sort_key("right")).alias("to")
    endpoints = edges.select(
        explode(array("left", "right")).alias("node"), min_endpoint
    )
    labels = materialize_to_parquet(
        endpoints.groupBy("node").agg(F.min("to")["id"].alias("component"))
    )
    relabelled = apply_component_labels(
        apply_component_labels(edges, "left", labels, "left"), "right", labels, "right"
    )
    contracted_edges = relabelled.where(col("left") != col("right")).select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    merged_labels = _label_by_contraction(
        materialize_to_parquet(contracted_edges.distinct()), task_edges, seed + 1
    )
    return materialize_to_parquet(
        apply_component_labels(labels, "component", merged_labels, "component")
    )
