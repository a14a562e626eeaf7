"""Tests for keyed joins and aggregations, and the query plans that handle data skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id, when

from seatpost.operators import keyed
from seatpost.session import overridden
from tests.support import assert_same_rows, get_final_plan, collect_sorted_tuples


def make_skewed_df(spark, num_rows: int):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def test_lookup_join_on_aggregate_enables_aqe_skew_join(spark):
    skewed_df = make_skewed_df(spark, 200_000)
    lookup_df = spark.range(5000).groupBy((col("id") % 500).alias("key")).count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with overridden(spark, skew_conf):
        baseline_df = (
            skewed_df.join(lookup_df, "key", "left")
            .groupBy("key")
            .agg(F.sum(expr("id * count")))
        )
        result_df = (
            keyed.lookup_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum(expr("id * count")))
        )
        assert "skew=true" not in get_final_plan(baseline_df)
        assert "skew=true" in get_final_plan(result_df)
        assert_same_rows(result_df, baseline_df)


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame([(None,), (0,), (1,)], "key int")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one")], "key int, name string"
    )
    assert collect_sorted_tuples(
        keyed.lookup_join(df, lookup_df, ["key"], "inner")
    ) == [(1, "one")]
    matched_df = keyed.lookup_join(df, lookup_df, ["key"], "inner", match_nulls=True)
    assert collect_sorted_tuples(matched_df) == [(None, "none"), (1, "one")]
    assert collect_sorted_tuples(keyed.anti_join(df, lookup_df, ["key"])) == [(0,)]


def test_fan_out_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = make_skewed_df(spark, 600)
    right_df = make_skewed_df(spark, 30).withColumnRenamed("id", "item")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = keyed.fan_out_join(left_df, right_df, ["key"], spread_by="id")
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert (
            joined_df.where("key = 0").select(spark_partition_id()).distinct().count()
            > 3
        )


@pytest.mark.parametrize("limit", [2, 3])
def test_history_filter_broadcasts_keys_only_for_small_batches(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", limit)
    batch_df = spark.range(10, 17, 3)
    history_df = spark.range(0, 100, 2)

    filtered_df = keyed.BatchKeys(batch_df, "id").narrow(history_df, col("id"))

    assert ("Broadcast" in get_final_plan(filtered_df)) == (limit == 3)
    assert filtered_df.count() == (2 if limit == 3 else 4)
    string_ids_df = history_df.select(col("id").cast("string"))
    assert (
        keyed.BatchKeys(batch_df, "id").narrow_text(string_ids_df).count()
        == filtered_df.count()
    )
    assert keyed.BatchKeys(batch_df.limit(0), "id").narrow(history_df).isEmpty()


def test_top_per_key_limits_rows_before_shuffle(spark):
    top_df = keyed.top_per_key(make_skewed_df(spark, 3000), ["key"], [desc("id")], 2)
    assert collect_sorted_tuples(top_df.where("key = 0"), "position", "id") == [
        (1, 2997),
        (2, 2994),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_rollup_distinguishes_null_group_from_total_and_handles_empty_input(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 4)], "name string, value int"
    )
    totals_df = keyed.rollup_subtotals(df, [["name"]], values=count("value"))
    assert collect_sorted_tuples(totals_df) == [(0, None, 1), (0, "a", 2), (1, None, 3)]
    empty_input_totals_df = keyed.rollup_subtotals(
        df.limit(0), [["name"]], values=count("value")
    )
    assert collect_sorted_tuples(empty_input_totals_df) == [(1, None, 0)]
