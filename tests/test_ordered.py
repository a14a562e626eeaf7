"""Tests that sliced running totals match window functions and that skewed groups are split."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile,
    struct,
    when,
    zeroifnull,
)

from seatpost.operators import ordered
from seatpost.operators.ordered import OrderedGroups, WindowFrame
from seatpost.operators.percentiles import exact_percentiles
from seatpost.operators.slices import SliceBoundaries
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

WINDOW_FRAMES = {
    WindowFrame.SO_FAR: (Window.unboundedPreceding, 0),
    WindowFrame.BEFORE: (Window.unboundedPreceding, -1),
    WindowFrame.AFTER: (1, Window.unboundedFollowing),
    WindowFrame.WHOLE: (Window.unboundedPreceding, Window.unboundedFollowing),
}


@pytest.fixture(scope="module")
def readings(spark):
    """Return a DataFrame with two hot keys (one null) and many ties in the first sort column."""
    choice = random.Random(0).choice
    keys = ["hot"] * 8 + [None] * 5 + list("abcdefg")
    times = [-(2**63), -1, 0, 0, 0, 0, 5, 2**63 - 1]
    rows = [
        (choice(keys), choice(times), n, choice([None, None, *range(-9, 9)]))
        for n in range(900)
    ]
    return spark.createDataFrame(rows, "key string, time bigint, n bigint, value int")


@pytest.mark.parametrize("sliced", [False, True])
def test_running_totals_match_window_functions(request, readings, sliced):
    if sliced:
        request.getfixturevalue("tiny_slices")
    running_totals, window_exprs = {}, {}
    for frame, bounds in WINDOW_FRAMES.items():
        window = Window.partitionBy("key").orderBy("time", "n").rowsBetween(*bounds)
        running_totals[f"sum_{frame.name}"] = ordered.running_sum("value", frame)
        window_exprs[f"sum_{frame.name}"] = zeroifnull(F.sum("value").over(window))
        running_totals[f"count_{frame.name}"] = ordered.running_count(
            col("value") > 0, frame
        )
        window_exprs[f"count_{frame.name}"] = count_if(col("value") > 0).over(window)
        running_totals[f"min_{frame.name}"] = ordered.running_min("value", frame)
        window_exprs[f"min_{frame.name}"] = F.min("value").over(window)
        running_totals[f"max_{frame.name}"] = ordered.running_max(
            struct("time", "n"), frame
        )
        window_exprs[f"max_{frame.name}"] = F.max(struct("time", "n")).over(window)

    result_df = ordered.with_running_totals(
        readings, ["key"], ["time", "n"], **running_totals
    )

    assert_same_rows(result_df, readings.withColumns(window_exprs))


def test_running_totals_can_be_chained(spark, tiny_slices):
    groups = OrderedGroups.of(spark.range(300), [], ["id"]).add(
        nth=ordered.running_count()
    )
    result_df = groups.add(triangle=ordered.running_sum("nth")).rows
    assert collect_sorted_tuples(result_df, "nth", "triangle") == [
        (n, n * (n + 1) // 2) for n in range(1, 301)
    ]


def test_assigns_consecutive_ids_in_sort_order(spark, tiny_slices):
    df = spark.range(500).select((col("id") * -7).alias("line"))
    numbered_df = ordered.assign_ids(df, ["line"], after=41)
    assert [row_id for _, row_id in collect_sorted_tuples(numbered_df)] == list(
        range(42, 542)
    )


def test_only_skewed_groups_are_split_and_slice_size_is_bounded(spark):
    group_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(300_000).withColumn("group", group_key)

    boundaries = SliceBoundaries.sample(df, col("group"), [col("id")], min_rows=1000)

    slice_sizes_df = df.groupBy(
        "group", boundaries.slice_of(col("group"), [col("id")])
    ).count()
    assert {position[0] for position in boundaries.positions} == {-1}
    assert max(row["count"] for row in collect_rows(slice_sizes_df)) < 300_000 / 8


def test_exact_percentiles_match_builtin_percentile(readings, tiny_slices):
    non_null_df = readings.dropna(subset="value")
    percentiles = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}
    builtin_exprs = [
        percentile("value", fraction).alias(name)
        for name, fraction in percentiles.items()
    ]
    assert_same_rows(
        exact_percentiles(non_null_df, ["key"], "value", percentiles),
        non_null_df.groupBy("key").agg(count("*").alias("measured"), *builtin_exprs),
    )
