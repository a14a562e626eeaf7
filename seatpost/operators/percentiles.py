"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from seatpost.operators.ordered import WindowFrame, with_running_totals, running_sum


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count (``measured``) and named percentiles of a non-null integer column per key.

    Percentile p is interpolated linearly at position p * (n - 1) of the n sorted values. Spark's
    ``percentile`` does the same but collects all of a group's values in one task's memory; this
    function locates the positions from cumulative value counts instead.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    cumulative_counts = with_running_totals(
        value_counts,
        keys,
        [value_col],
        reached=running_sum("copies"),
        measured=running_sum("copies", WindowFrame.WHOLE),
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("reached") > position, col(value_col)))

    def interpolate_percentile(fraction: float) -> Column:
        position = (col("measured") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative_counts.groupBy(*keys, "measured").agg(
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in percentiles.items()
        )
    )
