"""Skew-tolerant running aggregates over ordered groups.

A plain window sends a whole group to one task. Here a skewed group is split into slices, the
window runs within each slice, and the other slices' contributions are merged in from a small
table of per-slice aggregates. Groups of ordinary size are not split and incur no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    greatest,
    lag,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from seatpost.operators.keyed import lookup_join
from seatpost.operators.slices import SliceBoundaries
from seatpost.sources.workspace import checkpointed

MIN_SLICE_ROWS = 25_000


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    SO_FAR = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()

    def window(self, keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
        """Build the window specification for this frame."""
        group_window = Window.partitionBy(*keys)
        if self is WindowFrame.WHOLE:
            return group_window
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        ordered_window = group_window.orderBy(
            *(col.desc() if self is WindowFrame.AFTER else col for col in order)
        )
        return ordered_window.rowsBetween(
            Window.unboundedPreceding, 0 if self is WindowFrame.SO_FAR else -1
        )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to merge two partial results."""

    value: Column | str
    span: WindowFrame
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Sum ``value`` over the frame, defaulting to 0 if there are no non-null values."""
    return RunningAggregate(
        value, frame, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def running_count(
    condition: Column | None = None, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Count the rows in the frame that match ``condition``; by default, the 1-based row number."""
    return running_sum(lit(1) if condition is None else condition.cast("int"), frame)


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Compute the minimum non-null ``value`` in the frame."""
    return RunningAggregate(value, frame, F.min, least)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.SO_FAR
) -> RunningAggregate:
    """Compute the maximum non-null ``value`` in the frame.

    For a struct that starts with the order columns, this gives the latest value, as in an as-of
    join.
    """
    return RunningAggregate(value, frame, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered and sliced rows, reusable across multiple running aggregates."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column]
    _cuts: SliceBoundaries

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        stand_in: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group by ``keys``, which may be empty, and order by non-null integers without ties.

        Skew detection requires an extra read of the rows, so they are checkpointed. Passing
        ``stand_in`` skips the checkpoint unless a group is skewed. It should be a cheap-to-read
        proxy with roughly the same keys and order values, such as a raw log before deduplication
        and joins. If ``rows`` is itself cheap to read, it can be passed as ``stand_in``.
        """
        order = [F.col(col) if isinstance(col, str) else col for col in order]
        group_hash = xxhash64(lit(0), *keys)
        grouped = rows.withColumn("_group", group_hash)
        if stand_in is None:
            stand_in = rows = grouped = checkpointed(grouped)
        boundaries = SliceBoundaries.sample(stand_in, group_hash, order, MIN_SLICE_ROWS)
        if boundaries and stand_in is not rows:
            grouped = checkpointed(grouped)
        sliced = grouped.withColumn(
            "_slice", boundaries.slice_of(F.col("_group"), order)
        )
        return cls(sliced, ["_group", *keys], order, boundaries)

    @property
    def rows(self) -> DataFrame:
        """The rows with the aggregate columns added so far."""
        return self._rows.drop("_group", "_slice")

    def distinct(self) -> OrderedGroups:
        """Deduplicate rows, reusing the window shuffle. Only exact duplicates may tie in sort order."""
        row = struct(*self.rows.columns)
        slice_window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        flagged = self._rows.withColumn(
            "_repeat", lag(row).over(slice_window).eqNullSafe(row)
        )
        return replace(self, _rows=flagged.where(~F.col("_repeat")).drop("_repeat"))

    def add(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column per aggregate. Later calls may reference these columns."""
        slice_keys = [*self._keys, "_slice"]
        rows = self._rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    agg.span.window(slice_keys, self._order)
                )
                for name, agg in aggregates.items()
            }
        )
        if self._cuts:
            # Safe to broadcast: one row per slice of a split group, so at most 2 * MAX_CUTS rows.
            cross_slice_totals = broadcast(self._carried(aggregates))
            rows = lookup_join(rows, cross_slice_totals, slice_keys, match_nulls=True)
        merged_columns = {}
        for name, agg in aggregates.items():
            in_slice = F.col(name)
            cross_slice = F.col(f"_carried.{name}") if self._cuts else lit(None)
            if agg.span is WindowFrame.WHOLE:
                in_slice = coalesce(cross_slice, in_slice)
                cross_slice = lit(None)
            merged_columns[name] = agg.merge(in_slice, cross_slice)
        return replace(self, _rows=rows.withColumns(merged_columns).drop("_carried"))

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a split group, aggregate over the slices that its rows' frames cover."""
        per_slice = (
            self._rows.where(self._cuts.is_cut(F.col("_group")))
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        cross_slice_columns = []
        for name, agg in aggregates.items():
            frame = WindowFrame.BEFORE if agg.span is WindowFrame.SO_FAR else agg.span
            window = frame.window(self._keys, [F.col("_slice")])
            cross_slice_columns.append(agg.aggregate(name).over(window).alias(name))
        return per_slice.select(
            *self._keys, "_slice", struct(*cross_slice_columns).alias("_carried")
        )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    stand_in: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates in one step. See ``OrderedGroups.of`` for the other arguments."""
    return OrderedGroups.of(rows, keys, order, stand_in).add(**aggregates).rows


def assign_ids(
    rows: DataFrame, order: Sequence[Column | str], after: int, name: str = "id"
) -> DataFrame:
    """Assign consecutive ids to all rows in ``order``, starting at ``after + 1``."""
    numbered = with_running_totals(rows, [], order, **{name: running_count()})
    return numbered.withColumn(name, F.col(name) + after)


def highest_id(table: DataFrame) -> int:
    """Return the maximum ``id`` in a table, or 0 if it is empty."""
    return table.agg(F.max("id")).first()[0] or 0
