"""Range-partition ordered groups that are too large for one task into consecutive slices."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, from_json, get, lit, when

from seatpost.operators.keyed import get_shuffle_parallelism

# Spark config key that overrides each operator's default minimum slice size.
MIN_ROWS_SETTING = "spark.seatpost.slice.minRows"

MAX_CUTS = 10_000
_MIN_SLICES = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class SliceBoundaries:
    """The sorted positions at which skewed groups are split, capped at ``MAX_CUTS``.

    A position is a group id followed by integer order values. Boundaries are sampled, but the
    results do not depend on which ones are chosen. They are embedded in the plan as literals, so
    slice assignment is deterministic across task retries.
    """

    positions: Sequence[Sequence[int]] = ()

    @classmethod
    def sample(
        cls, df: DataFrame, group_id: Column, order: Sequence[Column], min_rows: int
    ) -> SliceBoundaries:
        """Sample boundaries that split groups into slices of about half the average rows per task.

        The target slice size is at least ``min_rows``, and inputs of only a few slices are not
        split. The sample size scales with the number of slices, not the number of rows.
        """
        min_rows = int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(min_rows)))
        row_count = df.count()
        if row_count <= _MIN_SLICES * min_rows:
            return cls()
        rows_per_slice = max(
            min_rows, row_count / min(2 * get_shuffle_parallelism(df), MAX_CUTS)
        )
        step = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
        sampled_rows = (
            df.sample(step / rows_per_slice, seed=0).select(group_id, *order).collect()
        )
        by_group = groupby(sorted(map(tuple, sampled_rows)), key=itemgetter(0))
        positions = [
            boundary
            for _, samples in by_group
            for boundary in list(samples)[step::step]
        ]
        return cls(positions[:MAX_CUTS])

    def __bool__(self) -> bool:
        return bool(self.positions)

    def is_cut(self, group_id: Column) -> Column:
        """Return whether the group has more than one slice."""
        return group_id.isin(sorted({position[0] for position in self.positions}))

    def slice_of(self, group_id: Column, order: Sequence[Column]) -> Column:
        """Return a row's slice index, which increases with ``order``, or 0 in unsplit groups."""
        if not self:
            return lit(0)
        boundaries = from_json(lit(json.dumps(self.positions)), "array<array<bigint>>")
        position = array(group_id, *order).cast("array<bigint>")
        strides = [2**bit for bit in reversed(range(len(self.positions).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(boundaries, index + stride - 1) <= position
            return when(can_advance, index + stride).otherwise(index)

        slice_index = aggregate(lit(strides), lit(0), advance)
        return when(self.is_cut(group_id), slice_index).otherwise(0)
