"""Skew-tolerant joins and aggregations by key."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    expr,
    grouping_id,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from seatpost.sources.workspace import checkpointed

# Maximum number of 64-bit keys that ``BatchKeys`` broadcasts.
MAX_BROADCAST_KEYS = 1_000_000

_MAX_RANGES = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed join only if the join itself shuffles both sides,
    which it would not do for a table just grouped by the join keys. The null-safe comparison
    hashes the keys differently, forcing shuffles that AQE can split.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    if not match_nulls:
        lookup = lookup.dropna(subset=list(keys))
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def fan_out_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a salted, null-safe, many-to-many inner join.

    Small inputs can produce a huge output, which hides the skew from AQE. To balance the work,
    ``rows`` is salted by ``spread_by`` across a fixed number of partitions, and each row of
    ``table`` is replicated only for the salt values that occur with its key.
    """
    num_partitions = get_shuffle_parallelism(rows)
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_partitions)))
    salts = salted.select(*keys, "_salt").distinct()
    salted_key = struct(*keys, "_salt")
    replicated = lookup_join(table, salts, keys, "inner", match_nulls=True).withColumn(
        "_key", salted_key
    )
    repartitioned = salted.withColumn("_key", salted_key).repartition(
        num_partitions, "_key"
    )
    return repartitioned.join(replicated.drop(*keys, "_salt"), "_key").drop(
        "_key", "_salt"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, with optional per-key ``aggregates``."""
    return _pick_per_key(min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with optional per-key ``aggregates``."""
    return _pick_per_key(max_by, rows, keys, order, aggregates)


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [column for column in rows.columns if column not in keys]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*keys, "_row.*", *aggregates)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top: int
) -> DataFrame:
    """Return the first ``top`` rows per key by ``order``, with a 1-based ``position``.

    Spark applies a small rank limit both before and after the shuffle, so each task emits at most
    ``top`` rows per key and a hot key never sends all its rows to one partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= top)


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``, using null-safe equality."""
    return lookup_join(rows, other.select(*keys), keys, "left_anti", match_nulls=True)


class BatchKeys:
    """A batch's integer keys, used to prune large tables to the rows relevant to that batch.

    Incremental jobs must avoid scanning or shuffling their full history on every run. Small key
    sets are broadcast, and a few covering range predicates are pushed down to the scan, so that
    a single old outlier does not force a read of every file in between. Larger key sets fall back
    to a single min/max range.
    """

    def __init__(self, batch: DataFrame, key_col: str):
        self._column = key_col
        self._keys = batch.select(col(key_col).alias("_batch_key")).dropna()
        values = self._keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()[0].to_numpy()
        if len(values) > MAX_BROADCAST_KEYS:
            self._runs = None
            self._extent = batch.agg(F.min(key_col), F.max(key_col)).first()
        else:
            values = np.unique(values)
            widest_gaps = np.argsort(np.diff(values.astype(float)))[1 - _MAX_RANGES :]
            self._runs = (
                np.split(values, np.sort(widest_gaps) + 1) if len(values) else []
            )

    def narrow(self, table: DataFrame, key: Column | None = None) -> DataFrame:
        """Filter ``table`` to the batch's keys. The result may include false positives.

        ``key`` defaults to the column with the same name as the batch's key column.
        """
        key = col(self._column) if key is None else key
        if self._runs is None:
            return table.where(key.between(*self._extent))
        ranges = [(int(run[0]), int(run[-1])) for run in self._runs]
        return self._matching(table, key, ranges, col("_batch_key"))

    def narrow_text(self, table: DataFrame) -> DataFrame:
        """Like ``narrow``, for a table that stores the key as a plain decimal string."""
        key = col(self._column)
        if self._runs is None:
            return self.narrow(table, key.try_cast("bigint"))
        string_runs = [list(map(str, run.tolist())) for run in self._runs]
        ranges = [(min(values), max(values)) for values in string_runs]
        return self._matching(table, key, ranges, col("_batch_key").cast("string"))

    def _matching(
        self, table: DataFrame, key: Column, ranges: list, batch_key: Column
    ) -> DataFrame:
        in_range = table.where(
            reduce(or_, (key.between(*bounds) for bounds in ranges), lit(False))
        )
        return in_range.join(broadcast(self._keys), key == batch_key, "left_semi")


class BloomKeyFilter:
    """An alternative to ``BatchKeys`` for large key sets scattered across a table's key range.

    Broadcasts a Bloom filter of ``MAX_BROADCAST_KEYS`` 64-bit words to prune tables without a
    shuffle. The false positive rate is about 1% with three million keys, and 20% with twenty
    million.
    """

    def __init__(self, batch: DataFrame, key_col: str):
        self._column = key_col
        hashed = self._hashed(batch.select(key_col).dropna(), col(key_col))
        aggregates = bit_or("_bits").alias("_set"), F.min(key_col), F.max(key_col)
        words = (
            hashed.groupBy("_word")
            .agg(*aggregates)
            .toDF("_slot", "_set", "low", "high")
        )
        words = checkpointed(words)
        self._words = broadcast(words.select("_slot", "_set"))
        self._extent = words.agg(F.min("low"), F.max("high")).first()

    def narrow(self, table: DataFrame, key: Column | None = None) -> DataFrame:
        """See ``BatchKeys.narrow``."""
        key = col(self._column) if key is None else key
        in_range = self._hashed(table.where(key.between(*self._extent)), key)
        might_contain = expr("_word = _slot AND (_bits & _set) = _bits")
        return in_range.join(self._words, might_contain, "left_semi").drop(
            "_word", "_bits"
        )

    def narrow_text(self, table: DataFrame) -> DataFrame:
        """Like ``narrow``, for a table that stores the key as a plain decimal string."""
        return self.narrow(table, col(self._column).try_cast("bigint"))

    @staticmethod
    def _hashed(rows: DataFrame, key: Column) -> DataFrame:
        """Add each key's Bloom filter word index (``_word``) and the mask of its two bits (``_bits``)."""
        bitmask = (
            "shiftleft(1L, int(_hash >>> 58)) | shiftleft(1L, int((_hash >>> 52) & 63))"
        )
        bloom_cols = {
            "_word": pmod("_hash", lit(MAX_BROADCAST_KEYS)),
            "_bits": expr(bitmask),
        }
        hashed = rows.withColumn("_hash", xxhash64(key.cast("bigint")))
        return hashed.withColumns(bloom_cols).drop("_hash")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing existing rows with the same key."""
    return anti_join(target, updates, keys).unionByName(updates)


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by combines tables with one pre-aggregated shuffle and no join.
    """
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def rollup_subtotals(
    rows: DataFrame, levels: Sequence[Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Compute subtotals for ``levels`` (finest first) and a grand total, indexed by ``rollup_level``.

    A null placeholder row ensures a grand total on empty input, so aggregates must ignore nulls.
    """
    group_cols, levels = levels[0], [*levels, ()]
    rollup_level = when(lit(False), None)
    for index, grouping_set in enumerate(levels):
        grouping_bits = "".join(
            "0" if column in grouping_set else "1" for column in group_cols
        )
        rollup_level = rollup_level.when(grouping_id() == int(grouping_bits, 2), index)
    placeholder = rows.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    grouped = union_by_name(
        rows.withColumn("_real", lit(True)), placeholder
    ).groupingSets(levels, *group_cols)
    totals = grouped.agg(
        rollup_level.alias("rollup_level"),
        bool_or("_real").alias("_real"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    should_keep = col("_real") | (col("rollup_level") == len(levels) - 1)
    return totals.where(should_keep).select("rollup_level", *group_cols, *aggregates)


def get_shuffle_parallelism(rows: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
