"""Deduplicate spans of lines using content-defined chunking. Runs entirely in the JVM.

A rolling hash is computed over the line hashes, and a chunk ends at each local minimum. A boundary
depends only on the nearby lines, so a passage splits into the same chunks wherever it appears,
except at its two ends. Those ends, and passages shorter than a chunk, are covered by a sliding
window of a few lines.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from seatpost.llm.runtime import (
    ROW_KEY,
    broadcast_if_small,
    row_key,
    stored,
    join_findings,
)
from seatpost.operators.keyed import lookup_join


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return get(transform(array(value), body), 0)


def _rolling_hashes(hashes: Column, window_size: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window_size`` lines ending at each line."""

    def hash_window(acc: Column, line_index: Column) -> Column:
        for lag in range(1, window_size):
            prev_hash = coalesce(get(hashes, line_index - lag), lit(0))
            rotated = shiftleft(prev_hash, lag).bitwiseOR(
                shiftrightunsigned(prev_hash, 64 - lag)
            )
            acc = acc.bitwiseXOR(rotated)
        return acc

    return transform(hashes, hash_window)


def _chunk_boundaries(rolling_hashes: Column, min_lines: int) -> Column:
    """Return the starting line index of each chunk, followed by the line count."""
    n_lines = size(rolling_hashes)

    def is_boundary(line_index: Column) -> Column:
        neighbours = [
            line_index - 1 + offset
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        is_local_min = reduce(
            and_,
            (
                get(rolling_hashes, line_index - 1) < get(rolling_hashes, i)
                for i in neighbours
            ),
        )
        is_interior = line_index.between(min_lines, n_lines - min_lines)
        return (
            (line_index == 0) | (line_index == n_lines) | (is_interior & is_local_min)
        )

    return F.filter(sequence(lit(0), n_lines), is_boundary)


def split_into_chunks(text: Column, window_size: int = 2, min_lines: int = 2) -> Column:
    """Split text into chunks, each with its ``first`` line, exclusive ``end`` and ``content``.

    A chunk has at least ``min_lines`` lines, unless the text is shorter, and
    ``2 * min_lines - 1`` lines on average.
    """
    if min_lines < 2 or not 0 < window_size < 64:
        raise ValueError("min_lines must be at least 2, and window from 1 to 63")

    def chunk_lines(lines: Column) -> Column:
        def build_chunk(first: Column, end: Column) -> Column:
            content = _span_content(lines, first, end)
            return struct(
                first.alias("first"), end.alias("end"), content.alias("content")
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            n_chunks = size(boundaries) - 1
            return zip_with(
                F.slice(boundaries, 1, n_chunks),
                F.slice(boundaries, 2, n_chunks),
                build_chunk,
            )

        line_hashes = transform(lines, lambda line: xxhash64(line))
        rolling_hashes = _let(
            line_hashes, lambda hashes: _rolling_hashes(hashes, window_size)
        )
        return _let(
            _let(rolling_hashes, lambda hashes: _chunk_boundaries(hashes, min_lines)),
            split_at_boundaries,
        )

    return _let(split(text, "\n"), chunk_lines)


def _span_content(lines: Column, first: Column, end: Column) -> Column:
    return array_join(F.slice(lines, first + 1, end - first), "\n")


def _sliding_windows(text: Column, min_lines: int) -> Column:
    """Return every window of ``min_lines`` non-blank lines, in the ``split_into_chunks`` schema."""

    def build_windows(lines: Column) -> Column:
        def build_window(first: Column, last: Column) -> Column:
            content = _span_content(lines, first, last + 1)
            return struct(
                first.alias("first"), (last + 1).alias("end"), content.alias("content")
            )

        def slide_over_indices(indices: Column) -> Column:
            n_windows = greatest(size(indices) - min_lines + 1, lit(0))
            return zip_with(
                F.slice(indices, 1, n_windows),
                F.slice(indices, min_lines, n_windows),
                build_window,
            )

        non_blank_indices = transform(lines, lambda line, i: when(line.rlike(r"\S"), i))
        return _let(array_compact(non_blank_indices), slide_over_indices)

    return _let(split(text, "\n"), build_windows)


def _chunk_hash(content: Column) -> Column:
    """Hash a chunk or window to get the key used for counting duplicates."""
    return xxhash64(content)


def _hashed_spans(text: Column, window_size: int, min_lines: int) -> Column:
    """Return the ``first`` line, ``end`` and ``hash`` of each window and each multi-line chunk."""

    def hash_spans(spans: Column, span_type: int) -> Column:
        # Hash the span type too, or a chunk and a window on the same lines would match each other.
        def with_hash(span: Column) -> Column:
            span_hash = xxhash64(lit(span_type), _chunk_hash(span["content"]))
            return span.withField("hash", span_hash).dropFields("content")

        return transform(spans, with_hash)

    chunks = split_into_chunks(text, window_size, min_lines)
    multi_line_chunks = F.filter(
        chunks, lambda chunk: chunk["content"].rlike(r"\S[^\S\n]*+\n\s*+\S")
    )
    return concat(
        hash_spans(multi_line_chunks, 0),
        hash_spans(_sliding_windows(text, min_lines), 1),
    )


def _with_contents(text: Column, spans: Column) -> Column:
    """Add a ``content`` field to each span, extracted from ``text``."""

    def add_contents(lines: Column) -> Column:
        def with_content(span: Column) -> Column:
            return span.withField(
                "content", _span_content(lines, span["first"], span["end"])
            )

        return transform(spans, with_content)

    return _let(split(text, "\n"), add_contents)


def _merged(numbers: Column) -> Column:
    """Merge sorted, distinct line numbers into spans of consecutive lines."""
    first_lines = F.filter(
        numbers, lambda line, i: ~get(numbers, i - 1).eqNullSafe(line - 1)
    )
    last_lines = F.filter(
        numbers, lambda line, i: ~get(numbers, i + 1).eqNullSafe(line + 1)
    )
    return zip_with(
        first_lines,
        last_lines,
        lambda first, last: struct(first.alias("first"), (last + 1).alias("end")),
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the given line ``spans`` from the text. They must be sorted and disjoint."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["first"], size(lines))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(segments), "\n")

    return _let(split(text, "\n"), join_remaining_lines)


def _broadcast_if_few_spans(df: DataFrame, spans_col: str) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its total span count is small."""
    return broadcast_if_small(df, df.agg(F.sum(size(spans_col))).first()[0] or 0)


def remove_repeated_chunks(
    docs: DataFrame, window_size: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate spans of lines from ``text``, keeping the first occurrence.

    A span is any window with ``min_lines`` non-blank lines, or any chunk with at least two. Hashes
    only select candidates, which are then compared byte for byte. Occurrences are ordered by
    ``doc_id`` (nulls first), then by line. Duplicates within a document are also removed, in full
    even if they overlap the first occurrence. All rows and columns are returned, plus
    ``removed_chunks`` (the number of disjoint spans removed) and ``removed_lines``, which overwrite
    any columns with those names. Null text stays null, and text with every line removed becomes
    empty. Rows with the same id are ordered by text hash, and identical rows get the same result.
    Empty input returns no rows.
    """
    keyed_df = docs.select(*row_key(), "text")
    spans_df = keyed_df.select(
        *ROW_KEY, inline(_hashed_spans(col("text"), window_size, min_lines))
    )
    spans_df = stored(spans_df)
    duplicate_hashes_df = stored(
        spans_df.groupBy("hash").count().where("count > 1").select("hash")
    )
    candidate_spans_df = lookup_join(
        spans_df, broadcast_if_small(duplicate_hashes_df), ["hash"], "left_semi"
    ).groupBy(*ROW_KEY)
    candidate_spans_df = stored(
        candidate_spans_df.agg(
            collect_set(struct("first", "end", "hash")).alias("spans")
        )
    )
    candidate_docs_df = lookup_join(
        keyed_df,
        _broadcast_if_few_spans(candidate_spans_df, "spans"),
        ROW_KEY,
        "inner",
        match_nulls=True,
    )
    spans_with_content = _with_contents(col("text"), col("spans"))
    candidates_df = stored(
        candidate_docs_df.select(*ROW_KEY, inline(spans_with_content))
    )

    position = struct(*ROW_KEY, "first")
    originals_df = candidates_df.groupBy("hash", "content").agg(
        F.min(position).alias("original")
    )
    duplicates_df = lookup_join(candidates_df, originals_df, ["hash", "content"]).where(
        position != col("original")
    )
    duplicate_lines_df = duplicates_df.select(
        *ROW_KEY, explode(sequence("first", col("end") - 1)).alias("line")
    )
    merged_spans = _let(sort_array(collect_set("line")), _merged)
    removals_df = stored(
        duplicate_lines_df.groupBy(*ROW_KEY).agg(merged_spans.alias("cuts"))
    )

    spans_to_remove = col("cuts")
    text = col("row.text")
    n_removed_lines = aggregate(
        spans_to_remove, lit(0), lambda acc, span: acc + span["end"] - span["first"]
    )
    columns = {name: col("row")[name] for name in docs.columns} | {
        "text": when(spans_to_remove.isNull(), text).otherwise(
            _remove_line_spans(text, spans_to_remove)
        ),
        "removed_chunks": coalesce(array_size(spans_to_remove), lit(0)),
        "removed_lines": coalesce(n_removed_lines, lit(0)),
    }
    joined_df = join_findings(docs, _broadcast_if_few_spans(removals_df, "cuts"))
    return joined_df.select([column.alias(name) for name, column in columns.items()])
