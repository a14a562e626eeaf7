"""Test that duplicate line chunks are removed at any offset and all other text is preserved."""

import random
from itertools import pairwise

from pyspark.sql.functions import col, length

from seatpost.llm import line_chunks, runtime
from seatpost.llm.line_chunks import split_into_chunks, remove_repeated_chunks
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

SHARED_LINES = [prose(seed, 6) for seed in range(60)]


def make_doc_with_lines(doc_id: int, lines: list[str]) -> tuple[int, str]:
    unique_lines = [prose(1000 * doc_id + i, 6) for i in range(doc_id + 3)]
    return doc_id, "\n".join([*unique_lines[:doc_id], *lines, *unique_lines[doc_id:]])


ROWS = [
    *(make_doc_with_lines(doc_id, SHARED_LINES) for doc_id in range(1, 6)),
    make_doc_with_lines(6, [line.upper() for line in SHARED_LINES] * 2),
    make_doc_with_lines(7, SHARED_LINES[:1]),
    (8, make_doc_with_lines(1, SHARED_LINES)[1]),
    (9, "one line\n\n"),
    (10, "one line\n\n"),
    (11, "\n".join(prose(seed, 2, 10**9) for seed in range(20_000))),
    *[(12, "a repeated row\nof two lines")] * 2,
    *make_edge_case_rows(),
]


def reference_deduplicate_chunks(docs) -> list[dict]:
    chunked_rows = collect_rows(
        docs.select("doc_id", "text", split_into_chunks(col("text")).alias("chunks"))
    )
    first_occurrences, result = {}, []
    for row in sorted(chunked_rows, key=lambda row: row["doc_id"] or 0):
        chunks, lines, removed_indices = (
            row["chunks"] or [],
            (row["text"] or "").split("\n"),
            set(),
        )
        assert "\n".join(chunk["content"] for chunk in chunks) == (row["text"] or "")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        spans = [("chunk", chunk["first"], chunk["end"]) for chunk in chunks]
        spans += [
            ("window", first, last + 1) for first, last in pairwise(nonblank_indices)
        ]
        for kind, start, end in spans:
            location, span_lines = (row["doc_id"], start), lines[start:end]
            n_nonblank = sum(bool(line.strip()) for line in span_lines)
            if (
                n_nonblank >= 2
                and first_occurrences.setdefault((kind, *span_lines), location)
                != location
            ):
                removed_indices.update(range(start, end))
        text = row["text"] and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        n_removed_chunks = sum(i - 1 not in removed_indices for i in removed_indices)
        result.append(
            {"doc_id": row["doc_id"], "text": text, "removed_chunks": n_removed_chunks}
        )
    return result


def test_removes_later_duplicate_passages_at_any_offset(spark):
    docs = make_documents_df(spark, ROWS, removed_lines=["old"] * len(ROWS))

    deduplicated = remove_repeated_chunks(docs)

    assert not any(
        keyword in get_query_plan(deduplicated)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = collect_rows(deduplicated)
    actual = [
        {key: row[key] for key in ("doc_id", "text", "removed_chunks")} for row in rows
    ]
    assert_same_rows(actual, reference_deduplicate_chunks(docs))
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    removed_line_counts = {
        row["doc_id"]: row["removed_lines"] for row in rows if row["removed_lines"]
    }
    assert removed_line_counts.pop(8) == 64
    assert removed_line_counts == dict.fromkeys([2, 3, 4, 5, 6], 60)


def test_removes_short_duplicate_passages_entirely(spark):
    rows, expected = [], []
    for n in range(40):
        separator = "\n" if n < 20 else "\n \n\n"
        passage = separator.join(prose(10 * n + i, 27) for i in range(2 + n % 4))
        for doc_id in (n, 100 + n):
            prefix = prose(1000 + doc_id, 27)
            suffix = prose(2000 + doc_id, 27)
            rows.append((doc_id, f"{prefix}\n{passage}\n{suffix}"))
            text = rows[-1][1] if doc_id == n else f"{prefix}\n{suffix}"
            expected.append({"doc_id": doc_id, "text": text})
    deduplicated = remove_repeated_chunks(make_documents_df(spark, rows))
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_merges_overlapping_duplicates_and_retains_every_distinct_line(spark):
    rng = random.Random(0)
    lines = [*SHARED_LINES[:25], "", " "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(15)))) for n in range(1, 100)
    ]
    docs = make_documents_df(
        spark, [*rows, (100, "echo\n" * 9), (101, "tick\ntock\n" * 9)]
    )
    deduplicated = collect_rows(
        remove_repeated_chunks(docs).select("doc_id", "text", "removed_chunks")
    )
    assert_same_rows(deduplicated, reference_deduplicate_chunks(docs))
    remaining_lines = {line for row in deduplicated for line in row["text"].split("\n")}
    assert remaining_lines >= {*SHARED_LINES[:25], "echo", "tick", "tock"}


def test_resolves_hash_collisions_by_content_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda content: length(content) % 2)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 0)
    docs = make_documents_df(spark, ROWS[:10])
    deduplicated = remove_repeated_chunks(docs).select(
        "doc_id", "text", "removed_chunks"
    )
    assert_same_rows(deduplicated, reference_deduplicate_chunks(docs))


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).count() == 0
