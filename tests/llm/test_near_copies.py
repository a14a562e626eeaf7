"""Check the similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from seatpost.llm import near_copies, runtime, segment_index, tiles
from seatpost.llm.near_copies import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from seatpost.llm.segments import SimilarityConfig
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_sorted_tuples


def shingles(text: str | None, n: int = 5) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        " ".join(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words
    }


def reference_similar_pairs(rows, n: int = 5, threshold_pct: int = 80) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, n)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (left_id, right_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]


def reference_connected_components(edges) -> dict[int, int]:
    components = {}
    for left, right, *_ in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_rows(vocab_size: int) -> list[tuple[int, str]]:
    """Build distinct texts of many sizes, with near-threshold variants and similarity chains."""
    rng, texts = random.Random(vocab_size), set()
    for size in [*range(3, 30, 2), 40, 48, 60, 67, 95, 100, 140, 210, 320, 470]:
        words = prose(size, size, vocab_size).split()
        texts |= {
            " ".join(words[: size * pct // 100 + 1]) for pct in (62, 78, 80, 82, 100)
        }
        texts |= {
            apply_random_edits(" ".join(words), 1 + size // 50, seed)
            for seed in range(5)
        }
        texts.add(" ".join(words).upper())
    texts |= {
        prose(0, 120) + " " + prose(n, rng.randint(8, 22), 10**6) for n in range(1, 25)
    }
    return list(enumerate(rng.sample(sorted(texts), len(texts))))


@pytest.mark.parametrize(
    ("words", "percent", "vocabulary"), [(5, 80, 5000), (1, 55, 90)]
)
def test_similar_pairs_match_brute_force(spark, words, percent, vocabulary):
    rows = make_near_duplicate_rows(vocabulary)
    pairs_df = find_similar_pairs(
        make_documents_df(spark, rows), SimilarityConfig(words, percent)
    )
    assert collect_sorted_tuples(pairs_df) == reference_similar_pairs(
        rows, words, percent
    )


def test_groups_match_connected_components_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "_TILES_PER_ENTRY", 0.7)
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 0)
    rows = [
        *make_near_duplicate_rows(5000),
        (8000, "ONE\tid"),
        (8001, "Ça"),
        (8002, "ça"),
        *make_edge_case_rows()[:-3],
    ]
    rows += [(None, rows[0][1]), (8003, rows[0][1]), (8004, prose(9006, 39_000))]
    group_ids = reference_connected_components(reference_similar_pairs(rows))
    expected = [
        (doc_id, len(shingles(text)), group_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]

    groups_df = group_near_duplicates(make_documents_df(spark, rows))

    assert collect_sorted_tuples(groups_df) == sorted(
        expected, key=lambda row: (row[0] is not None, row)
    )


def test_large_group_is_deduplicated_in_one_pass(spark, monkeypatch):
    workloads, original_workload = [], tiles.workload

    def workload_spy(sides):
        workloads.append(original_workload(sides))
        return workloads[-1]

    monkeypatch.setattr(tiles, "workload", workload_spy)
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 2000)
    rows = [(n, apply_random_edits(prose(1, 150), n % 2, n)) for n in range(1200)]
    docs_df = make_documents_df(
        spark, [*rows, (5, "another text under a dropped id"), *make_edge_case_rows()]
    )

    deduped_df = drop_near_duplicates(docs_df)

    expected_df = make_documents_df(
        spark,
        [rows[0], (5, "another text under a dropped id"), *set(make_edge_case_rows())],
    )
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df
    ) == collect_sorted_tuples(expected_df)
    assert len(workloads) == 2 and workloads[1] == 0


def test_keeps_one_row_per_group_with_duplicate_ids_or_rows(spark):
    first, second, third = (prose(seed, 100) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (1, second),
        (2, second),
        (3, third),
        (3, f"{third} more"),
    ]
    blank_rows = [(1, " \n"), (2, " \n"), (1, None), (2, "")]
    docs_df = make_documents_df(spark, rows + blank_rows, source=list("bacdefghij"))

    retained_sources = "".join(
        source
        for (source,) in collect_sorted_tuples(drop_near_duplicates(docs_df), "source")
    )

    assert retained_sources in ("aceghij", "acfghij")


def test_candidates_are_unchanged_with_many_buckets_per_task(spark, monkeypatch):
    rows = make_near_duplicate_rows(5000) + [
        (5000 + n, prose(-n, 200, 10**6)) for n in range(100, 140)
    ]
    texts_df = runtime.select_id_and_text(make_documents_df(spark, rows))
    single_bucket_candidates = collect_sorted_tuples(
        segment_index.find_candidate_docs(texts_df, SimilarityConfig())
    )
    monkeypatch.setattr(segment_index, "_TEXT_BYTES_PER_BUCKET", 300)
    monkeypatch.setattr(segment_index, "_PLENTY_OF_TASKS", 1)

    candidates = collect_sorted_tuples(
        segment_index.find_candidate_docs(texts_df, SimilarityConfig())
    )

    assert candidates == single_bucket_candidates and max(candidates) < (5000,)
    assert {
        (doc_id,)
        for *pair_ids, _ in reference_similar_pairs(rows)
        for doc_id in pair_ids
    } <= set(candidates)


def test_tile_links_form_spanning_tree():
    rows = [
        {"set_id": n, "group": n, "text": apply_random_edits(prose(1, 150), 1, n)}
        for n in range(300)
    ]
    join_keys = {"reads": [7], "stands_on": [7]}
    tile = pa.Table.from_pylist(
        [row | join_keys | {"text": row["text"].encode()} for row in rows]
    )
    assert (
        sum(map(len, tiles._find_tile_links(tile, SimilarityConfig(), spanning=True)))
        == 299
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
