"""Test that verbatim and edited benchmark leaks are detected and clean documents are retained."""

import random

import numpy as np
import pytest

from seatpost.llm import alignment
from seatpost.llm.alignment import GAP, MATCH, MISMATCH, align
from seatpost.llm.arrays import lengths_to_offsets
from seatpost.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    mark_contaminated,
)
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.support import get_query_plan, collect_rows, collect_sorted_tuples

QUESTION_PREFIX = "which of the following is true"
BENCHMARK_ITEMS = [
    (n, f"{QUESTION_PREFIX} {prose(-n, 10 * n, 10**6)}") for n in range(1, 7)
]
BENCHMARK_ITEMS += [
    (7, "Où est l'École de Léon"),
    (8, "two words"),
    (9, None),
    (10, ""),
    BENCHMARK_ITEMS[0],
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def make_doc_with_passage(
    doc_id: int, passage: str, before: int = 50
) -> tuple[int, str]:
    return doc_id, f"{prose(doc_id, before)} {passage} {prose(doc_id + 1, 30)}"


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        word if i % n else "other" for i, word in enumerate(text.split(), 1)
    )


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return scores.max()


def test_alignment_matches_reference_implementation():
    rng = random.Random(0)
    for _ in range(200):
        item, passage = (rng.choices(range(5), k=rng.randrange(18)) for _ in range(2))
        score, start, end = align(np.array(item), np.array(passage)) or (0, 0, 0)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


def test_alignment_score_never_exceeds_upper_bound():
    rng = random.Random(1)
    item = rng.choices(range(6), k=10)
    passages = [rng.choices(range(12), k=rng.randrange(1, 25)) for _ in range(200)]
    passages += [item, [99], [99, *item, 99]]
    offsets = lengths_to_offsets(np.array(list(map(len, passages))))
    bounds = alignment.score_upper_bounds(
        np.isin(np.concatenate(passages), item), offsets
    )
    assert all(
        bounds >= [reference_alignment_score(item, passage) for passage in passages]
    )
    assert bounds[-3:].tolist() == [20, 0, 20]


def test_detects_verbatim_edited_partial_and_frequent_copies(spark):
    item_texts = dict(BENCHMARK_ITEMS)
    leaks = {
        make_doc_with_passage(1, item_texts[1]): 1,
        make_doc_with_passage(2, item_texts[2].upper().replace(" ", ",\n")): 2,
        make_doc_with_passage(3, apply_random_edits(item_texts[5], 12, seed=1)): 5,
        make_doc_with_passage(4, " ".join(item_texts[6].split()[30:43])): 6,
        make_doc_with_passage(5, item_texts[3], before=30_000): 3,
        make_doc_with_passage(6, "« OÙ EST L’ÉCOLE DE LÉON ? »"): 7,
        make_doc_with_passage(
            7, f"{apply_random_edits(item_texts[3], 3, seed=2)} {item_texts[1]}"
        ): 1,
        **{
            make_doc_with_passage(n, apply_random_edits(item_texts[4], 4, seed=3)): 4
            for n in range(100, 200)
        },
    }
    clean_rows = [
        make_doc_with_passage(n, f"{QUESTION_PREFIX} two words")
        for n in range(200, 400)
    ] + make_edge_case_rows()
    docs = make_documents_df(spark, [*leaks, *clean_rows])

    rows = collect_rows(
        mark_contaminated(
            docs, find_contamination(docs, make_benchmark_df(spark), block_bytes=1200)
        )
    )

    assert len(rows) == len(leaks) + len(clean_rows)
    contaminated = {row["doc_id"]: row for row in rows if row["contaminated"]}
    assert {doc_id: row["item_id"] for doc_id, row in contaminated.items()} == {
        doc_id: item_id for (doc_id, _), item_id in leaks.items()
    }
    exact_match = {"n_items": 1, "similarity": 1.0, "start_word": 50, "end_word": 66}
    assert exact_match.items() <= contaminated[1].items()
    assert 0.5 < contaminated[3]["similarity"] < 0.9 and contaminated[7]["n_items"] == 2


def test_detects_edited_items_regardless_of_document_frequency(spark):
    # The items and their corrupted copies are synthetic test data.
    items = [
        prose(-n, length, 10**6) for n, length in enumerate([40, 40, 15, 40], 5000)
    ]
    copies = [
        replace_every_nth_word(item, interval)
        for item, interval in zip(items, [4, 5, 4])
    ]
    head = items[3].split()[:2]
    tail = items[3].split(maxsplit=2)[2]
    copy_with_two_intact_trigrams = " ".join([*head, replace_every_nth_word(tail, 3)])
    copies.append(copy_with_two_intact_trigrams)
    rows = [make_doc_with_passage(n, copies[n % 4]) for n in range(4000)]
    # Each item's rarest n-grams occur in an uncontaminated document.
    rows += [
        make_doc_with_passage(4000 + n, " ".join(item.split()[3:10]))
        for n, item in enumerate(items)
    ]
    docs = make_documents_df(spark, rows)
    benchmark = make_benchmark_df(spark, list(enumerate(items)))

    leaks = collect_sorted_tuples(
        find_contamination(docs, benchmark), "doc_id", "item_id", "score"
    )
    clean_ids = collect_sorted_tuples(drop_contaminated(docs, benchmark), "doc_id")

    expected_scores = [
        reference_alignment_score(item.split(), copy.split())
        for item, copy in zip(items, copies)
    ]
    assert sorted(leaks) == [(n, n % 4, expected_scores[n % 4]) for n in range(4000)]
    assert sorted(clean_ids) == [(n,) for n in range(4000, 4004)]


def test_shared_phrase_causes_no_false_positives_or_negatives(spark):
    items = [
        (n, f"{QUESTION_PREFIX} {prose(-n, 30, 10**6)}") for n in range(5000, 5500)
    ]
    edited_copy = replace_every_nth_word(items[0][1], 4)
    docs = make_documents_df(
        spark,
        [
            make_doc_with_passage(n, QUESTION_PREFIX if n % 10 else edited_copy)
            for n in range(1000)
        ],
    )
    leaks = collect_sorted_tuples(
        find_contamination(docs, make_benchmark_df(spark, items)), "doc_id", "item_id"
    )
    assert sorted(leaks) == [(n, 5000) for n in range(0, 1000, 10)]


def test_frequent_phrase_does_not_seed_alignment(spark):
    rows = [make_doc_with_passage(n, QUESTION_PREFIX) for n in range(50)] + [
        make_doc_with_passage(50, prose(-6, 6, 10**6))
    ]
    lenient_config = MatchConfig(least_words=4, min_share=0)
    leaks = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS[5:6]),
        lenient_config,
    )
    assert collect_sorted_tuples(leaks, "doc_id") == [(50,)]


@pytest.mark.parametrize(("block_bytes", "joined"), [(1 << 20, False), (1200, True)])
def test_drops_only_contaminated_rows_when_ids_are_duplicated(
    spark, block_bytes, joined
):
    docs = make_documents_df(
        spark,
        [
            (9009, BENCHMARK_ITEMS[0][1]),
            (None, BENCHMARK_ITEMS[1][1]),
            *make_edge_case_rows(),
        ],
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark), block_bytes=block_bytes
    )
    assert collect_sorted_tuples(clean_docs) == collect_sorted_tuples(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert ("Join" in get_query_plan(clean_docs)) == joined


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, BENCHMARK_ITEMS[:2])
    empty_df = make_documents_df(spark, [])
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 2
    assert drop_contaminated(empty_df, make_benchmark_df(spark)).count() == 0
    assert (
        mark_contaminated(
            empty_df, find_contamination(empty_df, make_benchmark_df(spark))
        ).count()
        == 0
    )
