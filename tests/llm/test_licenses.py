"""Test exact and fuzzy (bounded edit distance) matching of license notices."""

import random
import re

import pytest

from seatpost.llm import jobs
from seatpost.llm.licenses import BASE_NOTICES, Notice, NoticeFinder, find_notices
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose
from tests.support import assert_same_rows, collect_rows, read_stored_rows

# Synthetic notices with intentional misspellings.
OCR_NOISY_LICENSE = (
    "Größe: AII rights reserved. Under the GNU Genera1 Public\nLicence, version 2."
)


def make_base_columns(doc_id: int | None, text: str | None) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (index, notice.label)
        for notice in BASE_NOTICES
        for index in range(len(words))
        if words[index : index + len(notice.phrase.split())] == notice.phrase.split()
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_counts_all_exact_matches(spark, samples, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(samples / "sf0.001", "documents")
    ]
    rows += [
        (-1, "CC-BY cc_by\ncc cc by by acc by cc byé"),
        (-2, "a all rights reserved a ALL  RIGHTS\tRESERVED; small rights reserved"),
        (-3, prose(1, 30_000) + " Lesser General Public License"),
        (-4, OCR_NOISY_LICENSE),
        *make_edge_case_rows(),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = collect_rows(jobs.license_notices(spark, str(tmp_path)))

    expected = [make_base_columns(*row) for row in rows]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    labels = {row["doc_id"]: (row["labels"], round(row["score"], 2)) for row in actual}
    assert labels[-3] == ("gpl,lgpl", 1) and labels[-4] == ("gpl,reserved", 0.91)
    assert labels[9001] == ("", 0)


def test_fuzzy_match_reports_edit_distance_and_span(spark):
    (row,) = collect_rows(
        find_notices(make_documents_df(spark, [(1, OCR_NOISY_LICENSE)]))
    )
    spans = [
        (OCR_NOISY_LICENSE[m["start"] : m["end"]], m["word"], m["edits"])
        for m in row["matches"]
    ]
    assert spans == [("AII rights reserved", 1, 2), ("Genera1 Public\nLicence", 7, 2)]


def test_seeded_search_matches_brute_force():
    notice = Notice("all rights reserved", "reserved", 3)
    rng = random.Random(0)
    finder = NoticeFinder([notice])
    for _ in range(400):
        chars = list(f"so {notice.phrase} as is")
        for _ in range(rng.randrange(7)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randrange(2)] = rng.choice(
                ["", " ", "l", "r", "é"]
            )
        words = "".join(chars).split()
        spans = [
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        ]
        min_distance = min(
            edit_distance(" ".join(span), notice.phrase) for span in spans
        )
        distances = [match[2] for match in finder.scan("".join(chars).encode())[1]]
        assert min(distances, default=None) == (
            min_distance if min_distance <= 3 else None
        ), words


def test_handles_empty_input_and_rejects_too_short_notice(spark):
    assert find_notices(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="too short"):
        NoticeFinder([Notice("gpl", "gpl", 2)])
