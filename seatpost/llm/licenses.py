"""Find short licence notices with fuzzy matching that tolerates typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so every match contains at least one
seed unchanged. An Aho-Corasick automaton finds the seeds in a single pass over the text, and only
the surrounding words are verified with the ``regex`` library's fuzzy matcher.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from seatpost.llm.arrays import Texts, Words, split_batches
from seatpost.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    repartition_small_input,
)


class Notice(NamedTuple):
    """A phrase that identifies a licence, with the maximum edit distance allowed for a match."""

    phrase: str
    label: str
    max_edits: int = 0


# The three strongest licence indicators.
BASE_NOTICES = (
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
)

# Names and opening words of common licences.
NOTICES = (
    *BASE_NOTICES,
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc0 1.0", "cc0"),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("lesser general public license", "lgpl", 2),
    Notice("affero general public license", "agpl", 2),
    Notice("apache license", "apache", 1),
    Notice("mozilla public license", "mpl", 2),
    Notice("mit license", "mit"),
    Notice("under the mit license", "mit", 1),
    Notice("permission is hereby granted, free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("released into the public domain", "public-domain", 3),
)

# Words are runs of ASCII alphanumerics and non-ASCII bytes.
_WORD_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_BYTE_TABLE[byte] else ord(" ") for byte in range(256)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "phrase": pa.string(),
        "label": pa.string(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
    | dict.fromkeys(["word", "start", "end"], pa.int64())
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


def _normalize_text(text: bytes) -> str:
    """Return the words with ASCII letters lowercased and a single space before and after each."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


class NoticeFinder:
    """Matches a list of licence notices against one text at a time."""

    def __init__(self, notices: Sequence[Notice]):
        self._notices = notices
        self._phrases = [
            _normalize_text(notice.phrase.encode()).strip(" ") for notice in notices
        ]
        self._patterns, seeds = [], defaultdict(list)
        for notice_index, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            n_seeds = notice.max_edits + 1
            if len(phrase) < 2 * n_seeds:
                raise ValueError(
                    f"{notice.phrase!r} is too short for {notice.max_edits} edits"
                )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice_index, end - 1))
            escaped = regex.escape(phrase)
            self._patterns.append(
                [regex.compile(f"(?:{escaped}){{e<={n}}}") for n in range(n_seeds)]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matches, ordered by position."""
        normalized = _normalize_text(text)
        hits = self._seeds.iter(normalized) if self._notices else ()
        candidates = {
            (notice_index, pos - offset)
            for pos, occurrences in hits
            for notice_index, offset in occurrences
        }
        matches = sorted(
            {
                match
                for candidate in candidates
                for match in self._verify(normalized, *candidate)
            }
        )
        return normalized.count(" ") - 1, (
            list(self._located(text, normalized, matches)) if matches else []
        )

    def _verify(
        self, normalized: str, notice_index: int, expected_start: int
    ) -> Iterator[tuple]:
        """Yield the whole-word match with the fewest edits near ``expected_start``, if any."""
        max_edits = self._notices[notice_index].max_edits
        length = len(self._phrases[notice_index])

        def find_spaces_near(position: int) -> list[int]:
            search_range = range(
                max(position - max_edits, 0),
                min(position + max_edits + 1, len(normalized)),
            )
            return [i for i in search_range if normalized[i] == " "]

        starts = find_spaces_near(expected_start - 1)
        ends = find_spaces_near(expected_start + length)
        spans = [(space + 1, end) for space in starts for end in ends if space < end]
        for edits, pattern in enumerate(self._patterns[notice_index]):
            if matching_spans := [
                span for span in spans if pattern.fullmatch(normalized[slice(*span)])
            ]:
                yield *matching_spans[0], notice_index, edits
                return

    def _located(
        self, text: bytes, normalized: str, matches: list[tuple]
    ) -> Iterator[tuple]:
        """Map spans in the normalized text to word indices and character spans in the original."""
        words = Words.of(Texts.of([text]), _WORD_BYTE_TABLE)
        continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
        word_index, cursor = 0, 1
        for start, end, notice_index, edits in matches:
            word_index = word_index + normalized.count(" ", cursor, start)
            cursor = start
            span = np.array(
                [
                    words.starts[word_index],
                    words.ends[word_index + normalized.count(" ", start, end)],
                ]
            )
            span -= np.searchsorted(continuation_offsets, span)
            score = 1 - edits / len(self._phrases[notice_index])
            yield *self._notices[notice_index][
                :2
            ], edits, score, word_index, *span.tolist()


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches``, ordered by position, for each row.

    Matching ignores case and punctuation between words. Each match has the notice's ``phrase`` and
    ``label``, the number of ``edits``, a ``score`` of 1 minus edits per character, the index of its
    first ``word``, and ``start`` and ``end`` character offsets, all zero-based. Null or empty text
    has no words or matches. Rows are scanned independently, without a shuffle, so null and
    duplicate ids are preserved. Empty input returns no rows.
    """
    finder = NoticeFinder(notices)

    def scan_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, 4 << 20):
            word_counts, matches = zip(*map(finder.scan, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], word_counts, matches], _SCAN_RESULT_SCHEMA
            )

    return map_batches(
        repartition_small_input(select_id_and_text(docs)),
        scan_batches,
        _SCAN_RESULT_SCHEMA,
    )
