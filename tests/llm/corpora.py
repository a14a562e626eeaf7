"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Extra columns whose names collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "hash",
    "text_hash",
    "score",
    "label",
    "cuts",
    "novelty",
    "ids",
    "page",
    "a.b",
]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + n_deleted] = [f"x{rng.randrange(10**6)}"] * n_inserted
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows with nulls, blanks, duplicate IDs and rows, a very long text and a very long word."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "7 + 5 = 12"),
        (9005, "Grüße, 世界! Ça va? \U0001f642\x00 <|endoftext|>"),
        (9006, prose(9006, 40_000)),
        (9007, "z" * 5000),
        (9008, "a row that the table repeats"),
        (9008, "a row that the table repeats"),
        (9009, "one id"),
        (9009, "with two texts"),
        (None, "a text without an id"),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, **extra_columns: list
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``CONFLICTING_COLUMNS`` and ``extra_columns``.

    The result has at most three partitions.
    """
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    table = pa.table(
        columns
        | {name: pa.array(extra_columns[name], pa.string()) for name in extra_columns}
    )
    return spark.createDataFrame(table).coalesce(3)
