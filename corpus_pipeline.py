"""From raw documents to packed training sequences: ``corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is written as Parquet to the shared directory and read back by the next stage.
Every stage returns no rows for empty input, and all but the last pass extra columns through
unchanged, regardless of their names or null values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from seatpost.llm.decontamination import drop_contaminated
from seatpost.llm.jobs import train_quality_model, read, load_sequence_encoder
from seatpost.llm.line_chunks import remove_repeated_chunks
from seatpost.llm.near_copies import drop_near_duplicates
from seatpost.llm.packing import pack_sequences, explode_pieces
from seatpost.llm.quality import drop_low_quality
from seatpost.llm.runtime import stored
from seatpost.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Each row is scored on its full text only, with null treated as empty. The threshold is
    inclusive, and null or duplicate ids do not affect the result.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents that become blank as a result.

    A chunk is kept in the document with the smallest id (nulls first), and exact duplicate rows
    are treated identically. Texts that were already null or blank are kept. ``n_chars`` is
    recomputed for modified texts.
    """
    deduped = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("removed_chunks") == 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    remaining = deduped.where(is_unchanged | col("text").rlike(r"\S"))
    return remaining.select([column.alias(name) for name, column in columns.items()])


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Exactly one row is kept even if that id or the entire row is duplicated. Rows with a null id
    or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item from the benchmark in ``sf_dir``.

    Each row is checked on its full text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece's token ids and position.

    A null or empty text is encoded as just the end token, and long texts are split into several
    pieces. Rows with null or duplicate ids are packed like any other.
    """
    return explode_pieces(pack_sequences(docs, load_sequence_encoder()))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="a new folder for the packed pieces, as Parquet"
    )
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out_dir)
