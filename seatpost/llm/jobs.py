"""Jobs that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    size,
)

from seatpost.llm.decontamination import find_contamination, mark_contaminated
from seatpost.llm.exact_copies import mark_exact_duplicates
from seatpost.llm.language import fit_language_model, identify_languages
from seatpost.llm.licenses import BASE_NOTICES, find_notices
from seatpost.llm.line_chunks import remove_repeated_chunks
from seatpost.llm.nbsvm import Classifier
from seatpost.llm.near_copies import group_near_duplicates
from seatpost.llm.packing import pack_sequences, explode_pieces
from seatpost.llm.quality import fit_quality_model, score_quality
from seatpost.llm.token_shards import document_digests, read_shards, write_shards
from seatpost.llm.tokens import Encoder, resolve_tokenizer_path
from seatpost.llm.warc import read_index, read_records, write_archives
from seatpost.sources.workspace import new_scratch_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as compressed token shards, read them back and return document digests."""
    out_dir = out_dir or new_scratch_path(spark, "token-shards")
    encoder = Encoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    write_shards(read(spark, data_dir, "documents"), encoder, out_dir)
    return document_digests(read_shards(spark, out_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label documents by licence notice; the base columns cover exact ``BASE_NOTICES`` matches."""
    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "matches", lambda match: match.phrase.isin(base_phrases) & (match.edits == 0)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return find_notices(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        "matches",
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of lines that already appear earlier in the corpus."""
    return remove_repeated_chunks(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark which document to keep in each group of exact duplicates."""
    return mark_exact_duplicates(read(spark, data_dir, "documents"))


def web_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as indexed WARC files, read them back and return each record's metadata."""
    out_dir = out_dir or new_scratch_path(spark, "web-archives")
    write_archives(read(spark, data_dir, "pages"), out_dir)
    return read_records(read_index(spark, out_dir), out_dir).drop("payload")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 80% similarity on five-word shingles."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def load_sequence_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the encoder used for training sequences."""
    return Encoder(resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0)


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece.

    If ``out_dir`` is set, also write the sequences there.
    """
    sequences_df = pack_sequences(
        read(spark, data_dir, "documents"), load_sequence_encoder(tokenizer_dir)
    )
    if out_dir:
        sequences_df.write.parquet(out_dir)
        sequences_df = spark.read.parquet(out_dir)
    return explode_pieces(sequences_df).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark test item and report where it occurs."""
    docs = read(spark, data_dir, "documents")
    return mark_contaminated(
        docs, find_contamination(docs, read(spark, data_dir, "benchmark"))
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the quality classifier, holding out the labels for one fifth of the documents."""
    train_labels_df = read(spark, data_dir, "labels").where(~_in_fold(0, 5))
    return fit_quality_model(read(spark, data_dir, "documents"), train_labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document."""
    scored_df = score_quality(
        read(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


JOBS = {
    job.__name__: job
    for job in (
        web_archives,
        languages,
        quality_scores,
        license_notices,
        exact_copies,
        repeated_line_chunks,
        near_copies,
        benchmark_leaks,
        token_shards,
        packed_sequences,
    )
}
