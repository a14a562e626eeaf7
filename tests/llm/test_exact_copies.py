"""Test that Bloom filtering prunes exact-duplicate candidates without changing the result."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from seatpost.llm import jobs
from seatpost.llm.exact_copies import (
    EXACT_COPIES_SQL,
    mark_exact_duplicates,
    may_be_duplicate,
    build_duplicate_filter,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose
from tests.support import assert_same_rows


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20], ids=["saturated", "roomy"])
def test_matches_reference_sql_regardless_of_filter_size(spark, max_filter_bytes):
    rows = [
        (n, "one hot text" if n % 3 == 0 else prose(n % 700, 3)) for n in range(900)
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            (1000, "One hot text"),
            (1001, "one hot text "),
            *make_edge_case_rows(),
        ],
    )
    expected = duckdb.from_arrow(docs.toArrow()).query("documents", EXACT_COPIES_SQL)
    actual = mark_exact_duplicates(docs, max_filter_bytes=max_filter_bytes)
    assert_same_rows(actual, expected.to_arrow_table().to_pylist())


def test_job_matches_reference_sql_on_sample_data(spark, samples):
    table = duckdb.read_parquet(str(samples / "sf0.01" / "documents.parquet"))
    expected = table.query("documents", EXACT_COPIES_SQL).to_arrow_table().to_pylist()
    assert_same_rows(jobs.exact_copies(spark, str(samples / "sf0.01")), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed_df = spark.range(30_000, numPartitions=4).select(
        (col("id") % 29_000 < 1000).alias("repeated"),
        xxhash64(col("id") % 29_000).alias("hash"),
    )
    is_duplicate, hashes = (
        pa.concat_arrays(column.chunks) for column in hashed_df.toArrow().columns
    )
    is_candidate = may_be_duplicate(
        hashes, build_duplicate_filter(hashed_df, n_words=30_000 * 12 // 64)
    )
    is_duplicate = is_duplicate.to_numpy(zero_copy_only=False)
    assert (
        is_candidate[is_duplicate].all() and is_candidate[~is_duplicate].mean() < 0.02
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).count() == 0
