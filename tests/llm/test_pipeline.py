"""End-to-end tests that the packed sequences reflect every corpus pipeline stage."""

import pytest

import corpus_pipeline
from seatpost import cli
from seatpost.llm import jobs
from seatpost.llm.runtime import stored
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_tokens import assert_valid_packing
from tests.support import collect_rows, collect_sorted_tuples

BENCHMARK_ITEM = prose(-1, 30, 10**6)
SHARED_PASSAGE = "\n".join(prose(1000 + i, 8) for i in range(40))
CLEAN_ROWS = [(n, prose(n, 60)) for n in range(20)] + [
    (100, f"{prose(100, 400)}\n{SHARED_PASSAGE}")
]
LOW_QUALITY_ROWS = [(n, prose(n, 60).replace(" ", " ### ")) for n in range(20, 40)]
INJECTED_ROWS = [
    (101, f"{prose(101, 400)}\n{SHARED_PASSAGE}"),
    (102, CLEAN_ROWS[-1][1]),
    (103, CLEAN_ROWS[0][1]),
    (104, apply_random_edits(CLEAN_ROWS[1][1], 1, seed=0)),
    (105, f"{prose(105, 50)} {apply_random_edits(BENCHMARK_ITEM, 2, seed=0)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS + make_edge_case_rows()
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_ROWS + make_edge_case_rows()] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_ROWS
    ]
    tables = {
        "documents": make_documents_df(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_stages_drop_expected_docs_and_pack_the_rest(spark, folder, monkeypatch):
    stage_dfs = [jobs.read(spark, folder, "documents")]

    def stored_spy(df):
        stage_dfs.append(stored(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", stored_spy)

    pieces = collect_rows(corpus_pipeline.run(spark, folder))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids_by_stage = [
        {doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")}
        for df in stage_dfs[:-1]
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {doc_id for doc_id, _ in LOW_QUALITY_ROWS},
        {102},
        {103, 104},
        {105},
    ]
    retained_rows = collect_sorted_tuples(stage_dfs[-2], "doc_id", "text", "n_chars")
    assert all(
        n_chars == (None if text is None else len(text))
        for _, text, n_chars in retained_rows
    )
    text_by_id = {doc_id: text for doc_id, text, _ in retained_rows}
    assert (
        dict(CLEAN_ROWS).items() <= text_by_id.items()
        and text_by_id[101].count("\n") < 12
    )
    assert_valid_packing(pieces, [row[:2] for row in retained_rows], 2048)


def test_all_stages_handle_empty_input(spark, folder):
    empty_df = jobs.read(spark, folder, "documents").limit(0)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_corpus_job_runs_from_cli(spark, folder, out_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--out-dir", out_dir, "--result", f"{tmp_path}/pieces"]
    cli.main(["packed_sequences", folder, *options], jobs.JOBS)
    sequences_df, pieces_df = map(spark.read.parquet, options[1::2])
    assert set(collect_sorted_tuples(sequences_df, "sequence_id")) == set(
        collect_sorted_tuples(pieces_df, "sequence_id")
    )
