"""Test that the language and quality classifiers learn without label leakage."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from seatpost.llm import jobs, nbsvm
from seatpost.llm.arrays import Texts
from seatpost.llm.byte_network import PADDING, Architecture, ByteNetwork
from seatpost.llm.language import fit_language_model, identify_languages
from seatpost.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpora import make_documents_df, make_edge_case_rows, prose
from tests.support import collect_rows, read_stored_rows, collect_sorted_tuples


def get_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_predicts_held_out_languages_without_label_leakage(spark, samples, tmp_path):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_stored_rows(samples / "sf0.01", "documents")
    }
    held_out_ids = [doc_id for doc_id in true_labels if get_fold(doc_id, 4) == 2]
    docs = jobs.read(spark, str(samples / "sf0.01"), "documents")
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = collect_rows(jobs.languages(spark, str(tmp_path)))

    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(true_labels) and sorted(
        row["doc_id"] for row in held_out
    ) == sorted(held_out_ids)
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.95
    )
    assert all(row["lang_pred"] != "hidden" and 0 <= row["score"] <= 1 for row in rows)


def test_language_uses_full_text_and_is_undetermined_without_letters(spark):
    def make_greek_text(seed: int, n_words: int) -> str:
        return prose(seed, n_words).translate(str.maketrans("wabcdef", "ωαβγδεφ"))

    rows = [(n, (make_greek_text if n % 2 else prose)(n, 30)) for n in range(40)] + [
        (40, None),
        (41, "a"),
    ]
    train_docs = make_documents_df(spark, rows, lang=["la", "el"] * 20 + ["xx", None])
    model = fit_language_model(train_docs, steps=60)
    docs = make_documents_df(
        spark,
        [(1, f"{prose(1, 500)} {make_greek_text(1, 5000)}"), *make_edge_case_rows()],
    )

    predictions = collect_sorted_tuples(identify_languages(docs, model))

    assert model.languages == ["el", "la"] and len(predictions) == docs.count()
    lang_by_id = {doc_id: lang for doc_id, lang, _ in predictions}
    assert (lang_by_id[1], lang_by_id[9006]) == ("el", "la")
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(doc_id, 0) for doc_id in (None, 9001, 9002, 9003, 9004)]


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    model = fit_language_model(empty_df)
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, [(1, "a")]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(empty_df, model).count() == 0


def test_windows_cover_every_byte_once():
    architecture = Architecture(positions=8)
    texts = [b"", b"a" * 8, bytes(range(20))]
    windows, offsets = architecture.windows(Texts.of(texts))
    reconstructed = [
        text_windows[:, :8].tobytes()
        for text_windows in np.split(windows, offsets[1:-1])
    ]
    assert [text.rstrip(bytes([PADDING])) for text in reconstructed] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        Architecture((1, 3), filters=2, embedding=2, positions=4), classes=3
    )
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(0, 200, (5, 6), np.uint8)
    classes = np.array([0, 1, 2, 0, 1])

    def compute_loss() -> float:
        return -network.log_probabilities(windows)[range(5), classes].mean()

    for name, gradient in network.gradients(windows, classes).items():
        previous_loss = compute_loss()
        network.weights[name] += 1e-7 * gradient
        assert (compute_loss() - previous_loss) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        ), name


def test_predicts_held_out_quality_without_label_leakage(spark, samples, tmp_path):
    sample_dir = samples / "sf0.01"
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    held_out_ids = [doc_id for doc_id in true_labels if get_fold(doc_id, 5) == 0]
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    train_labels = jobs.read(spark, str(sample_dir), "labels").where(
        ~col("doc_id").isin(held_out_ids)
    )
    train_labels.write.parquet(str(tmp_path / "labels.parquet"))

    rows = collect_sorted_tuples(jobs.quality_scores(spark, str(sample_dir)))

    assert rows == collect_sorted_tuples(jobs.quality_scores(spark, str(tmp_path)))
    assert all(
        is_held_out == (get_fold(doc_id, 5) == 0) for doc_id, is_held_out, *_ in rows
    )
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for *_, score, prediction in rows
    )
    for label in (0, 1):
        correct = [
            prediction == label
            for doc_id, is_held_out, _, prediction in rows
            if is_held_out and true_labels.get(doc_id) == label
        ]
        assert np.mean(correct) >= 0.9


def test_quality_model_handles_edge_cases_and_caps_sample_size(spark, monkeypatch):
    fit_calls, original_fit = [], nbsvm.fit
    monkeypatch.setattr(
        nbsvm, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    rows = [(n, prose(n, 30).replace(" ", " " if n % 2 else " $$ ")) for n in range(60)]
    label_rows = [(n, n % 2) for n in range(50)]
    label_rows += [(0, 0), (1, 0), (2, None), (50, 7), (None, 1), (99, 1)]
    docs = make_documents_df(spark, rows + make_edge_case_rows())
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")

    model = fit_quality_model(docs, labels, max_examples=20)

    ((counts, examples, *_),) = fit_calls
    assert len(examples) == 20 and counts.max(axis=1).tolist() == [25, 24]
    scored_rows = collect_sorted_tuples(score_quality(docs, model))
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == docs.count() and scores[9001] == scores[9002]
    assert all((scores[n] >= 0.3) == n % 2 for n in range(60))
    filtered_docs = drop_low_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_tuples(filtered_docs, "doc_id") == [
        (doc_id,) for doc_id, _, prediction in scored_rows if prediction
    ]


def test_quality_score_is_one_half_without_training_labels(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert collect_sorted_tuples(
        score_quality(make_documents_df(spark, [(1, "a")]), model)
    ) == [(1, 0.5, 1)]
    assert score_quality(empty_df, model).count() == 0


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [1, -2, 0] + rng.normal(size=60))
    examples = [(np.arange(3), point) for point in points]
    solution = np.append(
        *nbsvm.dual_coordinate_descent(examples, labels, 3, 1.0, 1e-7, 5000)
    )

    def compute_objective(weights: np.ndarray) -> float:
        hinge_losses = np.maximum(1 - labels * (points @ weights[:3] + weights[3]), 0)
        return weights @ weights / 2 + hinge_losses.sum()

    perturbed_weights = solution + rng.normal(scale=0.01, size=(200, 4))
    assert (
        compute_objective(solution)
        <= min(map(compute_objective, perturbed_weights)) + 1e-5
    )
