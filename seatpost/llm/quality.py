"""Score document quality with a classifier trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size, xxhash64

from seatpost.llm import nbsvm
from seatpost.llm.arrays import Texts, offsets_to_parent_indices, split_batches
from seatpost.llm.nbsvm import N_FEATURES, Classifier
from seatpost.llm.runtime import (
    Batches,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    map_texts,
    repartition_small_input,
    stored,
    text_bytes,
    aggregate_counts,
)
from seatpost.operators.keyed import lookup_join

THRESHOLD = 0.3

_EXAMPLE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.int32(), "features": pa.list_(pa.int32())}
)


def _count_features(batches: Batches) -> np.ndarray:
    counts = np.zeros(2 * N_FEATURES, np.int32)
    for batch in split_batches(batches):
        feature_indices, offsets = nbsvm.features(Texts.of(batch["text"]))
        labels = batch["label"].to_numpy()[offsets_to_parent_indices(offsets)]
        np.add.at(counts, labels * N_FEATURES + feature_indices, np.int32(1))
    return counts


def _extract_features(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        feature_indices, offsets = nbsvm.features(Texts.of(batch["text"]))
        feature_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), feature_indices.astype(np.int32)
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["label"], feature_lists], _EXAMPLE_SCHEMA
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 6000,
    max_entries: int = 8_000_000,
    cost: float = 1.0,
) -> Classifier:
    """Train a binary classifier on ``docs``, joined by ``doc_id`` to ``label_col`` in ``labels``.

    Log-count ratios are computed over all labelled documents. The hinge-loss model is fitted on
    at most ``max_examples`` of them, sampled by id hash, with at most ``max_entries`` features
    in total. Null ids, labels other than 0 or 1, and ids with conflicting labels are excluded.
    Duplicate labels count once.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).alias("label")
    )
    doc_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("mean"))
    )
    doc_labels = doc_labels.where("mean IN (0, 1)").select(
        "doc_id", col("mean").cast("int").alias("label")
    )
    texts = select_id_and_text(docs)
    doc_labels = stored(doc_labels.join(texts.select("doc_id").distinct(), "doc_id"))

    labelled = lookup_join(
        repartition_small_input(texts),
        broadcast_if_small(doc_labels),
        ["doc_id"],
        "inner",
    )
    counts = aggregate_counts(labelled, _count_features, 2 * N_FEATURES).reshape(2, -1)

    sample_order = [xxhash64("doc_id"), xxhash64("features")]
    sampled_labels = broadcast_if_small(
        doc_labels.orderBy(sample_order[0]).limit(max_examples), max_examples
    )
    examples = map_batches(
        lookup_join(texts, sampled_labels, ["doc_id"], "inner"),
        _extract_features,
        _EXAMPLE_SCHEMA,
    )
    cumulative_window = Window.orderBy(*sample_order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    examples = examples.orderBy(*sample_order).limit(max_examples)
    examples = examples.withColumn(
        "entries", F.sum(size("features")).over(cumulative_window)
    )
    sample = examples.where(col("entries") <= max_entries).toArrow()
    feature_indices = [features.values.to_numpy() for features in sample["features"]]
    return nbsvm.fit(counts, feature_indices, sample["label"].to_numpy(), cost)


def _quality_score(docs: DataFrame, model: Classifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs.sparkSession,
        lambda texts: broadcast_model.value.scores(Texts.of(texts)),
        "double",
    )


def score_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for each row.

    ``predicted`` is 1 when ``score >= threshold``. Null text is scored as empty text, using only
    the model's bias. A model not trained on both classes gives every text the smoothed prior of
    label 1. Rows are scored independently, so null and duplicate ids pass through unchanged.
    Empty input returns no rows.
    """
    scored = repartition_small_input(docs).select(
        "doc_id", _quality_score(docs, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, preserving all columns."""
    return repartition_small_input(docs).where(_quality_score(docs, model) >= threshold)
