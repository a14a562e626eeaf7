"""Document-level language identification with a byte-level convolutional network."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, when

from seatpost.llm.arrays import Texts, split_batches
from seatpost.llm.byte_network import PADDING, Architecture, ByteNetwork, log_softmax
from seatpost.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    repartition_small_input,
    text_bytes,
    hash_to_uniform,
)

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

MAX_LANGUAGES = 2000

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_EXAMPLE = 6
_EXAMPLE_SCHEMA = pa.schema(
    {"lang": pa.string(), "turn": pa.float64(), "windows": pa.binary()}
)
_PREDICTION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()}
)


class LanguageModel(NamedTuple):
    """A language classifier: the network and its class labels."""

    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and probability, weighting its windows by byte count."""
        windows, offsets = self.network.shape.windows(texts)
        predictions = np.full(len(offsets) - 1, UNDETERMINED, object)
        scores = np.zeros(len(offsets) - 1)
        if self.languages and len(windows):
            non_empty = np.flatnonzero(np.diff(offsets))
            byte_counts = np.count_nonzero(windows != PADDING, axis=1)[:, None]
            weighted_log_probs = byte_counts * self.network.log_probabilities(windows)
            starts = offsets[non_empty]
            text_log_probs = log_softmax(
                np.add.reduceat(weighted_log_probs, starts)
                / np.add.reduceat(byte_counts, starts)
            )
            predictions[non_empty] = np.array(self.languages, object)[
                text_log_probs.argmax(axis=1)
            ]
            scores[non_empty] = np.exp(text_log_probs.max(axis=1))
        return predictions, scores


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    steps: int = 600,
    architecture: Architecture = Architecture(),
) -> LanguageModel:
    """Train a language classifier on at most ``max_examples`` rows of ``text`` and ``lang``.

    The limit is split evenly across languages. Rows are sampled by text hash, so duplicates count
    once and the sample does not depend on row order or partitioning. Each row contributes a few
    evenly spaced windows. Rows with a null language or no letters are dropped; if none remain, the
    model has no languages.
    """
    labelled_df = labelled_df.select("lang", "text").where(col("lang").isNotNull())
    lang_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel([], ByteNetwork(architecture, 0))

    def sample_windows(batches: Batches) -> Batches:
        fractions = (np.arange(_WINDOWS_PER_EXAMPLE) + 0.5) / _WINDOWS_PER_EXAMPLE
        for batch in split_batches(batches):
            windows, offsets = architecture.windows(Texts.of(batch["text"]))
            indices = offsets[:-1, None] + np.outer(np.diff(offsets), fractions).astype(
                np.int64
            )
            sampled_windows = [
                text_windows.tobytes() for text_windows in windows[indices]
            ]
            yield pa.record_batch(
                [batch["lang"], batch["turn"], sampled_windows], _EXAMPLE_SCHEMA
            )

    lang_count = create_map([lit(value) for row in lang_counts for value in row])[
        col("lang")
    ]
    sampled_df = labelled_df.where(col("text").rlike(_LETTER_PATTERN)).withColumn(
        "turn", hash_to_uniform("text") * lang_count
    )
    sampled_df = sampled_df.where(col("turn") < max_examples / len(lang_counts))
    examples_df = map_batches(
        sampled_df.select("lang", "turn", text_bytes()), sample_windows, _EXAMPLE_SCHEMA
    )
    sample = (
        examples_df.distinct().orderBy("turn", "lang").limit(max_examples).collect()
    )

    labels = np.array([row.lang for row in sample], object)
    languages, class_ids = np.unique(labels, return_inverse=True)
    network = ByteNetwork(architecture, len(languages))
    if sample:
        windows = np.frombuffer(b"".join(row.windows for row in sample), np.uint8)
        windows = windows.reshape(-1, architecture.window_bytes)
        network.train(windows, np.repeat(class_ids, _WINDOWS_PER_EXAMPLE), steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, using only the text.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    model has no languages. Ties are broken alphabetically. Rows are scored independently, so null
    and duplicate ids are preserved. Empty input returns no rows.
    """

    def predict_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            predictions, scores = model.predict(Texts.of(batch["text"]))
            yield pa.record_batch(
                [batch["doc_id"], predictions, scores], _PREDICTION_SCHEMA
            )

    text_with_letters = when(col("text").rlike(_LETTER_PATTERN), col("text")).alias(
        "text"
    )
    return map_batches(
        repartition_small_input(
            select_id_and_text(docs.select("doc_id", text_with_letters))
        ),
        predict_batches,
        _PREDICTION_SCHEMA,
    )
