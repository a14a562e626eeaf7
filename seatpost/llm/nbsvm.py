"""A support vector machine over naive Bayes features (Wang and Manning, 2012), in NumPy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from seatpost.llm.arrays import (
    Texts,
    Words,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

_FEATURE_BITS = 20
N_FEATURES = 1 << _FEATURE_BITS

# Ignore features that occur in fewer labelled texts than this, to avoid overfitting.
_MIN_DOC_FREQUENCY = 3


def _char_class(byte: int) -> int:
    """Classify a byte for tokenizing into runs of word characters, punctuation or newlines."""
    if byte > 127 or chr(byte).isalnum():
        return 1
    return 2 if byte > 32 else 3 * (chr(byte) == "\n")


def _char_shape(byte: int) -> int:
    """Map lowercase and non-ASCII bytes to ``a``, uppercase to ``A`` and digits to ``0``."""
    if byte > 127 or chr(byte).islower():
        return ord("a")
    return (
        ord("A") if chr(byte).isupper() else ord("0") if chr(byte).isdigit() else byte
    )


_CHAR_CLASSES = bytes(map(_char_class, range(256)))
_CHAR_SHAPES = np.array(list(map(_char_shape, range(256))), np.uint64)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array, with per-text offsets.

    Features are token unigrams and bigrams, and shape unigrams and trigrams. A token's shape
    combines the shapes of its first and last bytes with whether it repeats the previous token,
    which generalizes to out-of-vocabulary words.
    """
    words = Words.of(texts, _CHAR_CLASSES)
    tokens = words.hashes(texts.data)
    data = np.frombuffer(texts.data, np.uint8)
    is_repeat = np.zeros(len(tokens) + 1, np.uint64)
    is_repeat[1:-1] = tokens[1:] == tokens[:-1]
    is_repeat[words.offsets] = 0
    boundary_shapes = (
        _CHAR_SHAPES[data[words.starts]] << np.uint64(8)
        | _CHAR_SHAPES[data[words.ends - 1]]
    )
    shapes = mix64(boundary_shapes << np.uint64(1) | is_repeat[:-1])

    keys = []
    for unigrams, n in ((tokens, 1), (tokens, 2), (shapes, 1), (shapes, 3)):
        hashes, offsets = ngram_hashes(unigrams, words.offsets, n)
        keys.append(
            offsets_to_parent_indices(offsets) << _FEATURE_BITS
            | hashes.view(np.int64) & (N_FEATURES - 1)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts.offsets)) << _FEATURE_BITS)
    return keys & (N_FEATURES - 1), offsets


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-count ratio of class 1 to class 0, with add-one smoothing."""
    is_frequent = counts.sum(axis=0) >= _MIN_DOC_FREQUENCY
    smoothed = counts[:, is_frequent] + 1.0
    probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[is_frequent] = np.log(probabilities[1] / probabilities[0])
    return ratios


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize L2-regularized hinge loss (Hsieh et al., 2008).

    Each example is a pair of feature ids and values. Each step solves one dual variable exactly.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (feature_ids, values), sign = examples[i], float(signs[i])
            gradient = sign * (weights.take(feature_ids) @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[feature_ids] += delta * sign * values
                bias += delta * sign
                max_violation = max(max_violation, abs(delta) * hessian_diag[i])
        if max_violation < tolerance:
            break
    return weights, float(bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt slope and intercept. A prior of 95% at margin 1 regularizes small samples."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([3.0, 0.0])
    preconditioner = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior
    for _ in range(300):
        params = params - preconditioner @ (
            inputs.T @ (_sigmoid(inputs @ params) - labels) + params - prior
        )
    return params


class Classifier(NamedTuple):
    """A linear classifier over binary features that are scaled by ``ratios`` and L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, feature_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute margins from ``features`` output; a text with no known features gets the bias."""
        text_indices = offsets_to_parent_indices(offsets)
        n_texts = len(offsets) - 1
        values = self.ratios[feature_ids]
        norms = np.sqrt(np.bincount(text_indices, values * values, n_texts))
        dot_products = np.bincount(
            text_indices, values * self.weights[feature_ids], n_texts
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def scores(self, texts: Texts) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return _sigmoid(self.margins(*features(texts)))


def _fit_uncalibrated_classifier(
    counts: np.ndarray, examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> Classifier:
    ratios = log_count_ratios(counts)
    scaled_examples = [
        (example, ratios[example] / (np.linalg.norm(ratios[example]) or 1))
        for example in examples
    ]
    weights, bias = dual_coordinate_descent(
        scaled_examples, 2 * labels - 1, N_FEATURES, cost
    )
    return Classifier(ratios, weights.astype(np.float32), bias)


def fit(
    counts: np.ndarray, examples: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> Classifier:
    """Fit a classifier to shuffled ``examples``, given per-class document frequencies in ``counts``.

    Probabilities are calibrated on one fifth of the examples, using a model fitted without them.
    If either class is missing, every text gets the smoothed prior probability of class 1.
    """
    if len(set(labels.tolist())) < 2:
        zeros = np.zeros(N_FEATURES, np.float32)
        n_positive = labels.sum()
        return Classifier(
            zeros,
            zeros,
            float(np.log((n_positive + 1) / (len(labels) - n_positive + 1))),
        )
    n_held_out = len(labels) // 5 + 1
    feature_ids = np.concatenate(examples[:n_held_out])
    offsets = lengths_to_offsets(
        np.array([len(example) for example in examples[:n_held_out]])
    )
    train_counts = counts.copy()
    np.subtract.at(
        train_counts, (labels[offsets_to_parent_indices(offsets)], feature_ids), 1
    )
    calibration_model = _fit_uncalibrated_classifier(
        train_counts, examples[n_held_out:], labels[n_held_out:], cost
    )
    slope, intercept = _fit_platt_scaling(
        calibration_model.margins(feature_ids, offsets), labels[:n_held_out]
    ).tolist()
    ratios, weights, bias = _fit_uncalibrated_classifier(counts, examples, labels, cost)
    return Classifier(ratios, slope * weights, slope * bias + intercept)
