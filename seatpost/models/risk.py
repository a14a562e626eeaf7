"""Binary classifiers for risks such as delivery failure and booking cancellation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    log,
    pmod,
    try_divide,
    zeroifnull,
)

from seatpost.operators.keyed import lookup_join
from seatpost.operators.ordered import WindowFrame, with_running_totals, running_sum
from seatpost.sources.store import CommitMarker, Store, Table
from seatpost.sources.workspace import checkpointed

_FOLDS = 5
_PRIOR_EXAMPLES = 5
_HASHED_FEATURES = 4096
_SCORE_SCALE = 10**12


@dataclass(frozen=True)
class RiskSpec:
    """The boolean ``label`` column and the feature columns of a risk model.

    Examples with the same ``case`` are not independent. ``subject`` identifies an entity, such as
    a user, whose cardinality is too high for one coefficient per value. It is target-encoded as
    ``track_record``, which is joined in from a lookup table.
    """

    label: str
    case: str
    categories: Sequence[str]
    numbers: Sequence[str]
    subject: Sequence[str]


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression over hashed features and the target-encoded subject."""

    regression: PipelineModel
    track_records: DataFrame
    base_rate: float

    @classmethod
    def train(cls, examples: DataFrame, spec: RiskSpec) -> RiskModel:
        """Train the model described by ``spec`` on ``examples``.

        Training uses out-of-fold target encoding, with folds assigned by case, so an example's
        own label cannot leak into its ``track_record`` feature.
        """
        label = col(spec.label)
        fold = pmod(F.hash(spec.case), lit(_FOLDS))
        examples = checkpointed(
            examples.withColumns({"label": label.cast("int"), "fold": fold})
        )
        n_examples, n_positives = examples.agg(count("*"), count_if(label)).first()
        base_rate = (n_positives + 1) / (n_examples + 2)

        def log_odds(condition: Column) -> Column:
            positives = count_if(condition & label) / base_rate + _PRIOR_EXAMPLES
            negatives = count_if(condition & ~label) / (1 - base_rate) + _PRIOR_EXAMPLES
            return log(positives / negatives)

        out_of_fold = [log_odds(col("fold") != fold_id) for fold_id in range(_FOLDS)]
        encodings = checkpointed(
            examples.groupBy(*spec.subject).agg(
                log_odds(lit(True)).alias("track_record"),
                array(out_of_fold).alias("without_fold"),
            )
        )
        training = lookup_join(examples, encodings, spec.subject).withColumn(
            "track_record", zeroifnull(get("without_fold", "fold"))
        )
        stages = [
            FeatureHasher(
                numFeatures=_HASHED_FEATURES,
                inputCols=[*spec.categories, *spec.numbers, "track_record"],
                categoricalCols=list(spec.categories),
                outputCol="features",
            ),
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4),
        ]
        estimator = Pipeline(
            stages=stages if 0 < n_positives < n_examples else stages[:1]
        )
        return cls(
            estimator.fit(checkpointed(training)),
            encodings.drop("without_fold"),
            base_rate,
        )

    def score(self, examples: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``.

        Falls back to the base rate if the training data did not contain both classes.
        """
        join_keys = self.track_records.drop("track_record").columns
        encoded = lookup_join(examples, self.track_records, join_keys).fillna(
            0.0, "track_record"
        )
        scored = self.regression.transform(encoded)
        has_classifier = "probability" in scored.columns
        probability = (
            vector_to_array(col("probability"))[1]
            if has_classifier
            else lit(self.base_rate)
        )
        return scored.select(*examples.columns, probability.alias(output_col))

    def save(self, store: Store) -> None:
        """Save this as the store's current model."""
        folder = f"regression/{uuid4().hex}"
        self.regression.save(f"{store.root}/{folder}")
        store.commit(
            Table("track_records").replace(self.track_records),
            CommitMarker("regression", folder),
            CommitMarker("base_rate", self.base_rate),
        )

    @classmethod
    def load(cls, store: Store) -> RiskModel:
        """Load the most recently saved model from ``store``."""
        regression = PipelineModel.load(f"{store.root}/{store.marks['regression']}")
        return cls(regression, store.read("track_records"), store.marks["base_rate"])


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the ROC AUC, or None unless both positive and negative examples are present."""
    score_counts = scored.groupBy(
        floor(col(probability_col) * _SCORE_SCALE).alias("score")
    ).agg(
        count_if(label_col).cast("double").alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    ranked = with_running_totals(
        score_counts, [], ["score"], below=running_sum("negatives", WindowFrame.BEFORE)
    )
    u_statistic = F.sum(col("positives") * (col("below") + col("negatives") / 2))
    return ranked.agg(
        try_divide(u_statistic, F.sum("positives") * F.sum("negatives"))
    ).first()[0]
