"""Jobs that train and save a model, then score and evaluate the saved model on holdout data.

Evaluation metrics are logged and recorded as commit markers in the output store. Pass the
``out_dir`` of an earlier run as ``model_dir`` to skip training and score with that run's model.
"""

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seatpost.models import examples
from seatpost.models.recommender import (
    NUM_NEIGHBOURS,
    Recommender,
    get_first_purchases,
    hit_rate,
)
from seatpost.models.risk import RiskModel, area_under_roc
from seatpost.operators.delivery.policy import ATTEMPT_KEY
from seatpost.sources.store import CommitMarker, Store, Table
from seatpost.sources.tables import read_table, read_tables
from seatpost.sources.workspace import checkpointed

PREDICTIONS = Table("predictions")
RECOMMENDATIONS = Table("recommendations", key=("buyer_id", "list_position"))

_log = logging.getLogger(__name__)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    train_before: datetime = datetime(2025, 3, 15, tzinfo=timezone.utc),
    list_length: int = 10,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Train a personalized product recommender and evaluate it against a best-seller baseline.

    For each product, the model keeps the top ``neighbours`` products by number of shared buyers.
    """
    store = Store(spark, out_dir)
    purchases = checkpointed(
        get_first_purchases(read_table(spark, data_dir, "market_events"))
    )
    is_train = col("ts") < lit(train_before)
    if not model_dir:
        Recommender.train(purchases.where(is_train), list_length, neighbours).save(
            store
        )

    model = Recommender.load(Store(spark, model_dir or store.root))
    candidates = checkpointed(model.candidates(purchases.where(is_train)))
    store.commit(RECOMMENDATIONS.replace(model.lists(candidates)))
    recommendations = store.read(RECOMMENDATIONS.name)
    holdout_df = purchases.where(~is_train)
    best_sellers = model.lists(candidates, personal=False)
    _log_model_metrics(
        store,
        hit_rate=hit_rate(recommendations, holdout_df),
        baseline_hit_rate=hit_rate(best_sellers, holdout_df),
    )
    return recommendations


def predict_delivery_failure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    train_before: datetime = datetime(2025, 3, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Train on attempts before ``train_before`` and predict failure probability for later ones."""
    store = Store(spark, out_dir)
    input_dfs = read_tables(spark, data_dir, "delivery_results", "notifications")
    attempts = checkpointed(examples.build_delivery_examples(*input_dfs))
    is_train = col("ts") < lit(train_before)
    if not model_dir:
        RiskModel.train(attempts.where(is_train), examples.DELIVERY_FAILURE).save(store)

    model = RiskModel.load(Store(spark, model_dir or store.root))
    scored_df = model.score(attempts.where(~is_train), "failure_probability")
    return _publish(store, scored_df, ATTEMPT_KEY, "failed", "failure_probability")


def predict_cancellations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on 80% of bookings and predict cancellation probability for the 20% holdout."""
    store = Store(spark, out_dir)
    bookings = examples.build_cancellation_examples(
        *read_tables(spark, data_dir, "bookings", "flights")
    )
    is_holdout = col("booking_id") % 5 == 0
    if not model_dir:
        RiskModel.train(bookings.where(~is_holdout), examples.CANCELLATION).save(store)

    model = RiskModel.load(Store(spark, model_dir or store.root))
    scored_df = model.score(bookings.where(is_holdout), "cancel_probability")
    return _publish(store, scored_df, ["booking_id"], "cancelled", "cancel_probability")


def _publish(
    store: Store,
    scored_df: DataFrame,
    key: Sequence[str],
    label: str,
    probability_col: str,
) -> DataFrame:
    store.commit(PREDICTIONS.replace(scored_df.select(*key, label, probability_col)))
    predictions = store.read(PREDICTIONS.name)
    _log_model_metrics(
        store, area_under_roc=area_under_roc(predictions, label, probability_col)
    )
    return predictions


def _log_model_metrics(store: Store, **metrics: float | None) -> None:
    store.commit(*(CommitMarker(name, value) for name, value in metrics.items()))
    _log.info("model in %s: %s", store.root, metrics)
