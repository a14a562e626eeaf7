"""Tests for the models on held-out data and on sparse or edge-case inputs."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from seatpost.models.recommender import Recommender
from seatpost.models.risk import RiskModel
from seatpost.plans import predictions
from seatpost.sources.store import Store
from tests.builders import booking
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)

SPLIT_TIME = datetime(2025, 3, 15, tzinfo=timezone.utc)


def area_under_roc(rows: list[dict], label_col: str, score_col: str) -> float:
    positives = np.array([row[score_col] for row in rows if row[label_col]])[:, None]
    negatives = np.array([row[score_col] for row in rows if not row[label_col]])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def split_purchases(input_dir: str) -> tuple[dict, dict]:
    """Split each buyer's purchased products into train and test sets at ``SPLIT_TIME``."""
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for event in read_stored_rows(input_dir, "market_events"):
        if event["event_type"] == "OrderCreated" and event["buyer_id"] is not None:
            purchases = train_purchases if event["ts"] < SPLIT_TIME else test_purchases
            for line_item in filter(None, event["products"] or []):
                if (
                    line_item["product_id"] is not None
                    and (line_item["quantity"] or 0) > 0
                ):
                    purchases[event["buyer_id"]].add(line_item["product_id"])
    return train_purchases, test_purchases


def validate_recommendations(result_df, purchases: dict) -> dict:
    """Assert that the recommendation lists are well formed and return the products by buyer."""
    catalog = set().union(*purchases.values())
    recommendations = defaultdict(list)
    for row in collect_rows(result_df.orderBy("list_position")):
        recommendations[row["buyer_id"]].append(row)
    assert recommendations.keys() <= purchases.keys()
    for buyer, products in purchases.items():
        rows, eligible_products = recommendations[buyer], catalog - products
        assert [row["list_position"] for row in rows] == list(range(1, len(rows) + 1))
        scores = [row["score"] for row in rows]
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        recommendations[buyer] = {row["product_id"] for row in rows}
        assert recommendations[buyer] <= eligible_products
        assert (
            len(recommendations[buyer]) == len(rows) == min(10, len(eligible_products))
        )
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, samples, out_dir):
    input_dir = str(samples / "sf0.01")
    train_purchases, test_purchases = split_purchases(input_dir)
    recommendations = validate_recommendations(
        predictions.recommend_products(spark, input_dir, out_dir), train_purchases
    )

    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    test_buyers = [
        buyer
        for buyer in train_purchases
        if test_purchases[buyer] - train_purchases[buyer]
    ]
    best_sellers = {
        b: set([p for p in ranking if p not in train_purchases[b]][:10])
        for b in test_buyers
    }
    hit_rate = np.mean(
        [bool(recommendations[buyer] & test_purchases[buyer]) for buyer in test_buyers]
    )
    baseline_hit_rate = np.mean(
        [bool(best_sellers[buyer] & test_purchases[buyer]) for buyer in test_buyers]
    )
    assert len(test_buyers) >= 100 and hit_rate >= 2 * baseline_hit_rate
    metrics = Store(spark, out_dir).marks
    assert (metrics["hit_rate"], metrics["baseline_hit_rate"]) == pytest.approx(
        (hit_rate, baseline_hit_rate)
    )


def test_recommendations_are_complete_for_buyers_with_few_eligible_products(
    spark, odd_dir, tiny_slices
):
    validate_recommendations(
        predictions.recommend_products(spark, odd_dir), split_purchases(odd_dir)[0]
    )


def test_long_purchase_history_is_downweighted_without_dropping_product_pairs(spark):
    purchases = {1: range(1, 121), 2: [1, 500], 3: [120], 4: [500]}
    rows = [
        (buyer, product, at(product))
        for buyer in purchases
        for product in purchases[buyer]
    ]
    purchases_df = spark.createDataFrame(
        rows, "buyer_id long, product_id long, ts timestamp"
    )

    model = Recommender.train(purchases_df, list_length=1, neighbours=200)

    (row,) = collect_rows(model.suggestions.where("product_id = 1"))
    weights = {
        item["product_id"]: item["weight"]
        for item in row["suggestions"]
        if item["weight"]
    }
    assert weights.keys() == {*range(2, 121), 500}
    assert weights[120] / weights[500] == pytest.approx(50 / 120, rel=1e-3)


def test_buyers_without_neighbours_fall_back_to_unpurchased_best_sellers(spark):
    purchases = {1: range(1, 6), 2: [6], 3: [7], 4: [8], 5: [8]}
    rows = [
        (buyer, product, at())
        for buyer, products in purchases.items()
        for product in products
    ]
    purchases_df = spark.createDataFrame(
        rows, "buyer_id long, product_id long, ts timestamp"
    )
    model = Recommender.train(purchases_df, list_length=2)
    recommendations_df = model.lists(model.candidates(purchases_df)).where(
        "buyer_id <= 2"
    )
    assert collect_sorted_tuples(recommendations_df) == [
        (1, 1, 8, 0.0),
        (1, 2, 6, 0.0),
        (2, 1, 8, 0.0),
        (2, 2, 1, 0.0),
    ]


def test_delivery_failure_model_meets_auc_threshold(spark, samples, out_dir):
    rows = collect_rows(
        predictions.predict_delivery_failure(spark, str(samples / "sf0.01"), out_dir)
    )
    auc = area_under_roc(rows, "failed", "failure_probability")
    assert len(rows) >= 1000 and auc >= 0.7
    assert Store(spark, out_dir).marks["area_under_roc"] == pytest.approx(auc)


def test_every_held_out_attempt_is_scored_without_label_leakage(
    spark, odd_dir, tmp_path
):
    reports = read_stored_rows(odd_dir, "delivery_results")
    first_reports = {}
    for row in sorted(reports, key=lambda row: row["seq"]):
        first_reports.setdefault(
            (row["notification_id"], row["channel"], row["attempt_num"]), row
        )
    held_out_reports = {
        attempt: row for attempt, row in first_reports.items() if row["ts"] >= at()
    }
    expected = sorted(
        (*attempt, row["result"] == "FAIL") for attempt, row in held_out_reports.items()
    )
    for row in held_out_reports.values():
        row.update(result="SUCCESS", return_code=None, retryable=None)
    requests = read_stored_rows(odd_dir, "notifications")
    masked_dir = write_tables(
        tmp_path, delivery_results=reports, notifications=requests
    )

    result_df = predictions.predict_delivery_failure(spark, odd_dir)

    assert [
        row[:4] for row in collect_sorted_tuples(result_df) if 0 < row[4] < 1
    ] == expected
    masked_result_df = predictions.predict_delivery_failure(spark, masked_dir)
    assert_same_rows(result_df.drop("failed"), masked_result_df.drop("failed"))


def test_cancellation_model_meets_auc_threshold_and_is_calibrated(
    spark, samples, out_dir
):
    rows = collect_rows(
        predictions.predict_cancellations(spark, str(samples / "sf0.01"), out_dir)
    )
    auc = area_under_roc(rows, "cancelled", "cancel_probability")
    assert len(rows) >= 500 and auc >= 0.7
    assert (
        abs(np.mean([row["cancel_probability"] - row["cancelled"] for row in rows]))
        <= 0.04
    )
    assert Store(spark, out_dir).marks["area_under_roc"] == pytest.approx(auc)


def test_every_held_out_booking_is_scored(spark, odd_dir):
    held_out_ids = [
        row["id"] for row in read_stored_rows(odd_dir, "bookings") if row["id"] % 5 == 0
    ]
    rows = collect_sorted_tuples(predictions.predict_cancellations(spark, odd_dir))
    assert [
        booking_id for booking_id, _, probability in rows if 0 < probability < 1
    ] == held_out_ids


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (predictions.recommend_products, Recommender),
        (predictions.predict_cancellations, RiskModel),
    ],
)
def test_saved_model_scores_without_retraining(
    spark, odd_dir, out_dir, monkeypatch, job, model
):
    expected_df = job(spark, odd_dir, out_dir)
    monkeypatch.delattr(model, "train")
    assert_same_rows(job(spark, odd_dir, model_dir=out_dir), expected_df)


def test_predicts_low_base_rate_when_history_has_no_cancellations(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        flights=[],
        bookings=[booking(booking_id) for booking_id in range(1, 10)],
    )
    assert collect_sorted_tuples(
        predictions.predict_cancellations(spark, input_dir)
    ) == [(5, False, 0.1)]
