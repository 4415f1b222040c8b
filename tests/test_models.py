"""Tests for the ML jobs: out-of-sample quality and absence of target leakage."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from pricemill.plans.models.coupon_prices import (
    coupon_estimates,
    estimate_coupon_prices,
)
from pricemill.plans.models.drug_classes import class_predictions, predict_drug_class
from pricemill.plans.models.pharmacy_segments import segment_pharmacies, with_segments
from pricemill.plans.models.request_failures import (
    failure_risks,
    predict_request_failures,
)
from pricemill.sources.workspace import Workspace
from tests import builders as make
from tests.support import run_reference_query, values


@pytest.fixture(scope="module", autouse=True)
def session_with_an_observation(spark):
    """Use an Observation: jobs must work even if Spark cannot serialize fitted linear models."""
    spark.range(1).observe(Observation(), count("*")).collect()


def test_coupon_estimates_beat_baseline_without_target_leakage(spark, sample_dir, site):
    estimates = values(estimate_coupon_prices(spark, sample_dir, site.out_dir))
    offers = run_reference_query(sample_dir, "coupon_savings")
    columns = ["drug_id", "qty", "pharmacy_id", "coupon_price"]
    assert [row[:4] for row in estimates] == sorted(
        tuple(map(row.get, columns)) for row in offers
    )
    assert all(0 < row[4] < math.inf for row in estimates)

    labeled_rows = [row for row in estimates if row[3] is not None]
    actual, predicted = np.array([row[3:] for row in labeled_rows], dtype=float).T
    error = np.abs(np.log(predicted / actual)).mean()
    baseline_error = np.abs(np.log(np.median(actual) / actual)).mean()
    assert error < baseline_error / 4
    [report] = site.report("coupon_estimates")
    assert [report["error"], report["baseline_error"]] == pytest.approx(
        [error, baseline_error], rel=1e-3
    )

    drug_id, qty, pharmacy_id, _, original_prediction = labeled_rows[
        len(labeled_rows) // 2
    ]
    offer_filter = (
        f"drug_id = {drug_id} AND qty = {qty} AND pharmacy_id = {pharmacy_id}"
    )
    read_table = Workspace(spark, sample_dir).read
    perturbed_price = expr(f"IF({offer_filter} AND type = 'COUPON', '99999', price)")
    perturbed_df = read_table("price_rows").withColumn("price", perturbed_price)
    [new_prediction] = values(
        coupon_estimates(perturbed_df, read_table("combo_rows")).where(offer_filter),
        "predicted_price",
    )
    assert new_prediction == pytest.approx(original_prediction, rel=1e-9)


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([make.price_row(1, "4"), make.price_row(2, "9", "CASH")], [None, 4]),
        ([make.price_row(1, "4"), make.price_row(2, "9")], [9, 4]),
    ],
)
def test_coupon_estimates_with_minimal_training_data(site, prices, expected):
    site.land(price_rows=make.with_line_numbers(*prices), combo_rows=[])
    estimates = [row[4] for row in values(site.run(estimate_coupon_prices))]
    assert [estimate and round(estimate, 5) for estimate in estimates] == expected


def test_coupon_estimates_for_single_product_beat_median_baseline(site):
    prices = [
        make.price_row(pharmacy_id, f"{qty * (1 + pharmacy_id / 100):.2f}", qty=qty)
        for qty in range(1, 41)
        for pharmacy_id in range(1, 31)
    ]
    site.land(price_rows=make.with_line_numbers(*prices), combo_rows=[]).run(
        estimate_coupon_prices
    )
    [report] = site.report("coupon_estimates")
    assert report["error"] < report["baseline_error"] / 2


def test_class_predictions_beat_baseline_without_target_leakage(
    spark, sample_dir, site
):
    predictions = values(predict_drug_class(spark, sample_dir, site.out_dir))
    labeled_rows = [row for row in predictions if row[1] is not None]
    class_counts = Counter(label for _, label, _ in labeled_rows)
    assert {predicted for _, _, predicted in predictions} <= class_counts.keys()
    accuracy = statistics.mean(
        label == predicted for _, label, predicted in labeled_rows
    )
    baseline_accuracy = max(class_counts.values()) / len(labeled_rows)
    assert accuracy > baseline_accuracy + 0.3
    [report] = site.report("class_predictions")
    assert [report["accuracy"], report["baseline_accuracy"]] == pytest.approx(
        [accuracy, baseline_accuracy]
    )

    drug_id, label, original_prediction = next(
        row for row in labeled_rows if row[1] == row[2]
    )
    new_label = min(class_counts.keys() - {label})
    info_df = Workspace(spark, sample_dir).read("info_rows")
    relabeled_df = info_df.withColumn(
        "drug_class", expr(f"IF(drug_id = {drug_id}, '{new_label}', drug_class)")
    )
    assert (drug_id, new_label, original_prediction) in values(
        class_predictions(relabeled_df)
    )


def test_out_of_vocabulary_drug_falls_back_to_class_of_other_drugs(site):
    drugs = [
        (1, "A", "<b></b>"),
        (2, None, "unique"),
        (3, "B", "superseded"),
        (3, "B", None),
    ]
    rows = [dict(zip(["drug_id", "drug_class", "description"], drug)) for drug in drugs]
    site.land(info_rows=make.with_line_numbers(*rows))
    assert values(site.run(predict_drug_class)) == [(1, "A", None), (2, None, "A")]


def test_failure_risks_meet_auc_threshold_without_temporal_leakage(
    spark, sample_dir, site
):
    predictions = values(predict_request_failures(spark, sample_dir, site.out_dir))
    attempts = run_reference_query(sample_dir, "distinct_attempts")
    end_time = max(row["captured_at"] for row in attempts)
    recent_attempts = [
        row for row in attempts if row["captured_at"] >= end_time - timedelta(days=7)
    ]
    outcomes = sorted(
        (row["seq"], row["phase"], not row["succeeded"]) for row in recent_attempts
    )
    assert [row[:3] for row in predictions] == outcomes

    failed = np.array([row[2] for row in predictions])
    risks = np.array([row[3] for row in predictions])
    assert 0 <= risks.min() and risks.max() <= 1
    auc = (np.sign(risks[failed][:, None] - risks[~failed]).mean() + 1) / 2
    assert auc > 0.65
    assert site.report("failure_risks")[0]["area_under_roc"] == pytest.approx(auc)

    outage_start = sorted(
        row["captured_at"] for row in recent_attempts if row["succeeded"]
    )[100]
    perturbed_status = expr(f"IF(captured_at >= '{outage_start}Z', 503, status)")
    perturbed_df = (
        Workspace(spark, sample_dir)
        .read("captures")
        .withColumn("status", perturbed_status)
    )
    new_risks = dict(values(failure_risks(perturbed_df), "seq", "risk"))
    unaffected_seqs = {
        row["seq"] for row in recent_attempts if row["captured_at"] <= outage_start
    }
    assert all(
        new_risks[row[0]] == pytest.approx(row[3])
        for row in predictions
        if row[0] in unaffected_seqs
    )


def test_failure_risk_uses_default_without_history(site):
    site.land(captures=[make.capture(1, "info", ["a"], {})])
    assert values(site.run(predict_request_failures)) == [(1, "info", False, 0.5)]


def within_cluster_sse(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def find_lowest_sse(points, num_restarts=200):
    rng, best_sse = np.random.default_rng(0), math.inf
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([points[labels == k].mean(0) for k in set(labels)])
        best_sse = min(best_sse, within_cluster_sse(points, labels))
    return best_sse


def test_segments_have_exact_price_indexes_and_low_sse(spark, sample_dir):
    competitor_prices = defaultdict(dict)
    price_ratios = defaultdict(lambda: defaultdict(list))
    for row in run_reference_query(sample_dir, "current_offers"):
        competitor_prices[row["drug_id"], row["qty"], row["type"]][
            row["pharmacy_id"]
        ] = float(row["price"])
    for (_, _, price_type), prices in competitor_prices.items():
        for pharmacy_id, price in prices.items():
            price_ratios[pharmacy_id][price_type].append(
                price / statistics.fmean(prices.values())
            )
    expected = [
        (
            pharmacy_id,
            statistics.median(ratios["COUPON"]),
            statistics.median(ratios["CASH"]),
        )
        for pharmacy_id, ratios in sorted(price_ratios.items())
        if ratios["COUPON"] and ratios["CASH"]
    ]

    segments = np.array(values(segment_pharmacies(spark, sample_dir)))
    assert np.allclose(segments[:, :3], expected, rtol=1e-12)
    points, labels = segments[:, 1:3], segments[:, 3]
    assert set(labels) == {1, 2, 3, 4}
    assert within_cluster_sse(points, labels) <= 1.1 * find_lowest_sse(points)


def test_fewer_distinct_points_give_fewer_segments(spark):
    rows = [(1, 2.0, 1.0), (2, 1.0, 1.0), (3, 2.0, 1.0)]
    indexes_df = spark.createDataFrame(
        rows, ["pharmacy_id", "coupon_index", "cash_index"]
    )
    assert values(with_segments(indexes_df), "pharmacy_id", "segment") == [
        (1, 2),
        (2, 1),
        (3, 2),
    ]
