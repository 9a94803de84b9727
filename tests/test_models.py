"""Tests that evaluate models on holdout data or against a NumPy reference solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.records import collect_by_key, collect_values, patient, stay
from wardbook.analyses import models
from wardbook.common.scratch import materialize
from wardbook.functions import risk
from wardbook.plans import models as plans
from wardbook.plans.query import get_marts, score_stays_once
from wardbook.schema import LABEL

HOLDOUT_FILTER = "admit_date >= DATE '2023-01-01'"


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return materialize(score_stays_once(spark, sample_dir))


@pytest.fixture(scope="module")
def awkwardly_scored(spark, awkward_dir):
    return materialize(score_stays_once(spark, awkward_dir))


def collect_as_array(df, *columns):
    return np.array(collect_values(df, *columns), dtype=float)


def area_under_curve(labels, scores):
    differences = scores[labels == 1, None] - scores[None, labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def test_readmission_model_beats_fixed_score_without_label_leakage(scored, caplog):
    predictions_df = models.readmission_model(scored)
    assert predictions_df.count() == scored.filter(HOLDOUT_FILTER).count()
    labels, probs, fixed_scores = collect_as_array(
        predictions_df, LABEL, "probability", "readmission_risk_score"
    ).T
    auc_by_scorer = collect_by_key(
        models.prediction_quality(predictions_df), "scorer", "auc"
    )
    assert auc_by_scorer["model"] == pytest.approx(
        area_under_curve(labels, probs), abs=1e-3
    )
    assert auc_by_scorer["fixed score"] == pytest.approx(
        area_under_curve(labels, fixed_scores)
    )
    assert auc_by_scorer["model"] > auc_by_scorer["fixed score"]
    assert all(
        f"{scorer}: AUC {auc}" in caplog.text for scorer, auc in auc_by_scorer.items()
    )
    assert probs[~np.isnan(labels)].mean() == pytest.approx(
        np.nanmean(labels), abs=0.05
    )

    flipped_df = models.predict_readmissions(
        scored.withColumn(LABEL, F.expr(f"{LABEL} != ({HOLDOUT_FILTER})"))
    )
    expected = collect_by_key(predictions_df, "admission_id", "probability")
    assert collect_by_key(flipped_df, "admission_id", "probability") == pytest.approx(
        expected, abs=2e-6
    )


def test_charge_model_beats_mean_baseline_without_label_leakage(scored):
    predictions_df = models.charge_model(scored)
    charges, ratios = collect_as_array(
        predictions_df, "total_charges", "charge_ratio"
    ).T
    train_charges = collect_as_array(
        scored.filter(f"total_charges > 0 AND NOT {HOLDOUT_FILTER}"), "total_charges"
    )
    baseline_errors = np.log(charges) - np.log(train_charges).mean()
    assert np.linalg.norm(np.log(ratios)) <= 0.75 * np.linalg.norm(baseline_errors)

    halved_charges = F.expr(f"if({HOLDOUT_FILTER}, total_charges / 2, total_charges)")
    halved_df = models.charge_model(scored.withColumn("total_charges", halved_charges))
    expected = collect_by_key(predictions_df, "admission_id", "expected_charges")
    assert collect_by_key(
        halved_df, "admission_id", "expected_charges"
    ) == pytest.approx(expected, abs=0.011)


def test_edge_case_stays_get_valid_predictions(awkwardly_scored):
    holdout_df = awkwardly_scored.filter(HOLDOUT_FILTER)
    probs = collect_as_array(
        models.predict_readmissions(awkwardly_scored), "probability"
    )
    assert ((probs >= 0) & (probs <= 1)).sum() == holdout_df.count()
    charges = collect_as_array(
        models.charge_model(awkwardly_scored), "expected_charges"
    )
    assert (np.isfinite(charges) & (charges > 0)).sum() == holdout_df.filter(
        "total_charges > 0"
    ).count()


@pytest.mark.parametrize("earlier_stays", [0, 1])
def test_models_handle_empty_or_single_row_training_set(
    spark, folder_of, earlier_stays
):
    days = ["2023-01-01", *["2022-12-31"] * earlier_stays]
    stays = [stay(day, day, readmitted_30_days=True, total_charges=5) for day in days]
    data_dir = folder_of(patients=[patient()], admissions=stays).root
    (probability,) = collect_values(
        plans.readmission_model(spark, data_dir), "probability"
    )
    (charges,) = collect_values(plans.charge_model(spark, data_dir), "expected_charges")
    assert 0 < probability < 1 and charges > 0
    assert plans.risk_weight_refit(spark, data_dir).isEmpty()
    assert collect_values(plans.patient_segments(spark, data_dir), "segment") == [0]


@pytest.mark.parametrize("stays", ["scored", "awkwardly_scored"])
def test_refitted_weights_match_numpy_reference(request, stays):
    df = request.getfixturevalue(stays)
    terms = [*risk.CORE_COUNTS, *risk.CORE_FLAGS, *risk.EXTRA_FLAGS]
    data = np.nan_to_num(
        collect_as_array(df.dropna(subset=[LABEL, "los_days"]), LABEL, *terms)
    )
    labels = data[:, 0]
    features = np.column_stack([data[:, 1:], np.ones(len(data))])
    penalty, weights = np.diag([0.0001] * len(terms) + [0]), np.zeros(len(terms) + 1)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + penalty @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    assert collect_by_key(
        models.risk_weight_refit(df), "term", "odds_ratio", "stays"
    ) == {
        term: (pytest.approx(np.exp(weight), rel=0.0005), len(labels))
        for term, weight in zip([*terms, "intercept"], weights, strict=True)
    }


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample_dir):
    patients_df = materialize(get_marts(spark, sample_dir).patients)
    segments_df = models.patient_segments(patients_df).select("patient_id", "segment")
    data = collect_as_array(
        patients_df.join(segments_df, "patient_id"),
        "segment",
        *models.UTILISATION_MEASURES,
    )
    assert len(data) == patients_df.filter("patient_id IS NOT NULL").count()

    segments, points = data[:, 0].astype(int), np.log1p(
        np.nan_to_num(data[:, 1:]).clip(0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
