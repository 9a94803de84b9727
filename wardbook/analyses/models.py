"""MLlib models for readmission risk, expected charges and patient segmentation.

``scored`` is always the output of ``features.admission_features`` with ``count_once``. Every
model trains on all eligible rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.analyses.outcomes import filter_labelled, compute_auc
from wardbook.common.concurrency import run_concurrently
from wardbook.common.frames import create_small_df
from wardbook.common.joins import null_safe_join
from wardbook.common.scratch import materialize
from wardbook.common.sizing import with_size_stats
from wardbook.functions import risk
from wardbook.schema import DOUBLE, LABEL, LONG, TEXT, struct

log = logging.getLogger(__name__)

FIRST_SCORED_DAY = date(2023, 1, 1)


def _log_amount(col_name: str) -> str:
    """Return SQL for ln(1 + x), treating null and negative amounts as 0."""
    return f"log1p(greatest({col_name}, 0))"


# Numeric features of a stay. Log transforms and clipping keep outliers from dominating a fit.
_STAY_FEATURES = {
    "conditions": "least(comorbidity_count, 15)",
    "earlier_stays": "least(prior_admission_count, 30)",
    "days": "least(greatest(los_days, 0), 40)",
    "log_days": _log_amount("los_days"),
    "days_unknown": "int(los_days IS NULL)",
    "log_icu_hours": _log_amount("icu_hours"),
    "intensive_care": "int(had_icu_stay IS TRUE)",
    "years_of_age": "coalesce(age, 55)",
    "eligible": "int(medicare_eligible IS TRUE)",
    "further_care": "int(complex_discharge)",
}

# Categorical features and their shrinkage strength: the total row weight at which an effect is
# shrunk by half.
_RISK_CATEGORIES = {
    "discharge_disposition": 3,
    "admission_type": 20,
    "primary_diagnosis_code": 20,
    "hospital_id": 20,
}
_CHARGE_CATEGORIES = {"primary_diagnosis_code": 1, "hospital_id": 15}

# Patient mart columns used as clustering features.
UTILISATION_MEASURES = (
    "total_admissions",
    "total_inpatient_days",
    "total_lifetime_charges",
    "total_icu_hours",
    "avg_comorbidity_count",
)


def _assemble_features(feature_exprs: Collection[str]) -> Column:
    values = ", ".join(f"double({expr})" for expr in feature_exprs)
    return array_to_vector(F.expr(f"array({values})")).alias("features")


def _train_test_split(
    scored: DataFrame, split_date: date, *extra_cols: str
) -> tuple[DataFrame, ...]:
    """Split stays into train (before ``split_date``) and test, with features and ``extra_cols``."""
    feature_exprs = (f"{expr} AS {name}" for name, expr in _STAY_FEATURES.items())
    is_test = f"admit_date >= DATE '{split_date}' AS is_later"
    stays = materialize(
        scored.selectExpr("admission_id", is_test, *extra_cols, *feature_exprs)
    )
    return stays.filter("NOT is_later"), stays.filter("is_later")


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit ``estimator`` and return its linear predictor as a native, codegen-friendly column."""
    model = estimator.fit(train_df.select("label", _assemble_features(_STAY_FEATURES)))
    terms = (
        f"{w}D * {name}"
        for w, name in zip(model.coefficients, _STAY_FEATURES, strict=True)
    )
    return F.expr(" + ".join([f"{model.intercept}D", *terms]))


def _with_category_effects(
    df: DataFrame, residuals: DataFrame, shrinkage_by_col: Mapping[str, int]
) -> DataFrame:
    """Add ``shift``, the sum of a row's categorical effects on the linear predictor.

    ``residuals`` holds the training rows with their ``residual`` and Hessian weight (``evidence``).
    Each category's effect is one Newton step shrunk towards 0, and unseen categories get 0. Effects
    are joined from lookup tables, so high-cardinality hospital IDs and codes are supported.
    """

    def estimate_effects(name: str) -> DataFrame:
        step = F.expr(
            f"sum(residual) / (sum(evidence) + {shrinkage_by_col[name]}) AS shift_{name}"
        )
        return with_size_stats(residuals.groupBy(name).agg(step))

    for name, effects in run_concurrently(
        df.sparkSession, estimate_effects, shrinkage_by_col
    ).items():
        df = null_safe_join(df, effects, [name], "left")
    return df.withColumn(
        "shift", sum(F.zeroifnull(f"shift_{name}") for name in shrinkage_by_col)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def predict_readmissions(
    scored: DataFrame, split_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on stays before ``split_date`` and predict readmission probability for the rest."""
    extra_cols = (LABEL, "readmission_risk_score")
    train_stays, test_stays = _train_test_split(
        scored, split_date, *extra_cols, *_RISK_CATEGORIES
    )
    train_df = filter_labelled(train_stays).withColumn(
        "label", F.col(LABEL).cast("double")
    )

    num_rows, num_positives = train_df.select(F.count("*"), F.count_if(LABEL)).first()
    if 0 < num_positives < num_rows:
        log_odds = _fit_linear_predictor(
            LogisticRegression(regParam=min(1.0, 30 / num_rows), tol=1e-5), train_df
        )
    else:
        log_odds = F.lit(
            math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
        )

    residuals = train_df.withColumn("chance", _sigmoid(log_odds)).selectExpr(
        "*", "label - chance AS residual", "chance * (1 - chance) AS evidence"
    )
    # Round off floating-point noise, which depends on task completion order.
    probability = F.round(_sigmoid(log_odds + F.col("shift")), 6).alias("probability")
    with_effects = _with_category_effects(test_stays, residuals, _RISK_CATEGORIES)
    return with_effects.select("admission_id", *extra_cols, probability)


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model's ``probability`` and for the fixed risk score."""
    scores = (
        "'model', round(probability, 4), 'fixed score', double(readmission_risk_score)"
    )
    unpivoted = predictions.selectExpr(LABEL, f"stack(2, {scores}) AS (scorer, score)")
    return compute_auc(unpivoted, "score", ["scorer"])


def readmission_model(
    scored: DataFrame,
    split_date: date = FIRST_SCORED_DAY,
    report: Callable[[str], object] = log.warning,
) -> DataFrame:
    """Run ``predict_readmissions`` and pass its holdout AUC to ``report``.

    ``report`` defaults to logging at WARNING, the lowest level shown when logging is unconfigured.
    """
    predictions = materialize(predict_readmissions(scored, split_date))
    for scorer, positives, negatives, auc in prediction_quality(predictions).collect():
        report(f"{scorer}: AUC {auc} over {positives + negatives} later stays")
    return predictions


def charge_model(scored: DataFrame, split_date: date = FIRST_SCORED_DAY) -> DataFrame:
    """Fit a log-linear model on stays before ``split_date`` and predict charges for the rest."""
    charged = scored.filter("total_charges > 0")
    train_stays, test_stays = _train_test_split(
        charged, split_date, "total_charges", *_CHARGE_CATEGORIES
    )
    train_df = train_stays.withColumn("label", F.log("total_charges"))

    if train_df.isEmpty():
        log_charges = F.lit(0.0)
    else:
        log_charges = _fit_linear_predictor(
            LinearRegression(solver="normal", regParam=1e-4), train_df
        )

    residuals = train_df.withColumns(
        {"residual": F.col("label") - log_charges, "evidence": F.lit(1)}
    )
    expected = F.greatest(F.round(F.exp(log_charges + F.col("shift")), 2), F.lit(0.01))
    return (
        _with_category_effects(test_stays, residuals, _CHARGE_CATEGORIES)
        .select("admission_id", "total_charges", expected.alias("expected_charges"))
        .withColumn("charge_ratio", F.expr("total_charges / expected_charges"))
    )


def risk_weight_refit(scored: DataFrame, penalty: float = 0.00005) -> DataFrame:
    """Estimate the odds ratio of each term in the fixed risk score by logistic regression.

    The fit minimises the mean log loss plus ``penalty`` times the sum of the squared weights. Stays
    with the same terms and label are aggregated into one row weighted by their count.
    """
    terms = [*risk.CORE_COUNTS, *risk.CORE_FLAGS, *risk.EXTRA_FLAGS]
    term_cols = [F.expr(f"coalesce(double({name}), 0) AS {name}") for name in terms]
    eligible = filter_labelled(scored).filter("los_days IS NOT NULL")
    train_df = materialize(
        eligible.groupBy(F.expr(f"double({LABEL}) AS label"), *term_cols).count()
    )

    stay_count, has_both_classes = train_df.selectExpr(
        "sum(count)", "min(label) < max(label)"
    ).first()
    weights = {}
    if has_both_classes:
        estimator = LogisticRegression(
            weightCol="count",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-12,
            maxIter=500,
        )
        model = estimator.fit(
            train_df.select("label", "count", _assemble_features(terms))
        )
        weights = dict(
            zip(terms, model.coefficients, strict=True), intercept=model.intercept
        )
    rows = [(term, math.exp(weight), stay_count) for term, weight in weights.items()]
    return create_small_df(
        scored.sparkSession, rows, struct(term=TEXT, odds_ratio=DOUBLE, stays=LONG)
    )


def patient_segments(
    patients: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Segment the patient mart by running k-means on standardised log utilisation measures.

    A single run's cost can be 25% above the best, so the lowest-cost model of several is kept.
    Segments are numbered from lowest to highest utilisation.
    """
    df = materialize(
        patients.dropna(subset="patient_id").select("patient_id", *UTILISATION_MEASURES)
    )
    log_exprs = [_log_amount(name) for name in UTILISATION_MEASURES]
    stats = df.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    scaled = [
        f"({x} - {mean}D) / {sd}D"
        for x, (mean, sd) in zip(log_exprs, stats, strict=True)
        if sd
    ]

    if scaled:
        features_df = df.select("*", _assemble_features(scaled))
        models = run_concurrently(
            features_df.sparkSession,
            lambda seed: KMeans(k=num_segments, seed=seed, tol=0.02, maxIter=50).fit(
                features_df
            ),
            range(num_runs),
        )
        best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
        sort_keys = [
            (sum(centre), idx) for idx, centre in enumerate(best_model.clusterCenters())
        ]
        segment_ids = F.lit([sorted(sort_keys).index(key) for key in sort_keys])
        df = best_model.transform(features_df).withColumn(
            "segment", F.get(segment_ids, "prediction")
        )
    else:
        df = df.withColumn("segment", F.lit(0))
    return df.select(
        "patient_id", "total_admissions", "total_lifetime_charges", "segment"
    )
