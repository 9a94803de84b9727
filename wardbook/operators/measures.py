"""Additive measures over stays, used to derive the mart metrics.

By default, the marts count each of a patient's k same-day stays k times, with k different
prior-admission counts. Exploding to those k^2 rows would let one hot patient key skew a job.
Instead, each stay remains a single row and contributes the total of its k ``repeats``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import exact, risk
from wardbook.operators import features
from wardbook.operators.cleaning import Staging

# Maps each measure name to (aggregate function, per-stay SQL expression). Aggregates ignore nulls,
# so a measure is null if all of its inputs are null.
Measures = Mapping[str, tuple[str, str]]

LABEL_MEASURES: Measures = {
    "labelled": ("sum", "if(readmitted_30_days IS NULL, 0, repeats)"),
    "readmissions": ("sum", "repeats * int(readmitted_30_days)"),
}
VOLUME_MEASURES: Measures = {
    **LABEL_MEASURES,
    "total_admissions": ("sum", "repeats"),
    "with_length": ("sum", "if(los_days IS NULL, 0, repeats)"),
    "inpatient_days": ("sum", "repeats * los_days"),
    "with_charges": ("sum", "if(total_charges IS NULL, 0, repeats)"),
    "charges": ("sum", "repeats * total_charges"),
}
# The measures above only require ``features.with_history``; these require ``score_stays``.
ALL_MEASURES: Measures = {
    **VOLUME_MEASURES,
    "first_admission_date": ("min", "admit_date"),
    "last_admission_date": ("max", "admit_date"),
    "icu_admissions": ("sum", "repeats * int(had_icu_stay)"),
    "icu_stay_hours": ("sum", "if(had_icu_stay, repeats * icu_hours, NULL)"),
    "total_icu_hours": ("sum", "repeats * icu_hours"),
    "comorbidities": ("sum", "repeats * comorbidity_count"),
    "max_comorbidity_count": ("max", "comorbidity_count"),
    "points_below_cap": ("sum", risk.series_shortfall("points", "repeats")),
    "peak_points": ("max", risk.series_peak("points", "repeats")),
    "below_medium": (
        "sum",
        risk.series_below("core_points", "repeats", risk.MEDIUM_THRESHOLD),
    ),
    "below_high": (
        "sum",
        risk.series_below("core_points", "repeats", risk.HIGH_THRESHOLD),
    ),
}


def score_stays(
    staging: Staging, stays: DataFrame | None = None, *, count_once: bool = False
) -> DataFrame:
    """Compute risk points from ``features.build_risk_inputs``, keeping the columns the marts use."""
    risk_inputs = features.build_risk_inputs(staging, stays, count_once=count_once)
    return risk_inputs.selectExpr(
        "patient_id",
        "hospital_id",
        "admit_date",
        "admit_year",
        "admit_quarter",
        "primary_diagnosis_code",
        "readmitted_30_days",
        "los_days",
        "total_charges",
        "icu_hours",
        "had_icu_stay",
        "comorbidity_count",
        "repeats",
        f"{risk.CORE_POINTS} AS core_points",
        f"{risk.ALL_POINTS} AS points",
        *(
            [features.HISTORY_KEY]
            if features.HISTORY_KEY in risk_inputs.columns
            else []
        ),
    )


def aggregate_measures(
    stays: DataFrame, keys: Sequence[str], measures: Measures = ALL_MEASURES
) -> DataFrame:
    """Group stays by ``keys`` and aggregate ``measures``. Spark prunes any unused measures."""
    agg_exprs = [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in measures.items()
    ]
    return stays.groupBy(*keys).agg(*agg_exprs)


def roll_up_measures(
    subtotals: DataFrame, keys: Sequence[str], measures: Measures = ALL_MEASURES
) -> DataFrame:
    """Roll up the output of ``aggregate_measures`` to a coarser grain."""
    return aggregate_measures(
        subtotals,
        keys,
        {name: (agg_func, name) for name, (agg_func, _) in measures.items()},
    )


# Metrics published by the marts and reports, derived from aggregated measures.


def readmission_rate() -> Column:
    """Return readmissions as a percentage of stays with a non-null readmission label."""
    return exact.percent("readmissions", "labelled")


def mean_length_of_stay() -> Column:
    """Return the mean length of stay in days, ignoring nulls."""
    return exact.ratio("inpatient_days", "with_length")


def mean_charges() -> Column:
    """Return the mean charges per stay, ignoring nulls."""
    return exact.ratio("charges", "with_charges")


def mean_comorbidities() -> Column:
    """Return the mean number of secondary diagnoses per stay."""
    return exact.ratio("comorbidities", "total_admissions")


def mean_risk() -> Column:
    """Return the mean of the capped risk scores."""
    total_score_expr = (
        f"{risk.MAX_SCORE}BD * total_admissions - {1 / risk.TENTHS} * points_below_cap"
    )
    return exact.ratio(total_score_expr, "total_admissions")
