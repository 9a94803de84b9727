"""Enrich stays with patient and hospital attributes, admission history and readmission risk.

Each patient's stays are numbered by admission date, and that sequence number feeds the risk score.
When k stays share a date, there are two ways to count them:

* by default, each counts k times, once for each of that day's k sequence numbers;
* with ``count_once``, each counts once, with ``admission_id`` as the tiebreaker.

Stays are shuffled twice: by admission for the diagnosis join, and by patient for both the history
window and the demographics join. Bucketed stays skip the first shuffle, and stays with a hot
patient key skip the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common import buckets, ranking, sizing
from wardbook.common.joins import join_lookup
from wardbook.functions import risk
from wardbook.operators.cleaning import Staging, clean_admissions

STAY_COLUMNS = (
    "admission_id",
    "admit_date",
    "discharge_date",
    "admit_year",
    "admit_month",
    "admit_quarter",
    "admit_month_key",
    "admission_type",
    "primary_diagnosis_code",
    "primary_diagnosis_desc",
    "los_days",
    "los_bucket",
    "readmitted_30_days",
    "discharge_disposition",
    "total_charges",
    "icu_hours",
    "had_icu_stay",
    "long_stay_flag",
)
PATIENT_COLUMNS = (
    "patient_id",
    "age",
    "age_group",
    "gender",
    "race",
    "insurance_type",
    "medicare_eligible",
    "patient_state",
)
HOSPITAL_COLUMNS = (
    "hospital_id",
    "hospital_name",
    "hospital_state",
    "hospital_type",
    "hospital_size",
    "teaching_flag",
)
ENRICHED_COLUMNS = (*STAY_COLUMNS, *PATIENT_COLUMNS, *HOSPITAL_COLUMNS, "bed_count")

# Partition key of the stays after the history window. Equals ``patient_id`` for matched patients.
HISTORY_KEY = "_owner"

_PATIENT_DAY_KEYS = ("patient_id", "admit_date")

# These columns are cheaper to recompute after the shuffles than to carry through them.
_DERIVED_COLUMNS = ("admit_year", "admit_quarter", "had_icu_stay", "long_stay_flag")


def _patient_attributes(patients: DataFrame) -> DataFrame:
    return patients.withColumnRenamed("state", "patient_state").selectExpr(
        *PATIENT_COLUMNS
    )


def with_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Join demographics from the cleaned patients. Unmatched rows get a null ``patient_id``."""
    return join_lookup(df, _patient_attributes(patients), "patient_id")


def with_hospitals(df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Join attributes from the cleaned hospitals. Unmatched rows get a null ``hospital_id``."""
    attributes = hospitals.withColumnRenamed("state", "hospital_state")
    return join_lookup(
        df, attributes.selectExpr(*HOSPITAL_COLUMNS, "bed_count"), "hospital_id"
    )


def with_comorbidities(
    stays: DataFrame, diagnoses: DataFrame, *, in_place: bool = False
) -> DataFrame:
    """Add ``comorbidity_count``, which includes duplicate codes, and ``complex_discharge``.

    Set ``in_place`` if ``stays`` has not been shuffled, to align the counts with any bucketing.
    """
    counts = diagnoses.groupBy("admission_id").agg(
        F.expr("count(*) AS comorbidity_count")
    )
    if in_place:
        counts = buckets.align_to_buckets(counts, stays, "admission_id")
    return (
        stays.withColumn("complex_discharge", risk.complex_discharge())
        .join(counts, "admission_id", "left")
        .withColumn("comorbidity_count", F.zeroifnull("comorbidity_count"))
    )


def with_history(
    stays: DataFrame, staging: Staging, *, count_once: bool = False
) -> DataFrame:
    """Add demographics, each stay's minimum ``prior_admission_count`` and its ``repeats`` weight.

    History is computed from ``stays`` only, and stays without a matching patient have none.
    ``HISTORY_KEY`` is also added, unless a hot patient key prevents partitioning by patient.
    """
    is_hot_patient = staging.busy_patients
    if is_hot_patient is None:
        ranked = _count_history_by_window(stays, staging.patients, count_once)
    else:
        count_skewed_history = (
            _count_history_by_ranges if count_once else _count_history_by_days
        )
        hot_key_stays = count_skewed_history(stays.filter(is_hot_patient))
        ranked = _count_history_by_window(
            stays.filter(~is_hot_patient), staging.patients, count_once
        )
        ranked = ranked.drop(HISTORY_KEY).unionByName(
            with_patients(
                hot_key_stays,
                sizing.with_size_stats(staging.patients.filter(is_hot_patient)),
            )
        )
    return ranked.withColumns(
        {
            "prior_admission_count": F.expr(
                "if(patient_id IS NULL, 0L, prior_admission_count)"
            ),
            "repeats": F.expr(
                "1L" if count_once else "if(patient_id IS NULL, 1L, repeats)"
            ),
        }
    )


def _count_history_by_window(
    stays: DataFrame, patients: DataFrame, count_once: bool
) -> DataFrame:
    # Fall back to admission_id so that null patient IDs don't form a hot key.
    # If it collides with a patient ID, the row sorts last and doesn't affect that patient's counts.
    history_key_expr = f"coalesce(patient_id, admission_id) AS {HISTORY_KEY}"
    keyed_stays = stays.selectExpr(
        "*", history_key_expr, "patient_id IS NULL AS _stray"
    )
    order_columns = ("admit_date", "admission_id") if count_once else ("admit_date",)
    history_window = Window.partitionBy(HISTORY_KEY).orderBy("_stray", *order_columns)
    history_columns = {"prior_admission_count": F.rank().over(history_window) - 1}
    if not count_once:
        history_columns["repeats"] = F.count("*").over(
            history_window.rangeBetween(0, 0)
        )
    patient_lookup = _patient_attributes(patients).withColumnRenamed(
        "patient_id", "_known"
    )
    return (
        keyed_stays.withColumns(history_columns)
        .join(patient_lookup, F.expr(f"{HISTORY_KEY} = _known AND NOT _stray"), "left")
        .drop("patient_id", "_stray")
        .withColumnRenamed("_known", "patient_id")
    )


def _count_history_by_days(stays: DataFrame) -> DataFrame:
    # Pre-aggregate so the window has one row per day, however many stays the patient has.
    prior_days_window = ranking.preceding_window(["patient_id"], "admit_date")
    daily_counts = (
        stays.groupBy(*_PATIENT_DAY_KEYS)
        .agg(F.expr("count(*) AS repeats"))
        .withColumn(
            "prior_admission_count",
            F.zeroifnull(F.sum("repeats").over(prior_days_window)),
        )
    )
    return stays.join(sizing.with_size_stats(daily_counts), list(_PATIENT_DAY_KEYS))


def _count_history_by_ranges(stays: DataFrame) -> DataFrame:
    keys = stays.select("admission_id", *_PATIENT_DAY_KEYS)
    ranked = ranking.range_partitioned_row_number(
        keys, ["patient_id"], ["admit_date", "admission_id"], "nth"
    )
    prior_counts = ranked.selectExpr("admission_id", "nth - 1 AS prior_admission_count")
    return stays.join(prior_counts, "admission_id")


def enriched_admissions(staging: Staging) -> DataFrame:
    """Return one row per cleaned stay, with patient and hospital attributes."""
    stays = with_patients(staging.admissions, staging.patients)
    return with_hospitals(stays, staging.hospitals).selectExpr(*ENRICHED_COLUMNS)


def build_risk_inputs(
    staging: Staging, stays: DataFrame | None = None, *, count_once: bool = False
) -> DataFrame:
    """Return one row per cleaned stay, with all risk score inputs and its ``repeats`` weight.

    ``hospital_id`` keeps its source value so that hospitals can be joined after aggregation.
    Pass ``stays`` to process only a subset of the cleaned stays.
    """
    stays = staging.admissions if stays is None else stays
    if staging.busy_patients is None:
        # This order leaves the rows partitioned by patient.
        stays = with_comorbidities(stays, staging.codes, in_place=True)
        stays = with_history(stays, staging, count_once=count_once)
    else:
        # Hot keys split the history into two branches, so join diagnoses once, after the union.
        stays = with_comorbidities(
            with_history(stays, staging, count_once=count_once), staging.codes
        )
    return stays.withColumns(
        {name: F.expr(clean_admissions.columns[name]) for name in _DERIVED_COLUMNS}
    )


def admission_features(staging: Staging, *, count_once: bool = False) -> DataFrame:
    """Return enriched stays with their risk score and tier, exploded to one row per repeat.

    This is the only output that explodes ``repeats``. Use ``measures`` for aggregates.
    """
    stays = with_hospitals(
        build_risk_inputs(staging, count_once=count_once), staging.hospitals
    )
    if not count_once:
        if staging.crowded_day_pairs:
            stays = sizing.repartition_for_fanout(
                stays, "admission_id", growing_to=staging.crowded_day_pairs
            )
        prior_counts_expr = (
            "sequence(prior_admission_count, prior_admission_count + repeats - 1)"
        )
        stays = stays.withColumn(
            "prior_admission_count", F.explode(F.expr(prior_counts_expr))
        )
    risk_columns = ("comorbidity_count", "prior_admission_count", "complex_discharge")
    return stays.selectExpr(*ENRICHED_COLUMNS, *risk_columns).withColumns(
        {
            "readmission_risk_score": risk.score(risk.ALL_POINTS),
            "risk_tier": risk.tier(risk.CORE_POINTS),
        }
    )
