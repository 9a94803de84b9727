"""Predefined queries for common analyst questions.

The ``readmissions``, ``costs`` and ``patients`` arguments are the marts. No mart has a stay's
diagnosis, disposition or month, so queries that need these read from the staging layer and count
same-day stays the same way as the standard marts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import exact, labels, risk
from wardbook.operators import features, measures, reports
from wardbook.operators.cleaning import Staging


def _pooled_rate() -> list[Column]:
    """Build pooled rate aggregates over mart rows. The denominator includes unlabelled stays."""
    return [
        F.sum("total_admissions").alias("total_admissions"),
        F.sum("readmissions").alias("readmissions"),
        exact.percent("sum(readmissions)", "sum(total_admissions)").alias(
            "readmission_rate_pct"
        ),
    ]


def _aggregate_volumes(
    staging: Staging, stays: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return measures.aggregate_measures(
        features.with_history(stays, staging), keys, measures.VOLUME_MEASURES
    )


def hospitals_above_rate(
    readmissions: DataFrame,
    *,
    state: str = "MA",
    year: int = 2022,
    threshold: float = 20,
) -> DataFrame:
    """Return a state's hospitals whose unrounded pooled rate for ``year`` exceeds ``threshold``."""
    return (
        readmissions.filter(F.col("hospital_state") == state.upper())
        .filter(F.col("admit_year") == year)
        .groupBy("hospital_id", "hospital_name")
        .agg(*_pooled_rate())
        .filter(
            F.col("readmissions") * 100
            > F.col("total_admissions") * Decimal(str(threshold))
        )
    )


def teaching_comparison(readmissions: DataFrame) -> DataFrame:
    """Compare the pooled readmission rates of teaching and non-teaching hospitals."""
    hospital_count = F.count_distinct("hospital_id").alias("hospitals")
    return readmissions.groupBy("teaching_flag").agg(hospital_count, *_pooled_rate())


def top_drg_write_offs(costs: DataFrame, *, limit: int = 5) -> DataFrame:
    """Return the DRGs with the largest total write-off, ranked from 1."""
    sort_cols = (F.desc_nulls_last("total_write_off"), "drg_code")
    return (
        costs.dropna(subset="drg_code")
        .groupBy("drg_code")
        .agg(F.sum("total_write_off_estimate").alias("total_write_off"))
        .orderBy(*sort_cols)
        .limit(reports.validate_limit(limit, reports.MAX_LISTED_ROWS))
        # An unpartitioned window is safe here because it runs after the limit.
        .withColumn("position", F.row_number().over(Window.orderBy(*sort_cols)))
    )


def drg_high_cost_outliers(costs: DataFrame, *, drg_code: str = "470") -> DataFrame:
    """Return the records flagged as high-cost outliers for one DRG."""
    outliers = costs.filter(F.col("cost_efficiency_flag") == labels.HIGH_COST)
    return outliers.filter(F.col("drg_code") == drg_code).select(
        "hospital_id",
        "hospital_name",
        "state",
        "year",
        "avg_covered_charges",
        "national_avg_charges",
        "charge_pct_vs_national",
    )


def medicare_icu_share(patients: DataFrame) -> DataFrame:
    """Compute the percentage of admitted Medicare-eligible patients with an ICU visit."""
    return (
        patients.filter("medicare_eligible")
        .selectExpr(
            "count(*) AS eligible_patients", "count_if(icu_visits > 0) AS icu_patients"
        )
        .withColumn("icu_share_pct", exact.percent("icu_patients", "eligible_patients"))
    )


def charges_by_hospital_size(
    staging: Staging, *, code_prefix: str = "I50"
) -> DataFrame:
    """Average charges by hospital size for a primary diagnosis prefix (default: heart failure)."""
    matches_prefix = F.col("primary_diagnosis_code").startswith(code_prefix.upper())
    stays = features.with_history(staging.admissions, staging).filter(matches_prefix)
    by_hospital = measures.aggregate_measures(
        stays, ["hospital_id"], measures.VOLUME_MEASURES
    )
    enriched = features.with_hospitals(by_hospital, staging.hospitals)
    return measures.roll_up_measures(
        enriched, ["hospital_size"], measures.VOLUME_MEASURES
    ).select(
        "hospital_size",
        "total_admissions",
        measures.mean_charges().alias("avg_charges"),
    )


def high_risk_by_disposition(
    staging: Staging, *, dispositions: Sequence[str] = ("Snf", "Home")
) -> DataFrame:
    """Count high-risk stays and patients for each of the given cleaned discharge dispositions."""
    below_high_count = risk.series_below(
        risk.CORE_POINTS, "repeats", risk.HIGH_THRESHOLD
    )
    return (
        features.build_risk_inputs(staging)
        .filter(F.col("discharge_disposition").isin(*dispositions))
        .filter(f"{below_high_count} < repeats")
        .groupBy("discharge_disposition")
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            F.count("*").alias("stays"),
        )
    )


def monthly_trend(staging: Staging, *, year: int | None = None) -> DataFrame:
    """Return monthly admissions, readmissions and mean charges across all hospitals."""
    stays = staging.admissions
    # Filter early: no metric depends on earlier dates, and a date range can be pushed down to the
    # scan to skip other years.
    if year:
        stays = stays.filter(
            f"admit_date BETWEEN DATE '{year:04}-01-01' AND DATE '{year:04}-12-31'"
        )
    group_cols = ["admit_month_key", "admit_year"]
    return (
        _aggregate_volumes(staging, stays, group_cols)
        .select(
            *group_cols,
            "total_admissions",
            "readmissions",
            measures.readmission_rate().alias("readmission_rate_pct"),
            measures.mean_charges().alias("avg_charges"),
        )
        .orderBy("admit_month_key")
    )


def diagnosis_year_summary(staging: Staging) -> DataFrame:
    """Aggregate readmissions, LOS and charges by primary diagnosis code, description and year."""
    group_cols = ["primary_diagnosis_code", "primary_diagnosis_desc", "admit_year"]
    return _aggregate_volumes(staging, staging.admissions, group_cols).select(
        *group_cols,
        "total_admissions",
        "readmissions",
        measures.readmission_rate().alias("readmission_rate_pct"),
        measures.mean_length_of_stay().alias("avg_los_days"),
        measures.mean_charges().alias("avg_charges"),
    )
