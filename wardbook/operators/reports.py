"""Standard reports on the marts and the run log.

Filters that are None or empty are ignored. Filter values are passed as literals, never interpolated
into SQL; in substring filters, ``%`` and ``_`` are wildcards. Top-N reports use tie-breakers to
keep their results deterministic.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import exact

MAX_LISTED_ROWS = 1000
MAX_LISTED_RUNS = 100


def validate_limit(limit: int, maximum: int) -> int:
    """Return ``limit``, or raise ``ValueError`` if it is not between 1 and ``maximum``."""
    if not 1 <= limit <= maximum:
        raise ValueError(f"the row limit must be between 1 and {maximum}, not {limit}")
    return limit


def _matching(df: DataFrame, *filters: Column | None) -> DataFrame:
    """Apply all filters, skipping any that are None."""
    return reduce(DataFrame.where, (cond for cond in filters if cond is not None), df)


def _equals(column: str, value: str | int | None) -> Column | None:
    return F.col(column) == value if value else None


def _contains(column: str, substring: str | None) -> Column | None:
    return (
        F.col(column).ilike("%" + substring.replace("\\", "\\\\") + "%")
        if substring
        else None
    )


def top_readmissions(
    readmissions: DataFrame,
    *,
    state: str | None = None,
    year: int | None = None,
    hospital_type: str | None = None,
    min_rate: float | None = 0,
    limit: int = 100,
) -> DataFrame:
    """Return the hospital quarters with the highest readmission rates."""
    rate = F.col("readmission_rate_pct")
    return (
        _matching(
            readmissions,
            _equals("hospital_state", state and state.upper()),
            _equals("admit_year", year),
            _contains("hospital_type", hospital_type),
            None if min_rate is None else rate >= Decimal(str(min_rate)),
        )
        .orderBy(
            rate.desc(), F.asc_nulls_last("hospital_id"), "admit_year", "admit_quarter"
        )
        .limit(validate_limit(limit, MAX_LISTED_ROWS))
        .select(
            "hospital_id",
            "hospital_name",
            "hospital_state",
            "hospital_type",
            "admit_year",
            "total_admissions",
            "readmissions",
            "readmission_rate_pct",
            "avg_los_days",
            "avg_charges",
            "avg_risk_score",
            "high_risk_patients",
            "icu_admissions",
            "vs_national_avg",
        )
    )


def readmission_summary(
    readmissions: DataFrame, *, year: int | None = None
) -> DataFrame:
    """Aggregate national metrics by year. Means weight every hospital quarter equally."""
    return (
        _matching(readmissions, _equals("admit_year", year))
        .groupBy("admit_year")
        .agg(
            F.count_distinct("hospital_id").alias("hospitals"),
            F.sum("total_admissions").alias("total_admissions"),
            F.sum("readmissions").alias("total_readmissions"),
            exact.mean("readmission_rate_pct").alias("avg_readmission_rate"),
            F.min("readmission_rate_pct").alias("min_rate"),
            F.max("readmission_rate_pct").alias("max_rate"),
            exact.mean("avg_charges").alias("avg_charges_per_admission"),
        )
        .orderBy("admit_year")
    )


def top_write_offs(
    costs: DataFrame,
    *,
    state: str | None = None,
    drg_code: str | None = None,
    year: int | None = None,
    flag: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the cost records with the largest estimated write-offs."""
    detail_cols = (
        "hospital_id",
        "hospital_name",
        "state",
        "drg_code",
        "drg_description",
        "year",
        "total_discharges",
        "avg_covered_charges",
        "avg_medicare_payments",
        "medicare_payment_ratio",
        "cost_payment_gap",
        "charge_vs_national",
        "cost_efficiency_flag",
    )
    tie_breakers = map(F.asc_nulls_last, detail_cols)
    return (
        _matching(
            costs,
            _equals("state", state and state.upper()),
            _equals("drg_code", drg_code),
            _equals("year", year),
            _contains("cost_efficiency_flag", flag),
        )
        .select(*detail_cols, "total_write_off_estimate")
        .orderBy(F.desc_nulls_last("total_write_off_estimate"), *tie_breakers)
        .limit(validate_limit(limit, MAX_LISTED_ROWS))
    )


def drg_report(costs: DataFrame, *, year: int | None = None) -> DataFrame:
    """Return national charges, Medicare payments and volume by DRG and year, highest volume first."""
    return (
        _matching(costs, _equals("year", year))
        .groupBy("drg_code", "drg_description", "year")
        .agg(
            F.count_distinct("hospital_id").alias("hospitals_reporting"),
            exact.mean("avg_covered_charges").alias("national_avg_charges"),
            exact.mean("avg_medicare_payments").alias("national_avg_medicare"),
            exact.mean("medicare_payment_ratio", places=4).alias("avg_payment_ratio"),
            F.sum("total_discharges").alias("total_discharges"),
        )
        .orderBy(
            F.desc_nulls_first("total_discharges"),
            "drg_code",
            "drg_description",
            "year",
        )
    )


def top_risk_patients(
    patients: DataFrame,
    *,
    age_group: str | None = None,
    insurance: str | None = None,
    high_utiliser: bool | None = None,
    min_admissions: int | None = 1,
    limit: int = 100,
) -> DataFrame:
    """Return the patients with the highest mean risk score."""
    return (
        _matching(
            patients,
            _contains("age_group", age_group),
            _contains("insurance_type", insurance),
            None if high_utiliser is None else F.col("high_utiliser") == high_utiliser,
            (
                None
                if min_admissions is None
                else F.col("total_admissions") >= min_admissions
            ),
        )
        .select(
            "patient_id",
            "age",
            "age_group",
            "gender",
            "race",
            "insurance_type",
            "total_admissions",
            "total_readmissions",
            "personal_readmission_rate_pct",
            "avg_los",
            "total_lifetime_charges",
            "avg_risk_score",
            "high_utiliser",
        )
        .orderBy(F.desc("avg_risk_score"), F.asc_nulls_last("patient_id"))
        .limit(validate_limit(limit, MAX_LISTED_ROWS))
    )


def demographics(patients: DataFrame) -> DataFrame:
    """Aggregate admitted patients by age group, gender, race and insurance, largest group first."""
    group_cols = ("age_group", "gender", "race", "insurance_type")
    return (
        patients.groupBy(*group_cols)
        .agg(
            F.count("*").alias("patients"),
            exact.mean("total_admissions").alias("avg_admissions"),
            exact.mean("personal_readmission_rate_pct").alias("avg_readmission_rate"),
            exact.mean("avg_risk_score").alias("avg_risk_score"),
            F.expr("sum(int(high_utiliser)) AS high_utilisers"),
        )
        .orderBy(F.desc("patients"), *group_cols)
    )


def recent_runs(runs: DataFrame, *, limit: int = 20) -> DataFrame:
    """Return the latest load runs, newest first, with timestamps cast to strings."""
    return (
        runs.orderBy(F.desc("run_id"))
        .limit(validate_limit(limit, MAX_LISTED_RUNS))
        .selectExpr(
            "run_id",
            "dag_id",
            "status",
            "rows_loaded",
            "string(start_time) AS start_time",
            "string(end_time) AS end_time",
        )
    )
