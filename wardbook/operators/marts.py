"""Build the three marts: quarterly hospital readmissions, cost benchmarks and patient summaries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common import sizing
from wardbook.functions import exact, labels, risk
from wardbook.operators import features, measures
from wardbook.operators.cleaning import Staging
from wardbook.operators.features import HOSPITAL_COLUMNS, PATIENT_COLUMNS
from wardbook.schema import COST_MART, PATIENT_MART, READMISSION_MART

# A patient is a high utiliser if their stay count or total charges reach these thresholds.
HIGH_USE_STAYS = 5
HIGH_USE_CHARGES = 100_000

_DIAGNOSIS_CODE_COLUMN = "primary_diagnosis_code"


@dataclass(frozen=True)
class MartConfig:
    """Aggregation settings for the marts.

    With ``count_once``, a patient's k same-day stays count once each instead of k times. Each year's
    national rate uses the stays admitted in ``national_month``, or the whole year if it is None.
    """

    count_once: bool
    national_month: int | None


STANDARD = MartConfig(count_once=False, national_month=6)
CORRECTED = MartConfig(count_once=True, national_month=None)


def national_rates(staging: Staging, conventions: MartConfig = STANDARD) -> DataFrame:
    """Return the ``national_avg_readmission_rate`` for each year."""
    stays = staging.admissions
    # Weights depend only on same-day stays, so filter by month before any join or shuffle.
    if conventions.national_month:
        stays = stays.filter(f"admit_month = {conventions.national_month:d}")
    if conventions.count_once:
        stays = stays.withColumn("repeats", F.lit(1))
    else:
        stays = features.with_history(stays, staging)
    rate = measures.readmission_rate().alias("national_avg_readmission_rate")
    return measures.aggregate_measures(
        stays, ["admit_year"], measures.LABEL_MEASURES
    ).select("admit_year", rate)


def build_readmission_mart(
    stays: DataFrame, hospitals: DataFrame, national_averages: DataFrame
) -> DataFrame:
    """Return one row per hospital and quarter from ``measures.score_stays`` and ``national_rates``.

    Stays without a matching hospital are grouped under a null ``hospital_id``.
    """
    quarter_keys = ("admit_year", "admit_quarter")
    # Pre-aggregate to one row per hospital and quarter to avoid a skewed join. The second
    # aggregation only merges the unmatched hospitals.
    by_source_id = measures.aggregate_measures(stays, ["hospital_id", *quarter_keys])
    by_hospital = measures.roll_up_measures(
        features.with_hospitals(by_source_id, hospitals),
        [*HOSPITAL_COLUMNS, *quarter_keys],
    )
    rate = measures.readmission_rate()
    # The national averages have only one row per year, so they are safe to broadcast.
    return by_hospital.join(
        F.broadcast(national_averages), "admit_year", "left"
    ).select(
        *HOSPITAL_COLUMNS,
        *quarter_keys,
        "total_admissions",
        "readmissions",
        rate.alias("readmission_rate_pct"),
        measures.mean_length_of_stay().alias("avg_los_days"),
        measures.mean_charges().alias("avg_charges"),
        measures.mean_risk().alias("avg_risk_score"),
        F.expr("total_admissions - below_high AS high_risk_patients"),
        F.expr("below_high - below_medium AS medium_risk_patients"),
        F.expr("below_medium AS low_risk_patients"),
        measures.mean_comorbidities().alias("avg_comorbidities"),
        "icu_admissions",
        exact.ratio("icu_stay_hours", "icu_admissions", places=1).alias(
            "avg_icu_hours"
        ),
        "national_avg_readmission_rate",
        (rate - F.col("national_avg_readmission_rate")).alias("vs_national_avg"),
    )


def drg_benchmarks(costs: DataFrame) -> DataFrame:
    """Return national averages per DRG code, description and year, not weighted by discharges."""
    return costs.groupBy("drg_code", "drg_description", "year").agg(
        exact.mean("avg_covered_charges").alias("national_avg_charges"),
        exact.mean("avg_total_payments").alias("national_avg_payments"),
        exact.mean("avg_medicare_payments").alias("national_avg_medicare"),
        F.sum("total_discharges").alias("national_total_discharges"),
    )


def build_cost_mart(costs: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compare each cleaned cost record with the national benchmark for its DRG code and year.

    A DRG code with several descriptions in a year has one benchmark per description, so each of
    its records fans out to one row per benchmark.
    """
    hospital_attributes = (
        "hospital_name",
        "state",
        "hospital_type",
        "hospital_size",
        "teaching_flag",
    )
    benchmarks = sizing.with_size_stats(drg_benchmarks(costs).drop("drg_description"))
    # Repartition a small table so it doesn't fan out in one task. Large ones already span many.
    records = (
        sizing.repartition_for_fanout(costs, "cost_id")
        if sizing.is_broadcastable(costs)
        else costs
    )
    charges_column = "avg_covered_charges"
    benchmark_column = "national_avg_charges"
    charge_diff_expr = f"{charges_column} - {benchmark_column}"
    return (
        records.join(
            hospitals.selectExpr("hospital_id", *hospital_attributes),
            "hospital_id",
            "left",
        )
        .join(benchmarks, ["drg_code", "year"], "left")
        .selectExpr(
            "hospital_id",
            *hospital_attributes,
            "drg_code",
            "drg_description",
            "year",
            "total_discharges",
            "avg_covered_charges",
            "avg_total_payments",
            "avg_medicare_payments",
            "medicare_payment_ratio",
            "cost_payment_gap",
            "volume_tier",
            "national_avg_charges",
            "national_avg_payments",
            "national_avg_medicare",
        )
        .withColumns(
            {
                "charge_vs_national": F.expr(charge_diff_expr),
                "charge_pct_vs_national": exact.percent(
                    *map(exact.cents, (charge_diff_expr, benchmark_column))
                ),
                "cost_efficiency_flag": labels.cost_flag(
                    charges_column, benchmark_column
                ),
                "write_off_per_discharge": F.expr("cost_payment_gap"),
                "total_write_off_estimate": F.expr(
                    "cost_payment_gap * total_discharges"
                ),
            }
        )
    )


def build_patient_mart(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Aggregate the output of ``measures.score_stays`` to one row per patient.

    Stays without a matching patient are grouped under a null ``patient_id``.
    """
    is_high_utiliser = (
        f"total_admissions >= {HIGH_USE_STAYS} OR charges >= {HIGH_USE_CHARGES}"
    )
    return _patient_totals(stays, patients).select(
        *PATIENT_COLUMNS,
        "total_admissions",
        "first_admission_date",
        "last_admission_date",
        F.expr("datediff(last_admission_date, first_admission_date) AS days_in_system"),
        F.expr("readmissions AS total_readmissions"),
        measures.readmission_rate().alias("personal_readmission_rate_pct"),
        measures.mean_length_of_stay().alias("avg_los"),
        F.expr("inpatient_days AS total_inpatient_days"),
        measures.mean_charges().alias("avg_charge_per_visit"),
        F.expr("charges AS total_lifetime_charges"),
        F.expr("icu_admissions AS icu_visits"),
        "total_icu_hours",
        measures.mean_comorbidities().alias("avg_comorbidity_count"),
        "max_comorbidity_count",
        measures.mean_risk().alias("avg_risk_score"),
        risk.score("peak_points").alias("peak_risk_score"),
        "most_common_diagnosis",
        F.expr(f"{is_high_utiliser} AS high_utiliser"),
    )


def _patient_totals(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each patient's aggregated measures, most common diagnosis and demographics."""
    if features.HISTORY_KEY not in stays.columns:
        by_diagnosis = measures.aggregate_measures(
            stays, ["patient_id", _DIAGNOSIS_CODE_COLUMN]
        )
        return features.with_patients(_roll_up_to_patient(by_diagnosis), patients)
    # Matched patients reuse the existing partitioning, so only null-patient totals are shuffled.
    # Splitting on an aggregate blocks predicate pushdown, letting both branches share the shuffles.
    measures_with_flag = {
        **measures.ALL_MEASURES,
        "known": ("bool_or", "patient_id IS NOT NULL"),
    }
    by_diagnosis = measures.aggregate_measures(
        stays,
        [features.HISTORY_KEY, "patient_id", _DIAGNOSIS_CODE_COLUMN],
        measures_with_flag,
    )
    matched = by_diagnosis.filter("known").withColumn(
        "patient_id", F.col(features.HISTORY_KEY)
    )
    unmatched = measures.roll_up_measures(
        by_diagnosis.filter("NOT known"), ["patient_id", _DIAGNOSIS_CODE_COLUMN]
    )
    return features.with_patients(_roll_up_to_patient(matched), patients).unionByName(
        _roll_up_to_patient(unmatched).drop("patient_id"), allowMissingColumns=True
    )


def _roll_up_to_patient(by_diagnosis: DataFrame) -> DataFrame:
    """Roll up per-diagnosis totals to one row per patient, adding ``most_common_diagnosis``."""
    # The window has one row per diagnosis code, and the roll-up and join reuse its partitioning.
    frequency_window = Window.partitionBy("patient_id").orderBy(
        F.isnull(_DIAGNOSIS_CODE_COLUMN),
        F.desc("total_admissions"),
        _DIAGNOSIS_CODE_COLUMN,
    )
    ranked = by_diagnosis.withColumn(
        "most_common_diagnosis", F.first(_DIAGNOSIS_CODE_COLUMN).over(frequency_window)
    )
    return measures.roll_up_measures(ranked, ["patient_id", "most_common_diagnosis"])


class Marts:
    """Lazy access to the three marts, built from the cleaned tables.

    Marts passed in ``published`` are returned as is instead of being rebuilt.
    """

    def __init__(
        self,
        staging: Staging,
        conventions: MartConfig = STANDARD,
        published: Mapping[str, DataFrame] | None = None,
    ):
        self._published = published or {}
        self._staging = staging
        self._conventions = conventions

    @cached_property
    def stays(self) -> DataFrame:
        """Scored stays for the readmission and patient marts; worth caching when building both."""
        return measures.score_stays(
            self._staging, count_once=self._conventions.count_once
        )

    @cached_property
    def readmissions(self) -> DataFrame:
        """The readmission mart. See ``build_readmission_mart``."""
        if READMISSION_MART in self._published:
            return self._published[READMISSION_MART]
        national_averages = national_rates(self._staging, self._conventions)
        return build_readmission_mart(
            self.stays, self._staging.hospitals, national_averages
        )

    @cached_property
    def costs(self) -> DataFrame:
        """The cost mart. See ``build_cost_mart``."""
        if COST_MART in self._published:
            return self._published[COST_MART]
        return build_cost_mart(self._staging.costs, self._staging.hospitals)

    @cached_property
    def patients(self) -> DataFrame:
        """The patient mart. See ``build_patient_mart``."""
        if PATIENT_MART in self._published:
            return self._published[PATIENT_MART]
        return build_patient_mart(self.stays, self._staging.patients)

    def read(self, name: str) -> DataFrame:
        """Return a mart by its published table name."""
        if name == READMISSION_MART:
            return self.readmissions
        if name == COST_MART:
            return self.costs
        if name == PATIENT_MART:
            return self.patients
        raise KeyError(f"there is no mart {name!r}")
