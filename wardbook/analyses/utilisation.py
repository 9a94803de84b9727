"""Hospital utilisation analyses: cohorts, top utilisers, excess bed days and daily bed census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.analyses.journeys import latest_admit_date
from wardbook.common import ranking
from wardbook.common.concurrency import run_concurrently
from wardbook.common.joins import null_safe_join
from wardbook.common.scratch import materialize
from wardbook.common.sizing import with_size_stats
from wardbook.functions import exact


def patient_cohorts(stays: DataFrame) -> DataFrame:
    """Compute quarterly retention for patient cohorts, defined by the quarter of the first stay."""
    cohort_start = F.min("quarter").over(Window.partitionBy("patient_id"))
    patient_quarters = (
        stays.dropna(subset="patient_id")
        .groupBy("patient_id", F.trunc("admit_date", "quarter").alias("quarter"))
        .agg(F.count("*").alias("stays"), F.sum("total_charges").alias("charges"))
        .withColumn("cohort_start", cohort_start)
    )
    quarters_since = F.expr(
        "int(months_between(quarter, cohort_start) / 3) AS quarters_since"
    )
    # Every patient is active in the cohort's first quarter, so the max count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort_start"))
    return (
        patient_quarters.groupBy("cohort_start", quarters_since)
        .agg(
            F.count("*").alias("active_patients"),
            F.sum("stays").alias("stays"),
            F.sum("charges").alias("total_charges"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_start",
            "quarters_since",
            "cohort_size",
            "active_patients",
            "stays",
            exact.percent("active_patients", "cohort_size").alias("active_pct"),
            "total_charges",
        )
    )


def top_decile_utilisers(patients: DataFrame) -> DataFrame:
    """Return the patient mart's top decile by admissions or lifetime charges, including ties."""
    valid_patients = materialize(
        patients.dropna(subset="patient_id").select(
            "patient_id", "total_admissions", "total_lifetime_charges", "high_utiliser"
        )
    )

    def in_top_decile(integer_expr: str) -> Column:
        threshold = ranking.top_share_threshold(
            valid_patients, F.expr(integer_expr), one_in=10
        )
        return (F.expr(integer_expr) >= threshold).eqNullSafe(True)

    measures = ["total_admissions", exact.cents("total_lifetime_charges")]
    by_stays, by_charges = run_concurrently(
        valid_patients.sparkSession, in_top_decile, measures
    ).values()
    return valid_patients.filter(by_stays | by_charges).select(
        "patient_id",
        "total_admissions",
        "total_lifetime_charges",
        by_stays.alias("top_by_admissions"),
        by_charges.alias("top_by_charges"),
        "high_utiliser",
    )


def excess_bed_days(stays: DataFrame) -> DataFrame:
    """Compare each hospital's yearly bed days with the national mean for its primary diagnoses.

    Stays with a null or negative length of stay are excluded.
    """
    peer_keys = ["primary_diagnosis_code", "admit_year"]
    valid_stays = stays.filter("los_days >= 0")
    mean_los = valid_stays.groupBy(*peer_keys).agg(
        exact.mean("los_days", places=4).alias("usual_days")
    )
    return (
        null_safe_join(valid_stays, with_size_stats(mean_los), peer_keys)
        .groupBy("hospital_id", "admit_year")
        .agg(
            F.count("*").alias("stays"),
            F.sum("los_days").alias("bed_days"),
            F.sum("usual_days").alias("expected_days"),
        )
        .withColumn("excess_days", F.expr("bed_days - expected_days"))
    )


def daily_bed_census(stays: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Count occupied beds per hospital and night up to the latest admission, excluding open stays.

    Each stay contributes a +1 and a -1 delta regardless of its length. Only the hospital's running
    total is exploded over the nights between changes.
    """
    hospital_window = Window.partitionBy("hospital_id").orderBy("day")
    daily_deltas = (
        stays.filter("discharge_date > admit_date")
        .selectExpr(
            "hospital_id",
            "stack(2, admit_date, 1, discharge_date, -1) AS (day, change)",
        )
        .groupBy("hospital_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    intervals = daily_deltas.select(
        "hospital_id",
        "day",
        F.sum("change").over(hospital_window).alias("occupied_beds"),
        F.date_sub(F.lead("day").over(hospital_window), 1).alias("last_night"),
    )
    return (
        intervals.withColumn(
            "last_night", F.least("last_night", latest_admit_date(stays))
        )
        .filter("occupied_beds > 0 AND day <= last_night")
        .join(hospitals.select("hospital_id", "bed_count"), "hospital_id")
        .withColumn(
            "occupancy_pct", exact.percent("occupied_beds", "greatest(bed_count, 0)")
        )
        .selectExpr(
            "hospital_id",
            "explode(sequence(day, last_night)) AS census_date",
            "occupied_beds",
            "occupancy_pct",
        )
    )
