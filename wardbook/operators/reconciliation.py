"""Reconcile the marts with the stored tables by counting dropped, unmatched and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import TableReader, union_with_table_name
from wardbook.common.joins import join_lookup
from wardbook.operators import cleaning


def staging_losses(read: TableReader) -> DataFrame:
    """Count stored rows by the first reason they are dropped or unmatched, or else as ``kept``."""
    staging = cleaning.Staging(read)
    hospital_ids = staging.hospitals.select("hospital_id")

    patients = _pre_aggregate_counts(
        read("patients"), "patient_id", valid=cleaning.has_valid_age()
    )
    patients = join_lookup(
        patients, staging.admissions.select("patient_id").distinct(), "patient_id"
    )

    has_valid_dates = cleaning.has_valid_dates()
    stays = _pre_aggregate_counts(
        read("admissions"), "patient_id", "hospital_id", possible=has_valid_dates
    )
    stays = join_lookup(stays, staging.patients.select("patient_id"), "patient_id")

    diagnoses = _pre_aggregate_counts(read("diagnoses"), "admission_id")
    costs = _pre_aggregate_counts(
        read("medicare_costs"),
        "hospital_id",
        charged=cleaning.has_charges(),
        ungrouped=F.expr("drg_code IS NULL OR year IS NULL"),
    )
    return union_with_table_name(
        {
            "hospitals": _count_by_outcome(_pre_aggregate_counts(read("hospitals"))),
            "patients": _count_by_outcome(
                patients,
                invalid_age="valid IS NOT TRUE",
                never_admitted="patient_id IS NULL",
            ),
            "admissions": _count_by_outcome(
                join_lookup(stays, hospital_ids, "hospital_id"),
                discharge_before_admit="possible IS NOT TRUE",
                no_patient="patient_id IS NULL",
                no_hospital="hospital_id IS NULL",
            ),
            "diagnoses": _count_by_outcome(
                join_lookup(
                    diagnoses, staging.admissions.select("admission_id"), "admission_id"
                ),
                no_stay="admission_id IS NULL",
            ),
            "medicare_costs": _count_by_outcome(
                join_lookup(costs, hospital_ids, "hospital_id"),
                no_charges="charged IS NOT TRUE",
                no_hospital="hospital_id IS NULL",
                no_benchmark="ungrouped",
            ),
        }
    )


def _pre_aggregate_counts(df: DataFrame, *keys: str, **flags: Column) -> DataFrame:
    """Count rows by the keys and flags that decide their outcome, to reduce skew before joins."""
    return df.groupBy(
        *keys, *(flag.alias(name) for name, flag in flags.items())
    ).count()


def _count_by_outcome(counts: DataFrame, **reasons: str) -> DataFrame:
    outcome_exprs = [
        f"if({condition}, '{name}', NULL)" for name, condition in reasons.items()
    ] + ["'kept'"]
    outcome = F.expr(f"coalesce({', '.join(outcome_exprs)}) AS outcome")
    return (
        counts.groupBy(outcome)
        .agg(F.expr("sum(count) AS row_count"))
        .filter("row_count > 0")
    )


def find_duplicate_stays(stays: DataFrame) -> DataFrame:
    """Find dates on which a patient has multiple admissions, and sum the duplicates' charges.

    Stays with the same hospital, discharge date and diagnosis are duplicates, and the lowest
    ``admission_id`` is treated as the original. Other same-day stays are likely transfers.
    """
    patient_day_keys = ("patient_id", "admit_date")
    distinct_stays = (
        stays.dropna(subset="patient_id")
        .withColumn("charges", F.zeroifnull("total_charges"))
        .groupBy(
            *patient_day_keys, "hospital_id", "discharge_date", "primary_diagnosis_code"
        )
        .agg(
            F.count("*").alias("registrations"),
            F.expr("sum(charges) - min_by(charges, admission_id) AS repeated_charges"),
            F.min("admission_id").alias("original"),
        )
    )
    return (
        distinct_stays.groupBy(*patient_day_keys)
        .agg(
            F.sum("registrations").alias("stays"),
            F.count("*").alias("distinct_stays"),
            F.sum("repeated_charges").alias("duplicate_charges"),
            F.min("original").alias("first_admission_id"),
        )
        .filter("stays > 1")
    )
