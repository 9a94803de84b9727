"""Analytical queries on outcomes, patient journeys, finance, comorbidity and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.analyses import (
    comorbidity,
    finance,
    journeys,
    outcomes,
    sketches,
    transfers,
    utilisation,
)
from wardbook.common.scratch import scratch_folder
from wardbook.plans.query import get_marts, query, score_stays_once, get_staging
from wardbook.sources.table import Table


@query
def readmission_vs_annual_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital quarter with the annual national rate and rank it within its state."""
    return outcomes.readmission_vs_annual_rate(get_staging(spark, data_dir))


@query
def readmission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of state, age group and year."""
    return outcomes.readmission_cube(get_staging(spark, data_dir))


@query
def risk_tier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether readmission rates increase with risk tier and score."""
    return outcomes.risk_tier_calibration(score_stays_once(spark, data_dir))


@query
def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed-weight risk score's AUC for readmission by year and age group."""
    return outcomes.risk_score_auc(score_stays_once(spark, data_dir))


@query
def risk_adjusted_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's actual readmissions with those expected from its case mix."""
    return outcomes.risk_adjusted_readmissions(score_stays_once(spark, data_dir))


@query
def observed_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 30-day readmissions from the dates of each patient's stays."""
    return journeys.observed_readmissions(get_staging(spark, data_dir))


@query
def readmission_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between reported and observed readmissions for each hospital."""
    return journeys.readmission_label_audit(get_staging(spark, data_dir))


@query
def readmission_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's patients who were readmitted to a different hospital."""
    return journeys.readmission_leakage(get_staging(spark, data_dir))


@query
def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to readmission within 90 days of discharge, by discharge disposition."""
    return journeys.time_to_readmission(get_staging(spark, data_dir))


@query
def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stay back through its readmission chain to the index admission."""
    return journeys.readmission_chains(get_staging(spark, data_dir))


@query
def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping stays and transfers into continuous episodes of care."""
    return journeys.care_episodes(get_staging(spark, data_dir))


@query
def patient_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track patient cohorts defined by the quarter of their first stay."""
    return utilisation.patient_cohorts(get_staging(spark, data_dir).admissions)


@query
def top_decile_utilisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of patients by number of stays or lifetime charges."""
    return utilisation.top_decile_utilisers(get_marts(spark, data_dir).patients)


@query
def excess_bed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's bed days in excess of those expected from its diagnosis mix."""
    return utilisation.excess_bed_days(get_staging(spark, data_dir).admissions)


@query
def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's nightly bed occupancy with its capacity."""
    staging = get_staging(spark, data_dir)
    return utilisation.daily_bed_census(staging.admissions, staging.hospitals)


@query
def hospital_write_off_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's annual write-off, its top contributor and its in-state rank."""
    return finance.hospital_write_off_exposure(get_staging(spark, data_dir))


@query
def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine readmission and cost metrics by hospital and year."""
    marts = get_marts(spark, data_dir)
    return finance.hospital_scorecard(marts.readmissions, marts.costs)


@query
def drg_charge_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in charge per discharge for each DRG."""
    return finance.drg_charge_growth(get_staging(spark, data_dir).costs)


@query
def chapter_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secondary diagnoses by ICD chapter and age group."""
    return comorbidity.chapter_burden(get_staging(spark, data_dir))


@query
def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring pairs of secondary diagnoses, with their lift and readmission rate."""
    staging = get_staging(spark, data_dir)
    return comorbidity.comorbidity_pairs(staging.codes, staging.admissions)


@query
def frequent_comorbidity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four secondary diagnoses across stays."""
    return comorbidity.frequent_comorbidity_sets(get_staging(spark, data_dir).codes)


@query
def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into networks connected by patient transfers."""
    staging = get_staging(spark, data_dir)
    return transfers.transfer_networks(staging.admissions, staging.hospitals)


@query
def transfer_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by their centrality as transfer destinations."""
    staging = get_staging(spark, data_dir)
    return transfers.transfer_hub_rank(staging.admissions, staging.hospitals)


@query
def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per hospital, year and overall from stored sketches."""
    sketch_table = Table(spark, scratch_folder(spark, "sketches"))
    sketch_table.replace(
        sketches.patient_sketches(get_staging(spark, data_dir).admissions)
    )
    return sketches.distinct_patients(sketch_table.read())


@query
def approx_charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge percentiles by primary diagnosis and year."""
    return sketches.charge_percentiles(get_staging(spark, data_dir).admissions)


@query
def approx_frequent_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent primary and secondary diagnosis pairs, with approximate counts."""
    staging = get_staging(spark, data_dir)
    return sketches.frequent_diagnoses(staging.codes, staging.admissions)
