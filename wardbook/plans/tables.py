"""Derived tables: cleaned, enriched, scored and aggregated into marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.scratch import scratch_folder
from wardbook.jobs import publish
from wardbook.operators import features, marts
from wardbook.operators.marts import CORRECTED, STANDARD, MartConfig, Marts
from wardbook.plans.query import (
    query,
    score_stays_once,
    create_scratch_warehouse,
    get_staging,
)
from wardbook.schema import COST_MART, PATIENT_MART, READMISSION_MART
from wardbook.sources.folder import TableFolder
from wardbook.sources.warehouse import Warehouse


@query
def clean_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospitals with standardised names and states, and a size category."""
    return get_staging(spark, data_dir).hospitals


@query
def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients of valid age with cleaned demographics, age group and Medicare eligibility."""
    return get_staging(spark, data_dir).patients


@query
def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid admissions with cleaned text, flags, length-of-stay category and date parts."""
    return get_staging(spark, data_dir).admissions


@query
def clean_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secondary diagnoses with a standardised ICD code and its chapter."""
    return get_staging(spark, data_dir).diagnoses


@query
def clean_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost records with positive charges, plus payment ratio, payment gap and volume tier."""
    return get_staging(spark, data_dir).costs


@query
def enriched_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid admission with patient and hospital attributes."""
    return features.enriched_admissions(get_staging(spark, data_dir))


@query
def admission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score admissions for readmission risk, duplicating same-day admissions as the marts do."""
    return features.admission_features(get_staging(spark, data_dir))


@query
def admission_features_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score admissions for readmission risk, with exactly one row per admission."""
    return score_stays_once(spark, data_dir)


@query
def drg_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national mean charges and payments by DRG and year."""
    return marts.drg_benchmarks(get_staging(spark, data_dir).costs)


def _published(
    spark: SparkSession, data_dir: str, name: str, conventions: MartConfig = STANDARD
) -> DataFrame:
    table = Warehouse(spark, scratch_folder(spark, "warehouse")).mart(name)
    table.replace(Marts(get_staging(spark, data_dir), conventions).read(name))
    return table.read()


@query
def mart_readmission_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readmission mart: quarterly hospital rates compared with the national rate."""
    return _published(spark, data_dir, READMISSION_MART)


@query
def mart_readmission_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readmission mart with each admission counted once and a full-year benchmark."""
    return _published(spark, data_dir, READMISSION_MART, CORRECTED)


@query
def mart_cost_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cost mart: each record against its benchmark, with outlier flag and write-off."""
    return _published(spark, data_dir, COST_MART)


@query
def mart_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the patient mart: lifetime admissions, charges, risk and the high-utiliser flag."""
    return _published(spark, data_dir, PATIENT_MART)


@query
def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five staging views and the three marts, then test the marts."""
    return publish.rebuild(create_scratch_warehouse(TableFolder(spark, data_dir)))


@query
def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls and cardinality of every column in the published views and marts."""
    warehouse = create_scratch_warehouse(TableFolder(spark, data_dir))
    publish.publish_marts(warehouse)
    return publish.publish_dictionary(warehouse)
