"""Standard reports and predefined analytical queries, with typical filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators import adhoc, questions, reports
from wardbook.plans.query import get_marts, query, get_staging
from wardbook.schema import RUN_LOG
from wardbook.sources.warehouse import open_tables

STATE_OVERVIEW_SQL = """
    WITH stays AS (
        SELECT hospital_state AS state, sum(total_admissions) AS admissions
        FROM analytics.mart_readmission_analysis
        WHERE hospital_state IS NOT NULL
        GROUP BY hospital_state
    ), losses AS (
        SELECT state, sum(total_write_off_estimate) AS write_off
        FROM mart_cost_analysis
        GROUP BY state
    ), residents AS (
        SELECT patient_state AS state, count(*) AS patients
        FROM mart_patient_summary
        GROUP BY patient_state
    )
    SELECT state, admissions, write_off, coalesce(patients, 0) AS patients
    FROM stays LEFT JOIN losses USING (state) LEFT JOIN residents USING (state)
    ORDER BY admissions DESC, state
"""


@query
def top_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest quarterly readmission rates among acute hospitals in Massachusetts."""
    mart_df = get_marts(spark, data_dir).readmissions
    return reports.top_readmissions(mart_df, state="ma", hospital_type="acute")


@query
def readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national readmission metrics by year."""
    return reports.readmission_summary(get_marts(spark, data_dir).readmissions)


@query
def top_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2022 cost outliers with the largest write-offs."""
    mart_df = get_marts(spark, data_dir).costs
    return reports.top_write_offs(mart_df, year=2022, flag="outlier")


@query
def drg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national charges, Medicare payments and volume by DRG and year."""
    return reports.drg_report(get_marts(spark, data_dir).costs)


@query
def top_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-risk high utilisers whose insurance type contains "VA"."""
    mart_df = get_marts(spark, data_dir).patients
    return reports.top_risk_patients(mart_df, insurance="VA", high_utiliser=True)


@query
def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise admitted patients by age group, gender, race and insurance."""
    return reports.demographics(get_marts(spark, data_dir).patients)


@query
def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent load attempts."""
    return reports.recent_runs(open_tables(spark, data_dir).read(RUN_LOG))


@query
def mart_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validated, row-limited SQL on all three marts: the top five states by admissions."""
    return adhoc.run_mart_query(
        spark, get_marts(spark, data_dir).read, STATE_OVERVIEW_SQL, max_rows=5
    )


@query
def hospitals_above_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Massachusetts hospitals with a 2022 readmission rate above 20%."""
    return questions.hospitals_above_rate(get_marts(spark, data_dir).readmissions)


@query
def teaching_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the readmission rates of teaching and non-teaching hospitals."""
    return questions.teaching_comparison(get_marts(spark, data_dir).readmissions)


@query
def top_drg_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five DRGs with the largest total write-off."""
    return questions.top_drg_write_offs(get_marts(spark, data_dir).costs)


@query
def drg_high_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-cost outliers for DRG 470."""
    return questions.drg_high_cost_outliers(get_marts(spark, data_dir).costs)


@query
def medicare_icu_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of admitted Medicare-eligible patients who received intensive care."""
    return questions.medicare_icu_share(get_marts(spark, data_dir).patients)


@query
def charges_by_hospital_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean charges for heart-failure admissions by hospital size."""
    return questions.charges_by_hospital_size(get_staging(spark, data_dir))


@query
def high_risk_by_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high-risk patients discharged to a nursing facility with those discharged home."""
    return questions.high_risk_by_disposition(get_staging(spark, data_dir))


@query
def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly admissions, readmissions and mean charges for 2022."""
    return questions.monthly_trend(get_staging(spark, data_dir), year=2022)


@query
def diagnosis_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise readmissions, length of stay and charges by primary diagnosis and year."""
    return questions.diagnosis_year_summary(get_staging(spark, data_dir))
