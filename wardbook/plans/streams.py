"""Streaming jobs run as backfills that replay the stored rows and return the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.concurrency import run_concurrently
from wardbook.common.scratch import scratch_folder, working_folder
from wardbook.plans.query import query
from wardbook.sources.folder import TableFolder
from wardbook.streaming import landing
from wardbook.streaming.admissions import AdmissionLoader, IncrementalReadmissionRates
from wardbook.streaming.coding import TimelyDiagnoses
from wardbook.streaming.job import StreamJob, run_available_now
from wardbook.streaming.monitors import CostOutliers, HighUtilisers, RollingReadmissions


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    kind: type[StreamJob],
    in_order_of: str | None = None,
) -> DataFrame:
    tables = TableFolder(spark, data_dir)
    job = kind(tables, scratch_folder(spark, "stream"))
    with working_folder(spark, "landing") as landing_dir:

        def replay_table(name: str) -> DataFrame:
            df = tables.read(name).selectExpr(*kind.INPUTS[name])
            return landing.replay_as_stream(df, f"{landing_dir}/{name}", in_order_of)

        run_available_now(
            job.follow(*run_concurrently(spark, replay_table, kind.INPUTS).values())
        )
    return job.result()


@query
def stream_load_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed rows as they arrive and return the resulting admissions table."""
    return _run_backfill(spark, data_dir, AdmissionLoader)


@query
def stream_corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly readmissions per hospital from new and corrected admissions."""
    return _run_backfill(spark, data_dir, IncrementalReadmissionRates)


@query
def stream_rolling_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's readmission rate over rolling four-week windows."""
    return _run_backfill(spark, data_dir, RollingReadmissions)


@query
def stream_high_utilisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission at which each patient reached the high-utiliser thresholds."""
    return _run_backfill(spark, data_dir, HighUtilisers)


@query
def stream_stay_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two streams to find comorbidities coded within 30 days of each admission's arrival."""
    return _run_backfill(spark, data_dir, TimelyDiagnoses, in_order_of="loaded_at")


@query
def stream_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming cost rows whose charges deviate more than 25% from the stored benchmark."""
    return _run_backfill(spark, data_dir, CostOutliers)
