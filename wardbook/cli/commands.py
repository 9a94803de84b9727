"""CLI commands. Each takes the SparkSession as its first argument and yields its result, if any.

A command that fails a check raises only after yielding, so that its results are still output.
"""

from __future__ import annotations

import shlex
import sys
from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.common.files import Files
from wardbook.common.frames import create_small_df
from wardbook.common.scratch import cached
from wardbook.jobs import history, incremental, publish, retention
from wardbook.jobs.history import Status
from wardbook.jobs.load import load as load_deliveries
from wardbook.jobs.load import reload as reload_deliveries
from wardbook.jobs.patient_history import update_patient_history
from wardbook.jobs.refresh import refresh as refresh_warehouse
from wardbook.operators import adhoc, plain_language, quality, questions, reports
from wardbook.operators.cleaning import Staging
from wardbook.operators.marts import CORRECTED, STANDARD
from wardbook.plans.catalog import QUERIES
from wardbook.schema import (
    BOOLEAN,
    COST_MART,
    DATE,
    LONG,
    PATIENT_MART,
    READMISSION_MART,
    RUN_LOG,
    TABLES,
    TEXT,
    struct,
)
from wardbook.sources import csv_files, synthetic
from wardbook.sources.deliveries import Deliveries
from wardbook.sources.folder import SCHEMAS, TableFolder
from wardbook.sources.warehouse import Warehouse, open_tables
from wardbook.streaming.admissions import AdmissionLoader, IncrementalReadmissionRates
from wardbook.streaming.coding import TimelyDiagnoses
from wardbook.streaming.job import run_available_now
from wardbook.streaming.landing import read_file_stream
from wardbook.streaming.monitors import CostOutliers, HighUtilisers, RollingReadmissions

# Source table for each report. None means the report reads the staging layer.
REPORTS = {
    reports.top_readmissions: READMISSION_MART,
    reports.readmission_summary: READMISSION_MART,
    reports.top_write_offs: COST_MART,
    reports.drg_report: COST_MART,
    reports.top_risk_patients: PATIENT_MART,
    reports.demographics: PATIENT_MART,
    reports.recent_runs: RUN_LOG,
    questions.hospitals_above_rate: READMISSION_MART,
    questions.teaching_comparison: READMISSION_MART,
    questions.top_drg_write_offs: COST_MART,
    questions.drg_high_cost_outliers: COST_MART,
    questions.medicare_icu_share: PATIENT_MART,
    questions.charges_by_hospital_size: None,
    questions.high_risk_by_disposition: None,
    questions.monthly_trend: None,
    questions.diagnosis_year_summary: None,
}
SUITES = {
    "sources": quality.SOURCE_TESTS,
    "constraints": quality.CONSTRAINT_TESTS,
    "marts": quality.MART_TESTS,
}
STREAM_JOBS = {
    "load-admissions": AdmissionLoader,
    "corrected-rates": IncrementalReadmissionRates,
    "rolling-readmissions": RollingReadmissions,
    "high-utilisers": HighUtilisers,
    "stay-diagnoses": TimelyDiagnoses,
    "cost-outliers": CostOutliers,
}

# Allowed values and help text for command parameters, keyed by parameter name.
CHOICES = {
    "table": list(TABLES),
    "tables": list(TABLES),
    "layers": publish.LAYERS,
    "suite": list(SUITES),
    "job": list(STREAM_JOBS),
    "query_name": sorted(QUERIES),
}
HELP = {
    "warehouse": "the warehouse folder",
    "source": "the folder of CSV deliveries, with one subfolder per day",
    "data_dir": "a folder with one <name>.parquet per table",
    "day": "take the source folder itself as the delivery of this day (yyyy-mm-dd)",
    "since": "the first day to load again (yyyy-mm-dd); by default the earliest",
    "corrected": "count same-day stays once, and compare with the whole year's national rate",
    "show": "list the offending rows of this test, given as table.column.test",
    "model": "a command that reads a prompt and prints the reply",
    "landing": "the folder in which Parquet files land, with one subfolder per table or feed",
    "exports": "folders that tables have been exported to",
    "once": "stop when the files that have landed are done",
}


class NotPassed(RuntimeError):
    """Raised when a command completes but finds a data quality problem."""


def generate(
    spark: SparkSession, folder: str, *, scale: float = 1, seed: int = synthetic.SEED
) -> None:
    """Generate one day's five CSV deliveries with synthetic data. Scale 1 has 15,000 stays."""
    for spec, df in synthetic.generate_tables(spark, scale, seed).items():
        csv_files.export_table(df, spec, f"{folder}/{spec.name}.csv")


def adopt(spark: SparkSession, data_dir: str, warehouse: str) -> None:
    """Initialise a warehouse from exported Parquet tables without copying them."""
    folder = TableFolder(spark, data_dir)
    has_run_log = Files(spark, data_dir).exists(folder.path(RUN_LOG))
    Warehouse(spark, warehouse).adopt(
        folder, [*TABLES, RUN_LOG] if has_run_log else TABLES
    )


def refresh(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    day: date | None = None,
    corrected: bool = False,
) -> Iterator[DataFrame]:
    """Run the daily pipeline: load, validate row counts, then rebuild and test the marts."""
    conventions = CORRECTED if corrected else STANDARD
    stages = refresh_warehouse(
        spark, source, warehouse, day=day, conventions=conventions
    )
    yield stages.to_frame(spark)
    stages.raise_for_failure()


def load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    day: date | None = None,
    tables: Sequence[str] = tuple(TABLES),
) -> Iterator[DataFrame]:
    """Load pending deliveries.

    Fails if a batch for the latest day is rejected, or if a file has changed since it was loaded.
    """
    target = Warehouse(spark, warehouse)
    specs = [TABLES[name] for name in tables]
    outcomes = load_deliveries(target, Deliveries.under(spark, source, day), specs)
    yield history.load_report(target, outcomes).orderBy(
        F.desc("batch_date"), "table_name"
    )
    to_check = [
        o for o in outcomes if o.day == outcomes[-1].day or o.status is Status.CHANGED
    ]
    if reasons := [outcome.reason for outcome in to_check if outcome.reason]:
        raise NotPassed("; ".join(reasons))


def reload(
    spark: SparkSession,
    source: str,
    warehouse: str,
    *,
    since: date = date.min,
    tables: Sequence[str] = tuple(TABLES),
) -> Iterator[DataFrame]:
    """Reload deliveries that were corrected in place and report which files changed."""
    deliveries = Deliveries.under(spark, source)
    to_reload = deliveries.only(day for day in deliveries.days if day >= since)
    results = reload_deliveries(
        Warehouse(spark, warehouse), to_reload, [TABLES[name] for name in tables]
    )
    yield create_small_df(
        spark,
        [(o.day, o.table, o.status, o.rows_loaded, changed) for o, changed in results],
        struct(
            batch_date=DATE,
            table_name=TEXT,
            status=TEXT,
            rows_loaded=LONG,
            differs=BOOLEAN,
        ),
    )
    if reasons := [outcome.reason for outcome, _ in results if outcome.reason]:
        raise NotPassed("; ".join(reasons))


def track_patients(spark: SparkSession, source: str, warehouse: str) -> None:
    """Update the patient history from newly loaded files, creating it on the first run."""
    update_patient_history(Warehouse(spark, warehouse), Deliveries.under(spark, source))


def rebuild(
    spark: SparkSession,
    warehouse: str,
    *,
    layers: Sequence[str] = publish.LAYERS,
    corrected: bool = False,
) -> Iterator[DataFrame]:
    """Rebuild the cleaned views and marts from the stored tables without loading new data."""
    yield publish.rebuild(
        Warehouse(spark, warehouse), layers, CORRECTED if corrected else STANDARD
    )


def catalog(spark: SparkSession, warehouse: str) -> Iterator[DataFrame]:
    """Register the cleaned views and marts in the catalog. Later jobs keep the entries current."""
    names = publish.publish_catalog(Warehouse(spark, warehouse))
    yield create_small_df(spark, zip(names), struct(object_name=TEXT))


def dictionary(spark: SparkSession, warehouse: str) -> Iterator[DataFrame]:
    """Build and store a data dictionary for all columns of the views and published marts."""
    yield publish.publish_dictionary(Warehouse(spark, warehouse))


def superseded(
    spark: SparkSession, warehouse: str, *, exports: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """List folders from old versions and failed writes that are safe to delete."""
    yield retention.superseded_copies(Warehouse(spark, warehouse), exports)


def update_patients(spark: SparkSession, warehouse: str) -> None:
    """Incrementally update the patient mart for patients affected by new loads."""
    incremental.update_patient_mart(Warehouse(spark, warehouse))


def compact(spark: SparkSession, warehouse: str) -> None:
    """Rewrite the stored tables with bucketing so that later loads don't shuffle them."""
    Warehouse(spark, warehouse).compact()


def gate(spark: SparkSession, warehouse: str) -> None:
    """Fail if any stored table is below its minimum row count."""
    quality.enforce_row_counts(Warehouse(spark, warehouse).read)


def check(
    spark: SparkSession, warehouse: str, suite: str, *, show: str | None = None
) -> Iterator[DataFrame]:
    """Run a suite of data quality tests and fail unless all pass."""
    read_table = Warehouse(spark, warehouse).read
    tests = {test.name: test for test in SUITES[suite]}
    if show:
        if show not in tests:
            raise ValueError(f"choose a test from {', '.join(tests)}")
        yield tests[show].offending_rows(read_table)
        return
    with cached(quality.quality_report(read_table, SUITES[suite])) as results:
        yield results
        if failed_count := results.filter("NOT passed").count():
            raise NotPassed(f"{failed_count} of {len(tests)} tests failed")


def sql(
    spark: SparkSession,
    warehouse: str,
    statement: str,
    *,
    max_rows: int = adhoc.DEFAULT_ROWS,
) -> Iterator[DataFrame]:
    """Run a single read-only SQL query against the marts."""
    yield adhoc.run_mart_query(
        spark, Warehouse(spark, warehouse).read, statement, max_rows
    )


def ask(
    spark: SparkSession,
    warehouse: str,
    model: str,
    question: str,
    *,
    max_rows: int = adhoc.DEFAULT_ROWS,
) -> Iterator[DataFrame]:
    """Translate a question to SQL with a local language model and run it against the marts.

    The generated SQL is printed to stderr for review.
    """
    read_table = Warehouse(spark, warehouse).read
    llm = plain_language.make_subprocess_model(shlex.split(model))
    answer = plain_language.answer_question(spark, read_table, question, llm, max_rows)
    print(answer.sql, file=sys.stderr)
    yield answer.rows


def export(spark: SparkSession, warehouse: str, table: str, folder: str) -> None:
    """Export a stored table as CSV files in the format the load command accepts."""
    csv_files.export_table(
        Warehouse(spark, warehouse).read(table), TABLES[table], folder
    )


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    landing: str,
    folder: str,
    *,
    once: bool = False,
) -> Iterator[DataFrame]:
    """Start or resume a streaming job, storing its checkpoint and tables in the given folder.

    The job is initialised from the tables in the data directory, which may also be a warehouse.
    """
    streaming_job = STREAM_JOBS[job](open_tables(spark, data_dir), folder)
    streams = [
        read_file_stream(spark, f"{landing}/{name}", SCHEMAS[name]).select(*columns)
        for name, columns in streaming_job.INPUTS.items()
    ]
    if once:
        run_available_now(streaming_job.follow(*streams))
    else:
        streaming_job.follow(*streams).start().awaitTermination()
    yield streaming_job.result()


def query(spark: SparkSession, query_name: str, data_dir: str) -> Iterator[DataFrame]:
    """Run a named query on a folder of Parquet tables, or on a warehouse for read-only queries."""
    yield QUERIES[query_name](spark, data_dir)


def report(
    spark: SparkSession, warehouse: str, function: Callable[..., DataFrame], **filters
) -> Iterator[DataFrame]:
    """Run one of the ``REPORTS``."""
    read_table = Warehouse(spark, warehouse).read
    table = REPORTS[function]
    yield function(read_table(table) if table else Staging(read_table), **filters)


COMMANDS = (
    generate,
    adopt,
    refresh,
    load,
    reload,
    rebuild,
    catalog,
    dictionary,
    update_patients,
    track_patients,
    superseded,
    compact,
    gate,
    check,
    sql,
    ask,
    export,
    stream,
    query,
)
