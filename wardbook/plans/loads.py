"""Queries that upsert feeds into the stored tables, and that import and export CSV."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.analyses import outcomes
from wardbook.common.concurrency import run_concurrently
from wardbook.common.frames import create_small_df
from wardbook.common.scratch import scratch_folder, working_folder
from wardbook.jobs import history, incremental, publish, quarantine
from wardbook.jobs.load import LoadStopped, load
from wardbook.jobs.patient_history import update_patient_history
from wardbook.jobs.refresh import refresh
from wardbook.operators import checks, upsert
from wardbook.operators.cleaning import Staging
from wardbook.operators.marts import Marts
from wardbook.plans.query import get_marts, query, create_scratch_warehouse
from wardbook.schema import (
    ADMISSIONS,
    COSTS,
    DIAGNOSES,
    HOSPITALS,
    LONG,
    PATIENT_MART,
    PATIENTS,
    READMISSION_MART,
    RUN_LOG,
    TABLES,
    TEXT,
    TableSpec,
    struct,
)
from wardbook.sources import csv_files, extracts
from wardbook.sources.deliveries import Deliveries, replay_feeds
from wardbook.sources.folder import TableFolder
from wardbook.sources.warehouse import Warehouse

_ALL_TABLES = tuple(TABLES.values())
# Costs are loaded last, so omitting them does not affect the other tables.
_CLINICAL_TABLES = (HOSPITALS, PATIENTS, ADMISSIONS, DIAGNOSES)


@contextmanager
def _stage_daily_files(
    folder: TableFolder, tables: Sequence[TableSpec] = _ALL_TABLES
) -> Iterator[str]:
    """Yield a temporary source directory containing the tables' feeds as daily CSV files."""
    with working_folder(folder.spark, "source") as source_dir:
        replay_feeds(
            folder.spark, {spec: folder.read(spec.feed) for spec in tables}, source_dir
        )
        yield source_dir


def _load_feeds(
    folder: TableFolder,
    warehouse: Warehouse,
    tables: Sequence[TableSpec] = _ALL_TABLES,
    **options,
) -> Warehouse:
    with _stage_daily_files(folder, tables) as source_dir:
        load(warehouse, Deliveries.under(folder.spark, source_dir), tables, **options)
    return warehouse


def _load_with_parents(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> DataFrame:
    """Load ``tables``, listed parents first, and return the last one.

    A rejected file does not cause the other tables' files to be skipped.
    """
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder, [spec.name for spec in tables])
    return _load_feeds(folder, warehouse, tables, skip_after_refusal=False).read(
        tables[-1].name
    )


@query
def load_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the daily hospital files, and return the updated table."""
    return _load_with_parents(spark, data_dir, HOSPITALS)


@query
def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the daily patient files, and return the updated table."""
    return _load_with_parents(spark, data_dir, PATIENTS)


@query
def load_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the daily admission files, and return the updated table."""
    return _load_with_parents(spark, data_dir, HOSPITALS, PATIENTS, ADMISSIONS)


@query
def load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the daily diagnosis files, and return the updated table."""
    return _load_with_parents(spark, data_dir, *_CLINICAL_TABLES)


@query
def load_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the daily cost files, and return the updated table."""
    return _load_with_parents(spark, data_dir, HOSPITALS, COSTS)


@query
def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's five files in order and report each file's load status."""
    folder = TableFolder(spark, data_dir)
    return history.load_report(_load_feeds(folder, create_scratch_warehouse(folder)))


@query
def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and return the run log, with one run appended per batch date."""
    folder = TableFolder(spark, data_dir)
    warehouse = _load_feeds(
        folder, create_scratch_warehouse(folder, [*TABLES, RUN_LOG])
    )
    return warehouse.read(RUN_LOG).selectExpr(
        "run_id",
        "dag_id",
        "run_type",
        "start_time",
        "rows_loaded",
        "status",
        "error_message IS NOT NULL AS has_error",
    )


@query
def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end: load, check row counts, build marts and run quality tests."""
    folder = TableFolder(spark, data_dir)
    with _stage_daily_files(folder) as source_dir:
        return refresh(
            spark, source_dir, create_scratch_warehouse(folder).root
        ).to_frame(spark)


@query
def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a refresh mid-load, rerun it and return the readmission mart."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder)
    with _stage_daily_files(folder) as source_dir:
        deliveries = Deliveries.under(spark, source_dir)
        load(warehouse, deliveries.only(deliveries.days[:-1]))
        with suppress(LoadStopped):
            refresh(
                spark,
                source_dir,
                warehouse.root,
                stop_before=lambda name: name == DIAGNOSES.name,
            )
        report = refresh(spark, source_dir, warehouse.root)
    if report.marts_published:
        return warehouse.read(READMISSION_MART)
    return get_marts(spark, data_dir).readmissions.filter("false")


@query
def patient_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and return the patient mart, recomputing only the affected patients."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(
        folder, [spec.name for spec in _CLINICAL_TABLES]
    )
    publish.publish_marts(warehouse, [PATIENT_MART])
    incremental.update_patient_mart(_load_feeds(folder, warehouse, _CLINICAL_TABLES))
    return warehouse.read(PATIENT_MART)


@query
def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily files and return each patient record version with its validity period."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder, [PATIENTS.name])
    with _stage_daily_files(folder, [PATIENTS]) as source_dir:
        deliveries = Deliveries.under(spark, source_dir)
        update_patient_history(warehouse, deliveries)
        load(warehouse, deliveries, [PATIENTS])
        update_patient_history(warehouse, deliveries)
    return warehouse.patient_history.read()


@query
def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each catalog object's rows from a new session after publish, load and mart rebuild."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder)
    object_names = publish.publish_catalog(warehouse)

    def count_rows() -> Iterable[int]:
        new_session = spark.newSession()
        return run_concurrently(
            spark, lambda name: new_session.table(name).count(), object_names
        ).values()

    counts_after_publish = count_rows()
    _load_feeds(folder, warehouse)
    counts_after_load = count_rows()
    publish.publish_marts(warehouse)
    count_fields = dict.fromkeys(
        ["rows_published", "rows_after_load", "rows_after_rebuild"], LONG
    )
    rows = zip(
        object_names, counts_after_publish, counts_after_load, count_rows(), strict=True
    )
    return create_small_df(spark, rows, struct(object_name=TEXT, **count_fields))


@query
def readmission_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospital quarters whose metrics change after loading late and corrected rows."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(
        folder, [spec.name for spec in _CLINICAL_TABLES]
    )
    restated = Marts(
        Staging(_load_feeds(folder, warehouse, _CLINICAL_TABLES).read)
    ).readmissions
    return outcomes.readmission_restatement(
        get_marts(spark, data_dir).readmissions, restated
    )


@query
def upsert_supplied_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert discharge files with only six admission columns, and return the updated table."""
    partial_spec = ADMISSIONS.supplied_by(
        ["discharge_date", "los_days", "discharge_disposition", "total_charges"]
    )
    folder = TableFolder(spark, data_dir)
    source_dir = scratch_folder(spark, "source")
    discharges = folder.read(ADMISSIONS.feed).select(*partial_spec.feed_schema.names)
    warehouse = create_scratch_warehouse(folder, [ADMISSIONS.name])
    load(
        warehouse,
        replay_feeds(spark, {ADMISSIONS: discharges}, source_dir),
        [ADMISSIONS],
    )
    return warehouse.read(ADMISSIONS.name)


@query
def load_admissions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid admission records, quarantine invalid ones and return the updated table."""
    folder = TableFolder(spark, data_dir)
    warehouse = create_scratch_warehouse(folder, [ADMISSIONS.name])
    raw_df = folder.read(ADMISSIONS.feed)
    parent_keys = checks.get_parent_keys(
        ADMISSIONS, stored=folder.read, feeds=folder.read
    )
    lineage = quarantine.upsert_valid_lines(warehouse, raw_df, ADMISSIONS, parent_keys)
    return warehouse.read(ADMISSIONS.name).join(lineage, ADMISSIONS.key, "left")


@query
def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the admission feed to its schema and count the unparseable values in each row."""
    raw_df = TableFolder(spark, data_dir).read(ADMISSIONS.feed)
    return upsert.cast_with_error_counts(raw_df, ADMISSIONS)


@query
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived admission extracts and read each file using its own header."""
    extract_dir = f"{scratch_folder(spark, 'extracts')}/files"
    extracts.unpack(TableFolder(spark, data_dir).read("admission_files"), extract_dir)
    file_id = F.regexp_extract("source_file", extracts.FILE_ID_PATTERN, 1).cast("long")
    records = extracts.scan(spark, extract_dir, ADMISSIONS.columns)
    return records.select(file_id.alias("file_id"), *ADMISSIONS.columns)


@query
def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the admission table to CSV and read it back as strings."""
    export_path = f"{scratch_folder(spark, 'export')}/admissions.csv"
    csv_files.export_table(
        TableFolder(spark, data_dir).read(ADMISSIONS.name), ADMISSIONS, export_path
    )
    return csv_files.read_export(spark, ADMISSIONS, export_path)
