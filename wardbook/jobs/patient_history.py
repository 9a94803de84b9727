"""Maintain an SCD Type 2 history of patient records, which loads would otherwise overwrite."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common.scratch import materialize, working_folder
from wardbook.jobs import history
from wardbook.jobs.history import Status
from wardbook.jobs.load import MAX_DAYS_PER_PASS
from wardbook.operators import upsert
from wardbook.schema import PATIENTS
from wardbook.sources.deliveries import LINE_ORDER, Batches, Deliveries
from wardbook.sources.warehouse import Warehouse

_ATTRIBUTES = PATIENTS.columns[1:]


def update_patient_history(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Update the history with the patient files loaded since the last call.

    The first call seeds it from the current patients table. Closed versions are immutable, so
    reloading a day that the history already covers doesn't rewrite it.
    """
    table = warehouse.patient_history
    with warehouse.writing():
        outcomes = history.read_outcomes(warehouse, [PATIENTS.name])
        loaded_days = [
            outcome.day for outcome in outcomes if outcome.status is Status.LOADED
        ]
        if not table.version:
            scd_columns = {
                "version": F.lit(1),
                "valid_from": F.lit(None),
                "valid_to": F.lit(None),
            }
            initial_df = warehouse.read(PATIENTS.name).withColumns(scd_columns)
            table.replace(initial_df, through=str(max(loaded_days, default=date.min)))
        pending = deliveries.only(
            day for day in loaded_days if str(day) > table.notes["through"]
        )
        for (batches,) in pending.grouped([PATIENTS], MAX_DAYS_PER_PASS):
            with working_folder(warehouse.spark, "history") as folder:
                updates_df = materialize(
                    _get_latest_daily_records(warehouse, batches), folder
                )
                current_df = table.lookup(
                    updates_df.selectExpr("patient_id", "date(NULL) AS valid_to")
                )
                versions_df = _build_versions(
                    current_df, updates_df, batches.spec.columns[1:]
                )
                table.upsert(versions_df, through=str(max(batches.paths)))


def _get_latest_daily_records(warehouse: Warehouse, batches: Batches) -> DataFrame:
    """Return the latest record per patient and day, with that day as ``valid_from``."""
    lines_df = upsert.cast_to_schema(batches.lines(warehouse.spark), batches.spec)
    latest_record = F.max(F.struct(*LINE_ORDER, *batches.spec.columns)).alias("last")
    latest_df = (
        lines_df.groupBy("patient_id", "batch_date").agg(latest_record).select("last.*")
    )
    return latest_df.selectExpr(*batches.spec.columns, "batch_date AS valid_from")


def _build_versions(
    current_df: DataFrame, updates_df: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Return the new versions from ``updates_df`` and the ``current_df`` versions they close."""
    # Each patient has one row per day here, however many duplicates were delivered.
    window = Window.partitionBy("patient_id").orderBy("valid_from")
    is_existing = F.first("version").over(window).isNotNull()
    filled_columns = {
        field.name: F.when(is_existing, F.first(field.name).over(window)).otherwise(
            field.default
        )
        for field in PATIENTS.fields[1:]
        if field.name not in source_columns
    }
    attributes = F.struct(*_ATTRIBUTES)
    next_version = F.coalesce(
        F.first("version").over(window), F.lit(1)
    ) + F.row_number().over(window)
    return (
        current_df.unionByName(updates_df, allowMissingColumns=True)
        .withColumns(filled_columns)
        .withColumn("differs", ~attributes.eqNullSafe(F.lag(attributes).over(window)))
        .filter("differs")
        .withColumns(
            {"number": next_version - 1, "valid_to": F.lead("valid_from").over(window)}
        )
        .filter("version IS NULL OR valid_to IS NOT NULL")
        .withColumn("version", F.col("number"))
    )
