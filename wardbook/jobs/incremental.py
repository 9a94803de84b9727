"""Incrementally update the patient mart by recomputing only the patients affected by loads.

Affected patients are found from the change sets and from key lookups, which read only the relevant
buckets. Stays and diagnoses are then scanned once each to select those patients' records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import union_all
from wardbook.common.joins import null_safe_join
from wardbook.common.scratch import DENSE_CODEC, materialize, working_folder
from wardbook.jobs import publish
from wardbook.operators import cleaning, marts, measures
from wardbook.operators.cleaning import Staging
from wardbook.schema import ADMISSIONS, PATIENT_MART
from wardbook.sources.warehouse import Warehouse

_INPUTS = ("patients", "admissions", "diagnoses")

# These columns make up half of a stay's bytes, and the patient mart doesn't use them.
_UNUSED_STAY_COLUMNS = (
    "hospital_id",
    "admission_type",
    "primary_diagnosis_desc",
    "loaded_at",
)


def update_patient_mart(warehouse: Warehouse) -> None:
    """Upsert or delete the affected patients' rows. The result matches a full rebuild."""
    with warehouse.writing():
        mart = warehouse.mart(PATIENT_MART)
        versions = warehouse.versions()
        built_from = mart.notes.get("built_from")
        if built_from is None:
            publish.publish_marts(warehouse, [PATIENT_MART])
        elif any(versions[name] != built_from[name] for name in _INPUTS):
            with working_folder(warehouse.spark, "update") as folder:
                affected_df = find_affected_patients(warehouse, built_from, folder)
                staging = Staging(
                    _read_affected_records(warehouse, affected_df, folder).get
                )
                stays_df = measures.score_stays(
                    staging, count_once=mart.notes["count_once"]
                )
                rebuilt_df = marts.build_patient_mart(stays_df, staging.patients)
                updates_df = null_safe_join(
                    affected_df.select("patient_id"), rebuilt_df, ["patient_id"], "left"
                )
                mart.upsert(
                    updates_df, remove="total_admissions IS NULL", built_from=versions
                )


def find_affected_patients(
    warehouse: Warehouse, since: Mapping[str, int], folder: str
) -> DataFrame:
    """Return each ``patient_id`` whose mart row may have changed after the ``since`` versions.

    The ``record`` column holds the stored patient, if valid. A changed row affects both its
    previous and its current patient. The null ``patient_id`` is also affected if any of those
    patients is or was invalid.
    """
    patients, stays, diagnoses = map(warehouse.stored, _INPUTS)
    patient_changes_df, stay_changes_df, diagnosis_changes_df = (
        warehouse.stored(name).changes_since(since[name]) for name in _INPUTS
    )

    def get_distinct_keys(column: str, *dfs: DataFrame) -> DataFrame:
        keys_df = union_all(df.select(column) for df in dfs).distinct()
        return materialize(keys_df, folder, DENSE_CODEC)

    old_diagnoses_df = diagnoses.lookup(diagnosis_changes_df, since["diagnoses"])
    stay_ids_df = get_distinct_keys(
        "admission_id", stay_changes_df, diagnosis_changes_df, old_diagnoses_df
    )
    old_stays_df = stays.lookup(stay_ids_df, since["admissions"])
    patient_ids_df = get_distinct_keys(
        "patient_id", patient_changes_df, stay_changes_df, old_stays_df
    )

    is_valid = cleaning.has_valid_age()
    records_df = (
        patients.lookup(patient_ids_df)
        .filter(is_valid)
        .selectExpr("patient_id", "struct(*) AS record")
    )
    joined_df = materialize(
        patient_ids_df.join(records_df, "patient_id", "left"), folder, DENSE_CODEC
    )
    old_invalid_df = patients.lookup(patient_changes_df, since["patients"]).filter(
        ~is_valid.eqNullSafe(True)
    )
    unmatched_df = union_all(
        df.select() for df in (joined_df.filter("record IS NULL"), old_invalid_df)
    )
    null_patient_df = unmatched_df.limit(1).selectExpr("string(NULL) AS patient_id")
    affected_df = joined_df.dropna(subset="patient_id").unionByName(
        null_patient_df, allowMissingColumns=True
    )
    return materialize(affected_df, folder, DENSE_CODEC)


def _read_affected_records(
    warehouse: Warehouse, affected_df: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Read the source records needed to recompute the patients in ``affected_df``."""
    stays_df = warehouse.read("admissions").drop(*_UNUSED_STAY_COLUMNS)
    if affected_df.filter("patient_id IS NULL").isEmpty():
        stays_df = stays_df.join(affected_df, "patient_id", "left_semi")
    else:
        valid_df = warehouse.read("patients").filter(cleaning.has_valid_age())
        unaffected_df = valid_df.join(affected_df, "patient_id", "left_anti")
        stays_df = stays_df.join(unaffected_df, "patient_id", "left_anti")
    null_columns = {
        name: F.lit(None).cast(ADMISSIONS.schema[name].dataType)
        for name in _UNUSED_STAY_COLUMNS
    }
    stays_df = materialize(stays_df, folder, DENSE_CODEC)
    return {
        "patients": affected_df.filter("record IS NOT NULL").select("record.*"),
        "admissions": stays_df.withColumns(null_columns),
        "diagnoses": warehouse.read("diagnoses").join(
            stays_df, "admission_id", "left_semi"
        ),
    }
