"""Tests for persistent catalog entries, the data dictionary and superseded table copies."""

from pathlib import Path

import pytest

from tests import duck
from tests.records import (
    write_delivery,
    hospital,
    collect_by_key,
    collect_values,
    patient,
    stay,
)
from wardbook.jobs import incremental, publish, retention
from wardbook.jobs.load import load
from wardbook.operators.cleaning import Staging
from wardbook.plans import tables
from wardbook.plans.query import get_marts
from wardbook.schema import MARTS, PATIENT_MART, PATIENTS
from wardbook.sources import catalog, csv_files
from wardbook.sources.deliveries import Deliveries
from wardbook.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path, folder_of):
    seeded_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    stays = [stay("A"), stay("B", patient_id=None)]
    patients = [patient(race="ßeta's"), patient("P2")]
    seeded_warehouse.adopt(
        folder_of(hospitals=[hospital()], patients=patients, admissions=stays)
    )
    return seeded_warehouse


def test_catalog_tables_are_queryable_from_new_session(spark, warehouse, tmp_path):
    names = publish.publish_catalog(warehouse)

    def assert_catalog_is_current():
        expected = [
            *Staging(warehouse.read).views().values(),
            *map(warehouse.read, MARTS),
        ]
        for df, expected_df in zip(
            map(spark.newSession().table, names), expected, strict=True
        ):
            assert df.dtypes == expected_df.dtypes
            assert sorted(collect_values(df), key=str) == sorted(
                collect_values(expected_df), key=str
            )

    assert_catalog_is_current()
    warehouse.stored("admissions").compact()
    for day, age in (("2024-03-01", 50), ("2024-03-02", 70)):
        reassigned = stay("B", patient_id="P2")
        write_delivery(
            tmp_path / "source",
            day,
            patients=[patient(age=age)],
            admissions=[reassigned],
        )
        load(
            Warehouse(spark, warehouse.root),
            Deliveries.under(spark, str(tmp_path / "source")),
        )
    assert (
        collect_by_key(spark.table(f"analytics.{PATIENT_MART}"), "patient_id", "age")[
            "P1"
        ]
        == 30
    )
    incremental.update_patient_mart(warehouse)
    assert_catalog_is_current()

    publish.publish_marts(warehouse)
    assert publish.publish_catalog(warehouse) == names
    assert spark.sql(
        f"SHOW TABLES IN {catalog.FOLDERS} LIKE 'analytics*'"
    ).count() == len(MARTS)


def test_data_dictionary_profiles_every_column(spark, awkward_dir):
    dictionary_df = tables.data_dictionary(spark, awkward_dir)
    expected = []
    for model in {
        row["model"] for row in duck.expected_rows(awkward_dir, "rebuild_marts")
    }:
        rows = duck.expected_rows(awkward_dir, model)
        for name in rows[0]:
            values = [row[name] for row in rows]
            expected.append(
                (model, name, len(rows), values.count(None), len(set(values) - {None}))
            )
    assert sorted(collect_values(dictionary_df.drop("data_type"))) == sorted(expected)


def test_data_dictionary_includes_empty_models_and_is_overwritten_on_republish(
    warehouse,
):
    publish.publish_marts(warehouse)
    publish.publish_dictionary(warehouse)
    year_df = (
        publish.publish_dictionary(warehouse)
        .filter("column_name = 'year'")
        .drop("column_name")
    )
    expected = [
        (model, "int", 0, 0, 0) for model in ("clean_costs", "mart_cost_analysis")
    ]
    assert sorted(collect_values(year_df)) == expected


def test_named_queries_read_published_mart_unless_stale(spark, warehouse):
    def reads_published_mart():
        return all(
            PATIENT_MART in f
            for f in get_marts(spark, warehouse.root).patients.inputFiles()
        )

    publish.publish_marts(warehouse, [PATIENT_MART])
    assert reads_published_mart()
    warehouse.stored("patients").upsert(warehouse.stored("patients").read())
    assert not reads_published_mart()


def test_superseded_copies_are_listed_but_not_deleted(warehouse, tmp_path):
    export_path = str(tmp_path / "patients.csv")
    assert retention.superseded_copies(warehouse, [export_path]).isEmpty()
    for _ in range(2):
        warehouse.stored("patients").compact()
        publish.publish_marts(warehouse, [PATIENT_MART])
        csv_files.export_table(warehouse.read("patients"), PATIENTS, export_path)
    copies = retention.superseded_copies(warehouse, [export_path]).collect()
    assert [copy.object_name for copy in copies] == [
        "patients",
        PATIENT_MART,
        export_path,
    ]
    assert all(
        copy.bytes and Path(copy.folder.removeprefix("file:")).exists()
        for copy in copies
    )
