"""Tests that each data quality check detects deliberately invalid data."""

import pytest

from tests.records import (
    create_df,
    hospital,
    collect_by_key,
    feed_line,
    collect_values,
    patient,
    stay,
)
from wardbook.operators import checks, quality
from wardbook.schema import ADMISSIONS, PATIENTS


@pytest.mark.parametrize(
    ("test", "failures", "offending_ages"),
    [
        (quality.unique("patients", "patient_id"), 1, [0, 120, 121]),
        (quality.not_null("patients", "patient_id"), 2, [-1, None]),
        (quality.accepted_range("patients", "age", 0, 120), 2, [-1, 121]),
        (quality.accepted_range("patients", "age", low=1), 2, [-1, 0]),
        (quality.accepted_values("patients", "gender", ["F", "it's"]), 1, [120]),
        (quality.max_length("patients", "gender", 1), 1, [121]),
        (quality.references("patients", "state", "hospitals"), 1, [120]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_check_reports_failure_count_and_failing_rows(
    folder_of, test, failures, offending_ages
):
    patients = [
        patient("P1", age=0, gender="F", state="MA"),
        patient("P1", age=120, gender="f", state="ma"),
        patient("P1", age=121, gender="it's"),
        patient(None, age=-1),
        patient(None, age=None),
    ]
    read = folder_of(patients=patients, hospitals=[hospital()]).read
    assert collect_values(
        quality.quality_report(read, [test]), "failures", "passed"
    ) == [(failures, False)]
    assert (
        sorted(collect_values(test.offending_rows(read), "age"), key=str)
        == offending_ages
    )


def test_empty_tables_pass_source_tests(folder_of):
    report_df = quality.quality_report(folder_of().read, quality.SOURCE_TESTS)
    assert collect_values(report_df, "failures", "passed") == [(0, True)] * 13


def test_row_count_check_reports_every_table_below_minimum(folder_of):
    folder = folder_of(
        hospitals=[hospital(str(n)) for n in range(10)], patients=[patient()]
    )
    with pytest.raises(quality.TooFewRows) as exc_info:
        quality.enforce_row_counts(folder.read)
    assert str(exc_info.value).split("; ") == [
        "patients has 1 rows and needs 100",
        "admissions has 0 rows and needs 500",
        "diagnoses has 0 rows and needs 500",
        "medicare_costs has 0 rows and needs 10",
    ]


def test_all_cell_violations_in_row_are_reported(spark):
    lines = [
        feed_line(1, patient("", age=" 121", gender="male")),
        feed_line(2, patient(" ", gender="")),
    ]
    violations_df = checks.find_cell_violations(
        create_df(spark, PATIENTS.feed, lines), PATIENTS
    )
    assert collect_values(
        violations_df, "line_id", "column_name", "problem", "value"
    ) == [
        (1, "patient_id", "missing", ""),
        (1, "age", "out_of_range", " 121"),
        (1, "gender", "too_long", "male"),
        (1, "gender", "not_allowed", "male"),
    ]


def test_parent_key_is_valid_from_its_first_delivery_date(folder_of):
    read = folder_of(
        hospitals=[hospital()],
        hospital_feed=[feed_line(1, hospital(), "2024-03-09")],
        patient_feed=[
            feed_line(1, patient(), "2024-03-03"),
            feed_line(2, patient(), "2024-03-02"),
        ],
        admission_feed=[
            feed_line(1, stay("early"), "2024-03-01"),
            feed_line(2, stay("in time"), "2024-03-02"),
            feed_line(3, stay("blank", patient_id="", hospital_id=None)),
            feed_line(4, stay("worst", "soon", hospital_id="h1")),
        ],
    ).read
    parent_keys = checks.get_parent_keys(ADMISSIONS, stored=read, feeds=read)
    validated_df = checks.with_rejection_reasons(
        read(ADMISSIONS.feed), ADMISSIONS, parent_keys
    )
    no_patient = "patient_id: unknown_reference"
    no_hospital = "hospital_id: unknown_reference"
    assert collect_by_key(validated_df, "line_id", "reasons") == {
        1: [no_patient],
        2: None,
        3: None,
        4: ["admit_date: malformed", no_patient, no_hospital],
    }
