"""Tests that sketch estimates stay within their documented error bounds."""

import os
from bisect import bisect_left, bisect_right

import pytest

from tests import duck
from tests.records import collect_values
from wardbook.plans import analyses, sql

STAYS = f"({sql.build_statement('clean_admissions')})"


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir):
    """Return the dataset path. The large dataset is too big for the sketches to be exact."""
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return awkward_dir if request.param == "awkward" else large_dir


def exact_rows(data_dir, statement):
    return [tuple(row.values()) for row in duck.run_sql(data_dir, statement)]


def test_distinct_patients(spark, data_dir):
    statement = f"""
        SELECT hospital_id, admit_year, count(*), count(DISTINCT patient_id) FROM {STAYS}
        WHERE patient_id IS NOT NULL AND hospital_id IS NOT NULL
        GROUP BY CUBE (hospital_id, admit_year)"""
    exact = {row[:3]: row[3] for row in exact_rows(data_dir, statement)}
    estimates = collect_values(analyses.approx_distinct_patients(spark, data_dir))
    assert sorted((row[1:4] for row in estimates), key=str) == sorted(exact, key=str)

    num_within_tolerance = 0
    for level, hospital_id, year, stay_count, estimate in estimates:
        assert ("hospital" in level, "year" in level) == (
            hospital_id is not None,
            year is not None,
        )
        patient_count = exact[hospital_id, year, stay_count]
        assert estimate == pytest.approx(patient_count, rel=0.1, abs=2)
        num_within_tolerance += estimate == pytest.approx(
            patient_count, rel=0.05, abs=1
        )
    assert num_within_tolerance >= 0.95 * len(estimates)


def test_charge_percentiles(spark, data_dir):
    statement = f"""
        SELECT primary_diagnosis_code, admit_year, list_sort(list(total_charges::DOUBLE))
        FROM {STAYS} WHERE total_charges IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in exact_rows(data_dir, statement)}
    for code, year, stay_count, *estimates in collect_values(
        analyses.approx_charge_percentiles(spark, data_dir)
    ):
        charges = exact.pop((code, year))
        assert stay_count == len(charges) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            ranks = range(
                bisect_left(charges, estimate) + 1, bisect_right(charges, estimate) + 1
            )
            assert any(
                abs(rank - quantile * stay_count) <= 0.005 * stay_count + 1
                for rank in ranks
            )
    assert not exact


@pytest.mark.parametrize(
    "query",
    [
        analyses.approx_distinct_patients,
        analyses.approx_charge_percentiles,
        analyses.approx_frequent_diagnoses,
    ],
)
def test_empty_tables_return_no_estimates(spark, folder_of, query):
    assert collect_values(query(spark, folder_of().root)) == []


def test_frequent_diagnoses(spark, data_dir):
    statement = f"""
        SELECT primary_diagnosis_code, icd_code, count(*)
        FROM {STAYS} JOIN ({sql.build_statement("clean_diagnoses")}) USING (admission_id)
        WHERE primary_diagnosis_code != '' AND icd_code != '' GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in exact_rows(data_dir, statement)}
    exact_total = sum(exact.values())
    for *codes, estimate, total_rows in collect_values(
        analyses.approx_frequent_diagnoses(spark, data_dir)
    ):
        exact_count = exact.pop(tuple(codes))
        assert total_rows == exact_total and exact_count >= 0.0008 * exact_total
        assert abs(estimate - exact_count) <= 0.0002 * exact_total + 1
    assert all(exact_count < 0.001 * exact_total for exact_count in exact.values())
