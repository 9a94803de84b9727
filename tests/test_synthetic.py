"""Tests that synthetic tables are valid, deterministic and follow the specified distributions."""

import pytest
from pyspark.sql import functions as F

from tests.records import collect_by_key, collect_values
from wardbook.common.scratch import materialize
from wardbook.operators import quality
from wardbook.sources import synthetic
from wardbook.sources.folder import TableFolder


@pytest.fixture(scope="module")
def tables(spark):
    return {
        spec.name: materialize(df)
        for spec, df in synthetic.generate_tables(spark).items()
    }


def test_synthetic_tables_pass_quality_checks(tables):
    report_df = quality.quality_report(
        tables.get, quality.SOURCE_TESTS + quality.CONSTRAINT_TESTS
    )
    assert collect_values(report_df.filter("NOT passed")) == []
    assert {name: df.count() for name, df in tables.items()} == {
        "hospitals": 50,
        "patients": 5_000,
        "admissions": 15_000,
        "diagnoses": pytest.approx(45_000, rel=0.02),
        "medicare_costs": pytest.approx(350, rel=0.1),
    }


def test_readmission_rate_increases_with_length_of_stay_and_age(tables):
    stays_df = tables["admissions"].join(tables["patients"], "patient_id")
    cohort = F.expr(
        "if(los_days > 7, 'long ', 'short ') || if(age > 65, 'old', 'young') AS kind"
    )
    rates_df = stays_df.groupBy(cohort).agg(
        F.expr("avg(int(readmitted_30_days)) AS rate")
    )
    expected = {
        "short young": 0.12,
        "short old": 0.18,
        "long young": 0.2,
        "long old": 0.26,
    }
    assert collect_by_key(rates_df, "kind", "rate") == pytest.approx(expected, abs=0.03)


def test_diagnosis_codes_are_unique_per_admission(tables):
    secondary_df = tables["diagnoses"].select("admission_id", "icd_code")
    codes_df = secondary_df.union(
        tables["admissions"].select("admission_id", "primary_diagnosis_code")
    )
    assert codes_df.distinct().count() == codes_df.count()


def test_generated_rows_are_independent_of_input_partitioning(spark, awkward_dir):
    read = TableFolder(spark, awkward_dir).read
    generator_inputs = {
        synthetic.admissions: ("patients", "hospitals"),
        synthetic.diagnoses: ("admissions",),
        synthetic.costs: ("hospitals",),
    }
    for generate, names in generator_inputs.items():
        first_df, second_df = (
            generate(*(read(name).repartition(n) for name in names)) for n in (1, 3)
        )
        assert (
            sorted(collect_values(first_df)) == sorted(collect_values(second_df)) != []
        )
