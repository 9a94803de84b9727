"""Tests for report filters and limits, ad hoc SQL validation, and natural-language queries."""

import sys

import pytest

from tests.records import cost, hospital, collect_values, patient, stay, write_tables
from wardbook.common.scratch import materialize
from wardbook.operators import adhoc, plain_language, questions, reports
from wardbook.operators.cleaning import Staging
from wardbook.operators.marts import Marts
from wardbook.schema import COST_MART, MARTS, PATIENT_MART, READMISSION_MART
from wardbook.sources.folder import TableFolder


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        hospitals=[
            hospital("H1", hospital_type="Acute Care"),
            hospital("H2", state="ny", hospital_type="Children's"),
        ],
        patients=[
            patient("P1", insurance_type="VA"),
            patient("P2", insurance_type="private"),
        ],
        admissions=[
            stay("A", "2021-03-01", readmitted_30_days=True, total_charges=100_000),
            stay(
                "B",
                patient_id="P2",
                hospital_id="H2",
                readmitted_30_days=False,
                total_charges=1,
            ),
        ],
        medicare_costs=[
            cost("C1"),
            cost("C2", hospital_id="H2", drg_code="047", year=2021),
        ],
    )
    return Staging(TableFolder(spark, data_dir).read)


@pytest.fixture(scope="module")
def marts(staging):
    return {name: materialize(Marts(staging).read(name)) for name in MARTS}


@pytest.mark.parametrize(
    ("filters", "hospitals"),
    [
        ({}, ["H1", "H2"]),
        ({"state": "", "year": 0, "hospital_type": "", "min_rate": None}, ["H1", "H2"]),
        ({"state": "ny"}, ["H2"]),
        ({"year": 2021}, ["H1"]),
        ({"hospital_type": "UTE"}, ["H1"]),
        ({"hospital_type": "a_u%re"}, ["H1"]),
        ({"hospital_type": "n's"}, ["H2"]),
        ({"hospital_type": "\\"}, []),
        ({"state": "' OR '1'='1"}, []),
        ({"min_rate": 100}, ["H1"]),
        ({"limit": 1}, ["H1"]),
    ],
)
def test_readmission_filters(marts, filters, hospitals):
    result_df = reports.top_readmissions(marts[READMISSION_MART], **filters)
    assert collect_values(result_df, "hospital_id") == hospitals


@pytest.mark.parametrize(
    ("filters", "patients"),
    [
        ({"insurance": "va"}, ["P1", "P2"]),
        ({"high_utiliser": True}, ["P1"]),
        ({"high_utiliser": False}, ["P2"]),
        ({"age_group": "senior"}, []),
        ({"min_admissions": 2}, []),
    ],
)
def test_patient_filters(marts, filters, patients):
    result_df = reports.top_risk_patients(marts[PATIENT_MART], **filters)
    assert collect_values(result_df, "patient_id") == patients


def test_drg_code_filter_requires_exact_match(marts):
    assert reports.top_write_offs(marts[COST_MART], drg_code="47").isEmpty()
    assert collect_values(
        reports.top_write_offs(marts[COST_MART], drg_code="047"), "state"
    ) == ["NY"]


def test_year_filters_are_optional(marts, staging):
    summary_df = reports.readmission_summary(marts[READMISSION_MART], year=2021)
    assert collect_values(summary_df, "admit_year") == [2021]
    assert collect_values(
        reports.drg_report(marts[COST_MART], year=2021), "drg_code"
    ) == ["047"]
    assert collect_values(questions.monthly_trend(staging), "admit_month_key") == [
        "2021-03",
        "2022-01",
    ]


@pytest.mark.parametrize(
    ("report", "mart"),
    [
        (reports.top_readmissions, READMISSION_MART),
        (reports.top_write_offs, COST_MART),
        (reports.top_risk_patients, PATIENT_MART),
    ],
)
@pytest.mark.parametrize("limit", [0, 1001])
def test_rejects_out_of_range_limits(marts, report, mart, limit):
    with pytest.raises(ValueError, match="between 1 and 1000"):
        report(marts[mart], limit=limit)


def test_recent_runs_and_adhoc_queries_have_separate_row_limits(
    spark, marts, folder_of
):
    with pytest.raises(ValueError, match="between 1 and 100,"):
        reports.recent_runs(folder_of().read("load_runs"), limit=101)
    with pytest.raises(ValueError, match="between 1 and 500"):
        adhoc.run_mart_query(spark, marts.get, "SELECT 1", max_rows=501)
    assert (
        adhoc.run_mart_query(
            spark, marts.get, "SELECT explode(sequence(1, 99))"
        ).count()
        == 50
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT count(*) FROM mart_cost_analysis",
        "select count(*) from Analytics.MART_COST_ANALYSIS;",
        "SELECT count(*) FROM `analytics`.`mart_cost_analysis` -- it's fine; DROP TABLE x",
        "WITH patients AS (SELECT * FROM mart_patient_summary) SELECT count(*) FROM patients",
        "SELECT DISTINCT count(*) OVER w FROM mart_cost_analysis WINDOW w AS (); -- done",
        "SELECT (SELECT count(*) FROM analytics.mart_patient_summary)",
        "SELECT length('analytics.mart_cost_analysis') - 26",
        "SELECT count(*) FROM mart_cost_analysis; /* done /* really */ */",
        "SELECT count(*) FROM analytics /* it's here */ . -- and\n mart_cost_analysis",
        "SELECT count(r'\\') AS `it's` FROM analytics.mart_cost_analysis WHERE 'a' = 'a';",
    ],
)
def test_allows_mart_queries(spark, marts, statement):
    assert collect_values(adhoc.run_mart_query(spark, marts.get, statement)) == [(2,)]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM patients",
        "SELECT * FROM `raw`.`patients`",
        "SELECT * FROM clean_patients",
        "SELECT * FROM other.mart_cost_analysis",
        "SELECT * FROM mart_cost_analysis WHERE EXISTS (SELECT 1 FROM clean_patients)",
        "SELECT (SELECT max(age) FROM clean_patients) FROM mart_cost_analysis",
        "SELECT * FROM mart_cost_analysis, LATERAL (SELECT * FROM clean_patients)",
        "SELECT * FROM (WITH clean_costs AS (SELECT 1) SELECT * FROM clean_costs), clean_costs",
        "WITH clean_costs AS (SELECT * FROM clean_costs) SELECT * FROM clean_costs",
        "SELECT * FROM parquet.`/somewhere`",
        "SELECT * FROM IDENTIFIER('clean_' || 'costs')",
        "SELECT * FROM IDENTIFIER('clean_costs')",
        "SELECT reflect('java.lang.System', 'getenv')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getenv')",
        "SELECT TRANSFORM (year) USING 'cat' FROM mart_cost_analysis",
        "SELECT (SELECT rank() OVER w WINDOW w AS (ORDER BY (SELECT max(age) FROM patients)))",
        "SELECT rank() OVER w WINDOW w AS (ORDER BY reflect('java.lang.System', 'getenv'))",
        "TABLE clean_costs",
        "DROP VIEW mart_cost_analysis",
        "SET spark.sql.ansi.enabled = false",
        "FROM mart_cost_analysis INSERT INTO mart_cost_analysis SELECT *",
        "SELECT 1; SELECT 2",
        "SELECT 1; /* and */ SELECT 2 /* too */",
        "SELECT '${env:PATH}'",
        "SELECT '${system:user.name}'",
        "SELECT 1 AS `${spark.master}`",
        "",
    ],
)
def test_rejects_disallowed_sql_before_reading_marts(spark, statement):
    with pytest.raises(adhoc.QueryRejectedError):
        adhoc.run_mart_query(spark, pytest.fail, statement)


def test_answers_question_with_subprocess_model(spark, marts):
    # Stub language model that responds only if the prompt includes the mart columns.
    response = "Sure!\n```sql\nSELECT count(*) FROM mart_patient_summary;\n```"
    script = f"import sys; assert 'peak_risk_score decimal' in sys.stdin.read(); print({response!r})"
    model = plain_language.make_subprocess_model([sys.executable, "-c", script])
    answer = plain_language.answer_question(
        spark, marts.get, "How many patients?", model
    )
    assert answer.sql == "SELECT count(*) FROM mart_patient_summary;"
    assert collect_values(answer.rows) == [(2,)]


def test_rejects_disallowed_model_generated_sql(spark, marts):
    with pytest.raises(adhoc.QueryRejectedError):
        plain_language.answer_question(
            spark, marts.get, "Who?", lambda _: "TABLE raw.patients"
        )
