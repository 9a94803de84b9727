"""Test the CLI end to end, from synthetic CSV files to reports."""

import json

import pyarrow.parquet as pq
import pytest

from tests.records import arrow_table, feed_line, stay
from wardbook import cli
from wardbook.cli import commands


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a command, checks its exit status and parses its JSON output."""

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    source_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("source", "warehouse")
    )
    assert cli.main(["generate", source_dir, "--scale", "0.2"]) == 0
    assert cli.main(["refresh", source_dir, warehouse_dir, "--day", "2024-03-01"]) == 0
    return warehouse_dir


@pytest.mark.parametrize("report", commands.REPORTS, ids=lambda report: report.__name__)
def test_every_report_runs_on_published_marts(warehouse, run, report):
    filters = ["--threshold", 0] if report.__name__ == "hospitals_above_rate" else []
    assert run("report", warehouse, report.__name__.replace("_", "-"), *filters)


def test_report_applies_filters(warehouse, run):
    rows = run(
        "report", warehouse, "top-risk-patients", "--no-high-utiliser", "--limit", 3
    )
    assert [row["high_utiliser"] for row in rows] == [False] * 3


def test_sql_can_only_query_marts(warehouse, run):
    statement = "SELECT count(DISTINCT hospital_id) AS n FROM analytics.mart_readmission_analysis"
    assert run("sql", warehouse, statement) == [{"n": 10}]
    assert run("sql", warehouse, "SELECT * FROM raw.patients", status=1) == []


def test_ask_runs_sql_from_model_command(warehouse, run):
    # Stub the language model with a command that prints a fixed query.
    model_command = "echo 'SELECT min(total_admissions) AS n FROM mart_patient_summary'"
    assert run(
        "ask", warehouse, model_command, "What are the fewest stays of a patient?"
    ) == [{"n": 1}]


def test_marts_can_be_rebuilt_and_updated_without_loading(warehouse, run):
    published = run("rebuild", warehouse, "--layers", "analytics")
    assert [(mart["layer"], mart["failed_tests"]) for mart in published] == [
        ("analytics", 0)
    ] * 3
    run("update-patients", warehouse)


def test_export_can_be_reimported(warehouse, run, tmp_path):
    run(
        "export", warehouse, "patients", tmp_path / "in" / "2024-04-01" / "patients.csv"
    )
    (load_result,) = run(
        "load", tmp_path / "in", tmp_path / "copy", "--tables", "patients"
    )
    assert (load_result["status"], load_result["table_rows"]) == ("loaded", 1_000)
    run("gate", tmp_path / "copy", status=1)


def test_modified_file_fails_load_until_reloaded(run, tmp_path):
    csv_path = tmp_path / "in" / "2024-04-01" / "patients.csv"
    csv_path.parent.mkdir(parents=True)
    load_args = (tmp_path / "in", tmp_path / "warehouse", "--tables", "patients")
    csv_path.write_text("patient_id,age\nP1,30\n")
    run("track-patients", *load_args[:2])
    run("load", *load_args)
    csv_path.write_text("patient_id,age\nP1,31\n")
    assert [row["status"] for row in run("load", *load_args, status=1)] == ["changed"]
    assert [(row["status"], row["differs"]) for row in run("reload", *load_args)] == [
        ("loaded", True)
    ]
    assert [row["status"] for row in run("load", *load_args)] == ["loaded"]


def test_metadata_and_maintenance_commands(warehouse, run):
    assert len(run("catalog", warehouse)) == 8
    assert len({row["model"] for row in run("dictionary", warehouse)}) == 8
    run("compact", warehouse)
    assert "patients" in {row["object_name"] for row in run("superseded", warehouse)}


def test_failed_checks_are_reported_and_set_exit_status(run, awkward_dir, tmp_path):
    run("adopt", awkward_dir, tmp_path)
    run("compact", tmp_path)
    results = run("check", tmp_path, "sources", status=1)
    assert [row["column_name"] for row in results if not row["passed"]] == [
        "patient_id"
    ]
    violations = run(
        "check", tmp_path, "constraints", "--show", "admissions.hospital_id.references"
    )
    assert sorted(row["hospital_id"] for row in violations) == [
        "H1",
        "H1",
        "H1",
        "nowhere",
    ]


def test_named_query_reads_from_warehouse(warehouse, run):
    assert len(run("query", "clean_hospitals", warehouse)) == 10


def test_stream_bootstraps_from_warehouse(warehouse, run, tmp_path):
    landing = tmp_path / "admission_feed"
    landing.mkdir()
    pq.write_table(
        arrow_table(landing.name, [feed_line(1, stay("A"))]), landing / "1.parquet"
    )
    rows = run(
        "stream", "corrected-rates", warehouse, tmp_path, tmp_path / "job", "--once"
    )
    assert sum(row["stays"] for row in rows) == 3_001


def test_large_result_is_printed_and_written_without_truncation(
    run, awkward_dir, tmp_path
):
    assert len(run("query", "clean_diagnoses", awkward_dir)) == 1_500
    assert (
        run("--output", tmp_path / "all", "query", "clean_diagnoses", awkward_dir) == []
    )
    assert pq.read_table(tmp_path / "all").num_rows == 1_500
