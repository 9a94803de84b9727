"""Tests that streaming results are unaffected by micro-batch boundaries and failures."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, duck
from tests.records import (
    arrow_table,
    hospital,
    feed_line,
    collect_values,
    patient,
    stay,
)
from wardbook.plans.query import cast_decimals_to_double
from wardbook.sources.folder import SCHEMAS, TableFolder
from wardbook.sources.table import Table
from wardbook.streaming.admissions import AdmissionLoader, IncrementalReadmissionRates
from wardbook.streaming.coding import TimelyDiagnoses
from wardbook.streaming.job import run_available_now
from wardbook.streaming.landing import read_file_stream
from wardbook.streaming.monitors import CostOutliers, HighUtilisers, RollingReadmissions


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that lands one file per given input and runs a new job until caught up."""

    def land_and_run(job_class, static_tables, **new_records):
        streams = []
        for name, columns in job_class.INPUTS.items():
            landing_dir = tmp_path / name
            landing_dir.mkdir(exist_ok=True)
            file = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            if name in new_records:
                pq.write_table(arrow_table(name, new_records[name]), file)
            streams.append(
                read_file_stream(spark, str(landing_dir), SCHEMAS[name]).select(
                    *columns
                )
            )
        job = job_class(static_tables, str(tmp_path / "job"))
        run_available_now(job.follow(*streams))
        return job

    return land_and_run


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (AdmissionLoader, "stream_load_admissions"),
        (IncrementalReadmissionRates, "stream_corrected_rates"),
        (RollingReadmissions, "stream_rolling_readmissions"),
        (HighUtilisers, "stream_high_utilisers"),
        (TimelyDiagnoses, "stream_stay_diagnoses"),
        (CostOutliers, "stream_cost_outliers"),
    ],
)
def test_crash_after_commit_preserves_exactly_once_output(
    spark, awkward_dir, land, monkeypatch, kind, query
):
    static_tables = TableFolder(spark, awkward_dir)
    records = awkward.tables()
    shuffled = {
        name: Random(2).sample(records[name], len(records[name]))
        for name in kind.INPUTS
    }
    land(kind, static_tables, **{name: rows[::2] for name, rows in shuffled.items()})

    original_commit = Table.commit

    def commit_and_crash(table, draft, **metadata):
        original_commit(table, draft, **metadata)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "commit", commit_and_crash)
        land(
            kind, static_tables, **{name: rows[1::2] for name, rows in shuffled.items()}
        )

    expected = duck.expected_rows(awkward_dir, query)
    duck.assert_matches(
        cast_decimals_to_double(land(kind, static_tables).result()), expected
    )


def test_late_arriving_stay_retracts_alert(folder_of, land):
    static_tables = folder_of()
    job = land(
        HighUtilisers, static_tables, admissions=[stay("dear", total_charges=100_000)]
    )
    assert collect_values(job.result(), "admission_id", "reason") == [
        ("dear", "charges")
    ]
    job = land(
        HighUtilisers,
        static_tables,
        admissions=[stay("refund", "2021-01-01", total_charges=-1)],
    )
    assert job.result().isEmpty()


def test_date_correction_removes_empty_month(folder_of, land):
    static_tables = folder_of(
        admissions=[stay("A", "2022-01-01", readmitted_30_days=True)]
    )
    job = land(
        IncrementalReadmissionRates,
        static_tables,
        admission_feed=[feed_line(1, stay("A", "2022-02-01"))],
    )
    assert collect_values(job.result()) == [("H1", "2022-02", 1, 0, 0)]


def test_duplicate_invalid_rows_are_quarantined_once(folder_of, land):
    static_tables = folder_of(hospitals=[hospital()], patients=[patient()])
    invalid_row = feed_line(1, stay("A", patient_id="nobody"))
    land(AdmissionLoader, static_tables, admission_feed=[invalid_row, invalid_row])
    job = land(AdmissionLoader, static_tables, admission_feed=[invalid_row])
    assert collect_values(job.quarantine.read(), "reasons") == [
        ["patient_id: unknown_reference"]
    ]
    assert job.result().isEmpty()
