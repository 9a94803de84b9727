"""Tests for batch loading: upserts, rejections, the run log, recovery and downstream jobs."""

from datetime import date

import pytest

from tests.records import (
    write_delivery,
    diagnosis,
    hospital,
    collect_by_key,
    feed_line,
    collect_values,
    patient,
    stay,
)
from wardbook.jobs import history, incremental, publish, quarantine, steps, verdicts
from wardbook.jobs import load as loading
from wardbook.jobs.history import Outcome, Status
from wardbook.jobs.patient_history import update_patient_history
from wardbook.jobs.refresh import RefreshFailed, refresh
from wardbook.operators import checks
from wardbook.operators.cleaning import Staging
from wardbook.operators.marts import Marts
from wardbook.schema import (
    ADMISSIONS,
    HOSPITALS,
    MARTS,
    PATIENT_MART,
    PATIENTS,
    RUN_LOG,
    TABLES,
)
from wardbook.sources.deliveries import Deliveries, MissingFilesError
from wardbook.sources.lock import AlreadyRunning
from wardbook.sources.table import Table
from wardbook.sources.warehouse import Warehouse


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def load(spark, source, warehouse):
    """Return a function that loads the given tables (default: all) using only persisted state."""

    def run_load(*tables, **options):
        reopened = Warehouse(spark, warehouse.root)
        deliveries = Deliveries.under(spark, str(source))
        return loading.load(reopened, deliveries, tables or TABLES.values(), **options)

    return run_load


def read_run_log(warehouse, *columns):
    return collect_values(warehouse.read(RUN_LOG).orderBy("run_id"), *columns)


def test_upsert_updates_only_supplied_columns(source, warehouse, load):
    first_batch = [
        hospital(key, city="Old", bed_count=10, teaching_flag="yes") for key in "AB"
    ]
    write_delivery(source, "2024-03-01", hospitals=first_batch)
    second_batch = [
        {"city": "Superseded", **hospital("C")},
        hospital("B", loaded_at="1999-01-01"),
    ]
    write_delivery(
        source, "2024-03-02", hospitals=[*second_batch, hospital("C", city="New")]
    )
    assert [outcome.rows_loaded for outcome in load(HOSPITALS)] == [2, 3]
    stored_df = warehouse.read("hospitals")
    assert stored_df.schema == HOSPITALS.schema
    assert collect_by_key(
        stored_df, "hospital_id", "city", "bed_count", "teaching_flag", "loaded_at"
    ) == {
        "A": ("Old", 10, True, "2024-03-01 06:00:00"),
        "B": (None, 10, True, "2024-03-01 06:00:00"),
        "C": ("New", None, False, "2024-03-02 06:00:00"),
    }
    versions = warehouse.versions()
    load(HOSPITALS)
    assert warehouse.versions() == versions
    assert read_run_log(warehouse, "run_id", "status") == [
        (1, "success"),
        (2, "success"),
    ]


def test_deduplication_keeps_last_row_across_file_splits(
    source, warehouse, load, in_small_splits
):
    write_delivery(
        source,
        "2024-03-01",
        hospitals=[hospital(bed_count=beds) for beds in range(500)],
    )
    load(HOSPITALS)
    assert collect_values(warehouse.read("hospitals"), "bed_count") == [499]


@pytest.mark.parametrize("padding", [0, 200], ids=["small", "large"])
@pytest.mark.parametrize(("header_end", "record_end"), [("\r\n", "\n"), ("\n", "\r\n")])
def test_headers_and_line_endings_are_parsed_per_part_file(
    source, warehouse, load, in_small_splits, padding, header_end, record_end
):
    parts = {
        "hospital_id,hospital_name,state,city": [
            "H1,One,MA,Boston",
            'H2,Two,MA,"New\r\nSalem"',
        ],
        "city,state,hospital_name,hospital_id,": ["Troy,NY,Three,H3,"],
    }
    folder = source / "2024-03-01" / "hospitals.csv"
    folder.mkdir(parents=True)
    for index, (header, records) in enumerate(parts.items()):
        text = header + header_end + record_end.join(records * (1 + padding))
        (folder / f"part-{index}.csv").write_bytes(text.encode())
    assert [outcome.rows_loaded for outcome in load(HOSPITALS)] == [3 * (1 + padding)]
    assert collect_by_key(
        warehouse.read("hospitals"), "hospital_id", "hospital_name", "city"
    ) == {
        "H1": ("One", "Boston"),
        "H2": ("Two", "New\r\nSalem"),
        "H3": ("Three", "Troy"),
    }


@pytest.mark.parametrize("padding", [1, 500], ids=["small", "large"])
@pytest.mark.parametrize(
    ("flaw", "reason"),
    [("\n   \n", "hospital_name: missing"), (",city\n", loading.INCONSISTENT_HEADER)],
)
def test_invalid_part_file_is_rejected_with_reason(
    source, load, in_small_splits, padding, flaw, reason
):
    folder = source / "2024-03-01" / "hospitals.csv"
    header = "hospital_id,hospital_name,state"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text(f"{header}\nH1,One,MA\n")
    (folder / "part-1.csv").write_text(header + flaw + "H2,Two,MA\n" * padding)
    (outcome,) = load(HOSPITALS)
    assert outcome.status is Status.FAILED and reason in outcome.reason


def test_changed_historical_files_are_reported_and_reloaded(
    spark, source, warehouse, load
):
    tables = (HOSPITALS, PATIENTS, ADMISSIONS)
    first_day_dir = source / "2024-03-01"
    write_delivery(
        source,
        "2024-03-01",
        hospitals=[hospital(), hospital("H2")],
        admissions=[stay("A")],
    )
    write_delivery(source, "2024-03-02", patients=[patient()])
    load(*tables)
    (first_day_dir / "hospitals.csv").write_text(
        "hospital_id,hospital_name,state\nH1,Renamed,MA\n"
    )
    (first_day_dir / "patients.csv").touch()
    assert [outcome.status for outcome in load(*tables)[:3]] == [
        "changed",
        "loaded",
        "failed",
    ]

    deliveries = Deliveries.under(spark, str(source))
    with pytest.raises(loading.OutOfOrderDelivery):
        loading.reload(warehouse, deliveries.only(deliveries.days[:1]), tables)
    reloaded = loading.reload(warehouse, deliveries, tables)
    assert [changed for _, changed in reloaded] == [True] + [False] * 5
    assert [outcome.status for outcome in load(*tables)] == ["loaded"] * 6
    names = collect_by_key(warehouse.read("hospitals"), "hospital_id", "hospital_name")
    assert names == {"H1": "Renamed", "H2": "Hospital H2"}
    assert collect_values(warehouse.read("admissions"), "loaded_at") == [
        "2024-03-01 06:00:00"
    ]
    assert read_run_log(warehouse, "status") == [
        "failed",
        "success",
        "success",
        "success",
    ]


def test_later_batches_extend_patient_history(
    spark, source, warehouse, load, folder_of
):
    warehouse.adopt(folder_of(patients=[patient(state="MA")]))
    source.mkdir()
    update_patient_history(warehouse, Deliveries.under(spark, str(source)))
    for age_by_day in ({1: 30, 2: 31, 3: 777}, {4: 30}):
        for day, age in age_by_day.items():
            write_delivery(
                source, f"2024-03-0{day}", patients=[patient(age=age), patient("P2")]
            )
        load(PATIENTS)
        update_patient_history(warehouse, Deliveries.under(spark, str(source)))
    history_df = warehouse.patient_history.read().orderBy("patient_id", "version")
    assert collect_values(
        history_df, "version", "valid_from", "valid_to", "age", "state"
    ) == [
        (1, None, "2024-03-02", 30, "MA"),
        (2, "2024-03-02", "2024-03-04", 31, "MA"),
        (3, "2024-03-04", None, 30, "MA"),
        (1, "2024-03-01", None, 30, None),
    ]


@pytest.mark.parametrize("days_per_pass", [1, 10])
def test_rejected_batch_skips_rest_of_day_and_provides_no_parent_keys(
    source, warehouse, load, monkeypatch, days_per_pass
):
    monkeypatch.setattr(loading, "MAX_DAYS_PER_PASS", days_per_pass)
    invalid_batch = [patient("P1"), patient("P2", age=777)]
    write_delivery(source, "2024-03-01", hospitals=[hospital()], patients=invalid_batch)
    write_delivery(source, "2024-03-02", admissions=[stay("too early")])
    write_delivery(
        source, "2024-03-03", patients=[patient("P1")], admissions=[stay("in time")]
    )
    statuses = [outcome.status for outcome in load(HOSPITALS, PATIENTS, ADMISSIONS)]
    assert statuses[:3] == ["loaded", "failed", "skipped"]
    assert statuses[3:] == ["loaded", "loaded", "failed", "loaded", "loaded", "loaded"]
    assert collect_values(warehouse.read("admissions"), "admission_id") == ["in time"]
    assert read_run_log(warehouse, "status", "rows_loaded", "error_message") == [
        ("failed", 1, "patients of 2024-03-01 refused: age: out_of_range (1x)"),
        (
            "failed",
            0,
            "admissions of 2024-03-02 refused: patient_id: unknown_reference (1x)",
        ),
        ("success", 2, None),
    ]


def test_load_supports_remote_file_system(spark, source, remote_folder):
    for day in ("2024-03-01", "2024-03-02"):
        write_delivery(source, day, hospitals=[hospital(day)])
    remote = Warehouse(spark, f"{remote_folder}/warehouse")
    loading.load(
        remote, Deliveries.under(spark, f"{remote_folder}/{source.name}"), [HOSPITALS]
    )
    load_times = collect_by_key(remote.read("hospitals"), "hospital_id", "loaded_at")
    assert load_times == {
        day: f"{day} 06:00:00" for day in ("2024-03-01", "2024-03-02")
    }


def test_load_upserts_into_compacted_tables(
    source, warehouse, load, folder_of, as_if_large
):
    existing = stay("A", loaded_at="2023-01-01 06:00:00")
    warehouse.adopt(
        folder_of(hospitals=[hospital()], patients=[patient()], admissions=[existing])
    )
    warehouse.compact()
    write_delivery(source, "2024-03-01", admissions=[stay("A", los_days=2), stay("B")])
    load(ADMISSIONS)
    assert collect_by_key(
        warehouse.read("admissions"), "admission_id", "los_days", "loaded_at"
    ) == {
        "A": (2, "2023-01-01 06:00:00"),
        "B": (None, "2024-03-01 06:00:00"),
    }


def test_latest_delivery_can_be_corrected_in_place(source, warehouse, load):
    tables = (HOSPITALS, PATIENTS, ADMISSIONS)
    files = {
        "hospitals": [hospital()],
        "patients": [patient(age=777)],
        "admissions": [stay("A")],
    }
    write_delivery(source, "2024-03-01", **files)
    load(*tables)
    (source / "2024-03-01" / "patients.csv").write_text("patient_id,age\nP1,77\n")
    assert [outcome.status for outcome in load(*tables)] == ["loaded"] * 3
    assert warehouse.versions()["hospitals"] == 1
    assert read_run_log(warehouse, "status", "rows_loaded") == [
        ("failed", 1),
        ("success", 3),
    ]


def test_foreign_key_is_resolved_only_by_accepted_batch():
    days = [date(2024, 3, day) for day in (1, 2, 3)]
    findings = {
        "patients": [verdicts.Finding(days[0], "age: malformed", None, 0, 1, 4)],
        "admissions": [
            verdicts.Finding(
                days[1], "patient_id: unknown_reference", "patients", 0b001, 1, 5
            ),
            verdicts.Finding(
                days[2], "patient_id: unknown_reference", "patients", 0b011, 1, 6
            ),
        ],
    }

    def get_statuses(prior_outcomes=(), skip_after_rejection=True):
        outcomes = verdicts.decide_outcomes(
            days, findings, prior_outcomes, skip_after_rejection
        )
        return [outcome.status for outcome in outcomes if outcome.table == "admissions"]

    assert get_statuses() == ["skipped", "failed", "loaded"]
    assert get_statuses(skip_after_rejection=False) == ["loaded", "failed", "loaded"]
    assert get_statuses([Outcome(days[2], "patients", Status.FAILED)])[2] == "skipped"


def test_file_missing_required_column_is_rejected(source, load):
    write_delivery(
        source, "2024-03-01", hospitals=[{"hospital_id": "H1", "STATE": "MA", "": "x"}]
    )
    write_delivery(source, "2024-03-02")
    (source / "2024-03-02" / "hospitals.csv").write_text("")
    rejected_outcome, empty_outcome = load(HOSPITALS)
    assert "hospital_name: missing" in rejected_outcome.reason
    assert (empty_outcome.status, empty_outcome.rows_loaded) == (Status.LOADED, 0)


def test_load_fails_before_writing_when_files_are_missing(source, warehouse, load):
    (source / "2024-03-01").mkdir(parents=True)
    (source / "2024-03-01" / "hospitals.csv").write_text("hospital_id\n")
    with pytest.raises(MissingFilesError, match="patients.csv, .*medicare_costs.csv"):
        load()
    assert set(warehouse.versions().values()) == {0}


def test_out_of_order_delivery_is_rejected(source, load):
    write_delivery(source, "2024-03-02")
    load(HOSPITALS)
    write_delivery(source, "2024-03-01")
    with pytest.raises(loading.OutOfOrderDelivery):
        load(HOSPITALS)


@pytest.mark.parametrize(
    ("interruption", "message"),
    [
        (OSError("disk gone"), "OSError: disk gone"),
        (KeyboardInterrupt(), "the attempt ended without reporting back"),
    ],
)
def test_interrupted_load_is_logged_and_resumes(
    source, warehouse, load, interruption, message
):
    def interrupt(table):
        if table == "patients":
            raise interruption

    write_delivery(source, "2024-03-01", hospitals=[hospital()], patients=[patient()])
    with pytest.raises(type(interruption)):
        load(HOSPITALS, PATIENTS, stop_before=interrupt)
    assert [outcome.table for outcome in history.read_outcomes(warehouse)] == [
        "hospitals"
    ]
    assert warehouse.read("patients").isEmpty()

    load(HOSPITALS, PATIENTS)
    assert warehouse.versions()["hospitals"] == 1
    assert collect_values(warehouse.read("patients"), "patient_id") == ["P1"]
    assert read_run_log(warehouse, "rows_loaded", "error_message") == [
        (1, message),
        (2, None),
    ]


def test_load_retries_transient_failures(source, warehouse, load, monkeypatch):
    original_draft_upsert = Table.draft_upsert
    failures = [OSError("again"), OSError("once")]

    def flaky_draft_upsert(table, df):
        draft = original_draft_upsert(table, df)
        if failures:
            raise failures.pop()
        return draft

    monkeypatch.setattr(Table, "draft_upsert", flaky_draft_upsert)
    write_delivery(source, "2024-03-01", hospitals=[hospital()])
    load(HOSPITALS)
    assert collect_values(warehouse.read("hospitals"), "hospital_id") == ["H1"]


def test_step_is_retried_at_most_twice():
    attempts = []

    def always_fail():
        attempts.append(1)
        raise OSError("for good")

    with pytest.raises(OSError, match="for good"):
        steps.with_retries("testing", always_fail)
    assert len(attempts) == 3


def test_refresh_skips_marts_when_quality_gate_fails(spark, source, warehouse):
    source.mkdir()
    report = refresh(spark, str(source), warehouse.root)
    assert [item.stage for item in report.items] == ["load"] * 5 + ["gate"] * 5
    assert [warehouse.mart(name).version for name in MARTS] == [0, 0, 0]
    with pytest.raises(
        RefreshFailed, match=r"gate failed for hospitals \(0\), patients"
    ):
        report.raise_for_failure()


def test_refresh_fails_while_write_lease_is_held(spark, source, warehouse):
    with warehouse.writing(), pytest.raises(AlreadyRunning):
        refresh(spark, str(source), warehouse.root)


def test_staging_layer_can_be_published_independently(spark, warehouse, folder_of):
    warehouse.adopt(folder_of(hospitals=[hospital(state="ny")]))
    assert (
        collect_values(publish.rebuild(warehouse, [publish.STAGING]), "layer")
        == ["staging"] * 5
    )
    assert collect_values(spark.sql("SELECT state FROM clean_hospitals")) == [("NY",)]
    assert not warehouse.mart(PATIENT_MART).version


def test_invalid_row_is_quarantined_once(warehouse, folder_of):
    invalid_row = feed_line(2, stay("A", los_days="long"))
    feed = [feed_line(1, stay("A", los_days=3)), invalid_row, invalid_row]
    read = folder_of(
        hospitals=[hospital()], patients=[patient()], admission_feed=feed
    ).read
    parent_keys = checks.get_parent_keys(ADMISSIONS, read)
    for _ in range(2):
        quarantine.upsert_valid_lines(
            warehouse, read(ADMISSIONS.feed), ADMISSIONS, parent_keys
        )
    assert collect_values(warehouse.read("admissions"), "los_days") == [3]
    quarantined_df = warehouse.quarantine("admissions").read()
    assert collect_values(quarantined_df, "los_days", "reasons") == [
        ("long", ["los_days: malformed"])
    ]


def test_patient_mart_update_rewrites_only_affected_rows(
    source, warehouse, load, folder_of
):
    patient_ids = ["idle", "giver", "taker", "ageless", "uncoded", "recoded"]
    stays = [
        stay(key, patient_id=key, hospital_id=None, los_days=1) for key in patient_ids
    ]
    diagnoses = [diagnosis("D", "uncoded")]
    warehouse.adopt(
        folder_of(
            patients=map(patient, patient_ids), admissions=stays, diagnoses=diagnoses
        )
    )
    incremental.update_patient_mart(warehouse)
    write_delivery(
        source,
        "2024-03-01",
        patients=[patient("ageless", age=None)],
        admissions=[stay("giver", patient_id="taker", hospital_id=None)],
        diagnoses=[diagnosis("D", "recoded")],
    )
    load()
    warehouse.stored("admissions").compact()
    for _ in range(2):
        incremental.update_patient_mart(warehouse)

    mart = warehouse.mart(PATIENT_MART)
    assert mart.version == 2
    assert set(collect_values(mart.changes_since(1), "patient_id")) == {
        None,
        *patient_ids,
    } - {"idle"}
    updated_rows = sorted(collect_values(mart.read()), key=str)
    assert updated_rows == sorted(
        collect_values(Marts(Staging(warehouse.read)).patients), key=str
    )
    assert {row[0] for row in updated_rows} == {
        None,
        "idle",
        "taker",
        "uncoded",
        "recoded",
    }
