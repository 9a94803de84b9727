"""Tests that loads and mart builds avoid unnecessary shuffles. All records are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from tests import conditions
from tests.records import (
    cost,
    write_delivery,
    diagnosis,
    create_df,
    hospital,
    collect_by_key,
    feed_line,
    collect_values,
    patient,
    stay,
)
from tests.traffic import count_shuffled_rows
from wardbook.common import buckets
from wardbook.jobs import publish, verdicts
from wardbook.jobs.load import LoadStopped, load, reload
from wardbook.operators import checks, cleaning
from wardbook.operators.marts import Marts
from wardbook.plans import loads
from wardbook.schema import ADMISSIONS, COST_MART, DIAGNOSES
from wardbook.sources import csv_reading, deliveries
from wardbook.sources.folder import TableFolder
from wardbook.sources.table import Table
from wardbook.sources.warehouse import Warehouse

# More shuffle partitions than buckets, as on a cluster.
CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "6",
}

NUM_STAYS = 1_000
NUM_CODES = 100_000
NUM_LINES = 100_000


def diagnosis_heavy_tables():
    """Build a dataset dominated by stored diagnoses, with a few feed rows on two batch dates."""
    return {
        "hospitals": [hospital(f"H{n}") for n in range(100)],
        "patients": [patient(f"P{n}") for n in range(NUM_STAYS)],
        "admissions": [stay(f"A{n}", patient_id=f"P{n}") for n in range(NUM_STAYS)],
        "diagnoses": [
            diagnosis(f"D{n}", f"A{n % NUM_STAYS}") for n in range(NUM_CODES)
        ],
        "medicare_costs": [cost(f"C{n}") for n in range(1_000)],
        "admission_feed": [feed_line(1, stay("late"), "2024-03-02")],
        "diagnosis_feed": [
            feed_line(1, diagnosis("new", "A1")),
            feed_line(2, diagnosis("D0", "late"), "2024-03-02"),
        ],
    }


@pytest.fixture
def shuffled(spark, tmp_path_factory):
    with conditions.settings(spark, CLUSTER_CONF):
        yield lambda action: count_shuffled_rows(
            spark, tmp_path_factory.mktemp("events"), action
        )


@pytest.fixture
def tables(folder_of):
    return folder_of(**diagnosis_heavy_tables()).root


@pytest.fixture
def backlog(folder_of):
    """Write a dataset dominated by incoming diagnoses. One already exists and arrives twice."""
    feed = [
        feed_line(n, diagnosis(f"D{n}", f"A{n % NUM_STAYS}")) for n in range(NUM_LINES)
    ]
    feed.append(feed_line(NUM_LINES, diagnosis("D0", "late"), "2024-03-02"))
    existing = [diagnosis("D0", "A1", loaded_at="2023-01-01")]
    return folder_of(
        **diagnosis_heavy_tables() | {"diagnoses": existing, "diagnosis_feed": feed}
    ).root


@pytest.fixture
def numbers(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"])
    table.replace(spark.range(1_000).selectExpr("id", "0 AS value"))
    return table


@pytest.mark.parametrize(("open_files", "expected"), [(100, 0), (2, 1_000)])
def test_bucketing_shuffles_only_to_limit_open_files(
    spark, numbers, shuffled, monkeypatch, open_files, expected
):
    monkeypatch.setattr(buckets, "MAX_OPEN_FILES", open_files)
    original_conf = spark.conf.getAll
    assert shuffled(numbers.compact) == (expected, None)
    assert sorted(collect_values(numbers.lookup(spark.range(2_000)), "id")) == list(
        range(1_000)
    )
    assert spark.conf.getAll == original_conf


def test_lookup_shuffles_only_keys_for_any_version(spark, numbers, shuffled):
    numbers.upsert(spark.range(1).selectExpr("id", "1 AS value"))
    for version, value in ((None, 1), (1, 0)):
        num_shuffled, actual = shuffled(
            lambda: collect_values(numbers.lookup(spark.range(2), version))
        )
        assert num_shuffled < 50 and sorted(actual) == [(0, value), (1, 0)]


def test_time_travel_lookup_ignores_newer_buckets(spark, numbers):
    numbers.replace(spark.range(1).selectExpr("id", "1 AS value"))
    numbers.compact()
    assert collect_values(numbers.lookup(spark.range(1), 1)) == [(0, 0)]


def test_patient_mart_aggregation_reuses_history_partitioning(
    staging_of, shuffled, monkeypatch
):
    # Pin the default regardless of earlier tests: hot patient keys use a different query plan.
    monkeypatch.setattr(cleaning, "MAX_PATIENT_STAYS", 5_000)
    matched_stays = [
        stay(f"A{n}", primary_diagnosis_code=f"C{n:04}") for n in range(NUM_STAYS)
    ]
    # One stay has a null patient_id and an admission_id that collides with the patient's ID.
    unmatched_stays = [
        stay("P1", patient_id=None, primary_diagnosis_code="Z"),
        stay("B", patient_id="unknown", primary_diagnosis_code="Z"),
        stay("C", patient_id="unknown", primary_diagnosis_code="A"),
    ]
    marts = Marts(
        staging_of(patients=[patient()], admissions=matched_stays + unmatched_stays)
    )
    columns = ("patient_id", "total_admissions", "most_common_diagnosis", "age")
    num_shuffled, actual = shuffled(lambda: collect_by_key(marts.patients, *columns))
    assert actual == {"P1": (NUM_STAYS * NUM_STAYS, "C0000", 30), None: (3, "Z", None)}
    assert num_shuffled < 1.1 * NUM_STAYS


def test_incremental_mart_update_shuffles_diagnoses_only_for_counts(
    spark, tables, shuffled
):
    columns = ("patient_id", "max_comorbidity_count")
    num_shuffled, actual = shuffled(
        lambda: collect_by_key(loads.patient_mart_incremental(spark, tables), *columns)
    )
    assert actual == {f"P{n}": 100 for n in range(NUM_STAYS)} | {"P0": 99, "P1": 101}
    assert num_shuffled < 1.5 * NUM_CODES


def test_mart_write_partitions_by_year_without_shuffle(spark, tmp_path, shuffled):
    mart = Warehouse(spark, str(tmp_path)).mart(COST_MART)
    df = spark.range(10).selectExpr("id", "2021 + id % 2 AS year")
    assert shuffled(lambda: mart.replace(df)) == (0, None)
    assert sorted(folder.name for folder in tmp_path.rglob("year=*")) == [
        "year=2021",
        "year=2022",
    ]
    assert collect_by_key(mart.read(), "id", "year") == {
        n: 2021 + n % 2 for n in range(10)
    }


@pytest.mark.parametrize("large_from", [1, 2**20], ids=["in pieces", "whole"])
def test_feed_replay_writes_small_gzipped_part_files(
    spark, tmp_path, monkeypatch, large_from
):
    monkeypatch.setattr(deliveries, "LINES_PER_PART", 4)
    monkeypatch.setattr(csv_reading, "LARGE_FILE_BYTES", large_from)
    descriptions = {n: f'µ "{n}",\r\nnext\nline' for n in range(10)}
    rows = [
        feed_line(n, diagnosis(f"D{n}", "A1", icd_description=text))
        for n, text in descriptions.items()
    ]
    feed_df = create_df(spark, DIAGNOSES.feed, rows).coalesce(1)
    source = deliveries.replay_feeds(spark, {DIAGNOSES: feed_df}, str(tmp_path))
    assert len(list(tmp_path.rglob("part-*.csv.gz"))) == 3
    result_df = (
        source.batches(DIAGNOSES, *source.days).lines(spark).filter("NOT odd_header")
    )
    assert collect_by_key(result_df, "line_id", "icd_description") == descriptions


def test_stays_cache_is_materialized_before_marts_are_read(
    spark, folder_of, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(folder_of(admissions=[stay("A1")]))
    original_read, cache_loaded_flags = Marts.read, []

    def spy_read(marts, name):
        plan = marts.stays.select("*")._jdf.queryExecution().optimizedPlan()
        cache_loaded_flags.append(plan.cacheBuilder().isCachedColumnBuffersLoaded())
        return original_read(marts, name)

    monkeypatch.setattr(Marts, "read", spy_read)
    publish.publish_marts(warehouse)
    assert cache_loaded_flags == [True] * 3


def test_publish_does_not_shuffle_stored_diagnoses(spark, tables, shuffled):
    columns = ("object_name", "rows_published", "rows_after_load", "rows_after_rebuild")
    num_shuffled, actual = shuffled(
        lambda: collect_by_key(loads.publish_catalog(spark, tables), *columns)
    )
    assert actual["staging.stg_diagnoses"] == (NUM_CODES, NUM_CODES + 1, NUM_CODES + 1)
    assert num_shuffled < NUM_CODES / 2


def test_reload_does_not_shuffle_stored_diagnoses(spark, tables, tmp_path, shuffled):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(TableFolder(spark, tables))

    def load_and_correct():
        for job, code in ((load, "I10"), (reload, "E11")):
            write_delivery(
                tmp_path / code, "2024-03-01", diagnoses=[diagnosis("D0", "A1", code)]
            )
            job(warehouse, deliveries.Deliveries.under(spark, str(tmp_path / code)))
        return collect_by_key(
            warehouse.read("diagnoses").groupBy("icd_code").count(), "icd_code", "count"
        )

    num_shuffled, actual = shuffled(load_and_correct)
    assert actual == {"I10": NUM_CODES - 1, "E11": 1}
    assert num_shuffled < NUM_CODES / 100


def test_restart_does_not_shuffle_stored_diagnoses(spark, tables, shuffled):
    num_shuffled, actual = shuffled(
        lambda: collect_values(
            loads.refresh_after_stop(spark, tables), "total_admissions"
        )
    )
    # The late-arriving stay has the same patient and date as another, so both are counted twice.
    assert actual == [NUM_STAYS + 3]
    assert num_shuffled < NUM_CODES / 2


def test_refresh_does_not_shuffle_stored_diagnoses(spark, tables, shuffled):
    num_shuffled, actual = shuffled(
        lambda: collect_values(loads.daily_refresh(spark, tables), "stage", "passed")
    )
    assert set(actual) == {(stage, True) for stage in ("load", "gate", "build", "test")}
    assert num_shuffled < NUM_CODES / 2


def test_restatement_does_not_shuffle_stored_diagnoses(spark, tables, shuffled):
    columns = ("change", "admissions_before", "admissions_after")
    num_shuffled, actual = shuffled(
        lambda: collect_values(loads.readmission_restatement(spark, tables), *columns)
    )
    assert actual == [("restated", NUM_STAYS, NUM_STAYS + 3)]
    assert num_shuffled < NUM_CODES / 2


def test_load_does_not_shuffle_stored_diagnoses(spark, tables, shuffled):
    columns = ("diagnosis_id", "admission_id")
    num_shuffled, actual = shuffled(
        lambda: collect_by_key(loads.load_diagnoses(spark, tables), *columns)
    )
    assert actual == {f"D{n}": f"A{n % NUM_STAYS}" for n in range(NUM_CODES)} | {
        "D0": "late",
        "new": "A1",
    }
    assert num_shuffled < NUM_CODES / 100


def test_foreign_key_validation_shuffles_only_keys(spark, folder_of, shuffled):
    edge_cases = [
        ("late", "2024-03-01"),
        ("late", "2024-03-02"),
        ("never", "2024-03-02"),
    ]
    edge_cases += [("", "2024-03-01"), (None, "2024-03-01")]
    references = edge_cases + [(f"A{n % 10}", "2024-03-01") for n in range(NUM_LINES)]
    read = folder_of(
        admissions=[stay(f"A{n}") for n in range(20 * NUM_STAYS)],
        admission_feed=[
            feed_line(n, stay(key), "2024-03-02")
            for n, key in enumerate(["late", "A1"])
        ],
        diagnosis_feed=[
            feed_line(n, diagnosis(f"D{n}", key), day)
            for n, (key, day) in enumerate(references)
        ],
    ).read

    def validate_feed():
        parent_keys = checks.get_parent_keys(DIAGNOSES, stored=read, feeds=read)
        validated_df = checks.with_rejection_reasons(
            read(DIAGNOSES.feed), DIAGNOSES, parent_keys
        )
        return collect_by_key(validated_df, "line_id", "reasons")

    # This threshold allows broadcasting a few keys, but not the full set of admission keys.
    with conditions.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4096"}):
        num_shuffled, actual = shuffled(validate_feed)
    expected_reasons = ["admission_id: unknown_reference"]
    assert actual == dict.fromkeys(range(len(references))) | {
        0: expected_reasons,
        2: expected_reasons,
    }
    assert num_shuffled < NUM_LINES / 2


@pytest.mark.parametrize(("hot_rows", "in_buckets"), [(1, True), (600, False)])
def test_grouping_staged_rows_avoids_shuffle_unless_bucket_is_oversized(
    spark, numbers, shuffled, tmp_path_factory, monkeypatch, hot_rows, in_buckets
):
    monkeypatch.setattr("wardbook.sources.table.MAX_STAGED_BUCKET_ROWS", 500)
    numbers.compact()
    df = spark.range(1_000).selectExpr(f"if(id < {hot_rows}, NULL, id) AS id")
    staged_df = numbers.stage(df, str(tmp_path_factory.mktemp("staged")))
    num_shuffled, actual = shuffled(
        lambda: collect_by_key(staged_df.groupBy("id").count(), "id", "count")
    )
    assert actual == {None: hot_rows} | dict.fromkeys(range(hot_rows, 1_000), 1)
    assert (num_shuffled == 0) == in_buckets
    assert sorted(collect_values(numbers.lookup(staged_df), "id")) == list(
        range(hot_rows, 1_000)
    )


def test_reload_does_not_shuffle_incoming_rows(spark, backlog, tmp_path, shuffled):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(TableFolder(spark, backlog))

    def load_and_correct():
        for job, code, num_rows in ((load, "I10", 1), (reload, "E11", NUM_LINES)):
            rows = [diagnosis(f"D{n}", "A1", code) for n in range(num_rows)]
            write_delivery(tmp_path / code, "2024-03-01", diagnoses=rows)
            job(
                warehouse,
                deliveries.Deliveries.under(spark, str(tmp_path / code)),
                [DIAGNOSES],
            )

    num_shuffled, _ = shuffled(load_and_correct)
    assert collect_values(warehouse.read("diagnoses").groupBy("icd_code").count()) == [
        ("E11", NUM_LINES)
    ]
    assert num_shuffled < NUM_LINES / 10


def test_restart_does_not_shuffle_incoming_rows(spark, backlog, tmp_path, shuffled):
    folder = TableFolder(spark, backlog)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.adopt(folder)
    feeds = {spec: folder.read(spec.feed) for spec in (ADMISSIONS, DIAGNOSES)}
    source = deliveries.replay_feeds(spark, feeds, str(tmp_path))

    def stop_and_restart():
        with pytest.raises(LoadStopped):
            load(
                warehouse,
                source,
                feeds,
                stop_before=lambda name: name == DIAGNOSES.name,
            )
        load(Warehouse(spark, warehouse.root), source, feeds)

    num_shuffled, _ = shuffled(stop_and_restart)
    actual = collect_by_key(warehouse.read("diagnoses"), "diagnosis_id", "admission_id")
    assert actual == {f"D{n}": f"A{n % NUM_STAYS}" for n in range(NUM_LINES)} | {
        "D0": "late"
    }
    assert num_shuffled < NUM_LINES / 2


def test_refresh_shuffles_incoming_diagnoses_only_on_read(spark, backlog, shuffled):
    num_shuffled, actual = shuffled(
        lambda: collect_values(loads.daily_refresh(spark, backlog))
    )
    assert {
        ("load", "diagnoses", NUM_LINES + 1, True),
        ("gate", "diagnoses", NUM_LINES, True),
    } < set(actual)
    assert [passed for stage, *_, passed in actual if stage == "test"] == [True] * 8
    # Incoming keys are joined to stored keys once for the quality gate and once for the marts.
    assert num_shuffled < 3 * NUM_LINES


def test_restatement_shuffles_incoming_diagnoses_only_on_read(spark, backlog, shuffled):
    columns = ("change", "admissions_before", "admissions_after")
    num_shuffled, actual = shuffled(
        lambda: collect_values(loads.readmission_restatement(spark, backlog), *columns)
    )
    assert actual == [("restated", NUM_STAYS, NUM_STAYS + 3)]
    assert num_shuffled < 2 * NUM_LINES


def test_load_does_not_shuffle_incoming_diagnoses(spark, backlog, shuffled):
    num_shuffled, loaded_df = shuffled(lambda: loads.load_diagnoses(spark, backlog))
    new_rows = {
        f"D{n}": (f"A{n % NUM_STAYS}", "2024-03-01 06:00:00") for n in range(NUM_LINES)
    }
    actual = collect_by_key(loaded_df, "diagnosis_id", "admission_id", "loaded_at")
    assert actual == new_rows | {"D0": ("late", "2023-01-01 00:00:00")}
    assert num_shuffled < NUM_LINES / 2


@pytest.mark.parametrize("null_keys", [False, True])
def test_read_after_multiple_upserts_does_not_shuffle(
    spark, remote_folder, shuffled, null_keys
):
    table = Table(spark, remote_folder, ["id"], null_keys=null_keys)
    table.replace(spark.range(100).selectExpr("id", "0 AS value"))
    table.upsert(spark.range(50, 150).selectExpr("id", "1 AS value"))
    table.upsert(spark.range(0).selectExpr("id", "2 AS value"))
    table.upsert(
        spark.range(90, 130).selectExpr("id", "3 AS value"), remove="id >= 110"
    )
    num_shuffled, actual = shuffled(lambda: collect_values(table.read()))
    expected_ranges = [(0, 50, 0), (50, 90, 1), (90, 110, 3), (130, 150, 1)]
    assert sorted(actual) == [
        (n, value) for start, end, value in expected_ranges for n in range(start, end)
    ]
    assert num_shuffled == 0


def test_oversized_change_set_falls_back_to_unbucketed_scan(
    spark, numbers, shuffled, monkeypatch
):
    monkeypatch.setattr("wardbook.sources.table.MAX_STAGED_BUCKET_ROWS", 100)
    numbers.upsert(spark.range(500, 2_000).selectExpr("id", "1 AS value"))
    num_shuffled, actual = shuffled(lambda: collect_values(numbers.read()))
    assert sorted(actual) == [(n, int(n >= 500)) for n in range(2_000)]
    assert num_shuffled == 1_500


def test_upsert_supports_unbucketed_change_sets(spark, numbers, shuffled):
    draft = numbers.draft_upsert(spark.range(30).selectExpr("id", "1 AS value"))
    numbers.commit(replace(draft, changes_in_buckets=None))
    numbers.upsert(spark.range(20).selectExpr("id", "2 AS value"))
    _, actual = shuffled(lambda: collect_values(numbers.read()))
    assert sorted(actual) == [(n, (n < 30) + (n < 20)) for n in range(1_000)]


@pytest.mark.parametrize("upserts", [0, 1, 2])
def test_diagnosis_join_does_not_shuffle_stored_stays(
    spark, folder_of, tmp_path, shuffled, monkeypatch, upserts
):
    # Pin the default regardless of earlier tests: hot patient keys use a different query plan.
    monkeypatch.setattr(cleaning, "MAX_PATIENT_STAYS", 5_000)
    stays = [stay(f"A{n}", los_days=n) for n in range(NUM_STAYS)]
    diagnoses = [diagnosis(f"D{n}", f"A{n % 2}") for n in range(5)]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(
        folder_of(patients=[patient()], admissions=stays, diagnoses=diagnoses)
    )
    table = warehouse.stored("admissions")
    table.compact()
    for _ in range(upserts):
        table.upsert(table.read().filter("los_days % 2 = 1"))
    scored_df = Marts(cleaning.Staging(warehouse.read)).stays
    num_shuffled, actual = shuffled(
        lambda: collect_values(scored_df, "los_days", "comorbidity_count")
    )
    assert sorted(actual) == [(0, 3), (1, 2), *((n, 0) for n in range(2, NUM_STAYS))]
    # Stays are shuffled only once, to compute patient history.
    assert num_shuffled < 1.1 * NUM_STAYS


def test_foreign_key_lookup_avoids_extra_shuffle(spark, folder_of, tmp_path, shuffled):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.adopt(
        folder_of(admissions=[stay(f"A{n}") for n in range(0, NUM_STAYS, 3)])
    )
    for offset in (1, 2):
        batch = folder_of(
            admissions=[stay(f"A{n}") for n in range(offset, NUM_STAYS, 3)]
        )
        batch_date_expr = f"DATE '2024-03-0{offset}' AS first_batch_date"
        warehouse.stored("admissions").upsert(
            batch.read("admissions").selectExpr("*", batch_date_expr)
        )
    # Lines 1 and 2 arrive on the first batch date, before the stay that line 2 references.
    feed_df = spark.range(NUM_STAYS + 5).selectExpr(
        "id AS line_id",
        "concat('A', id) AS admission_id",
        "if(id IN (1, 2), DATE '2024-03-01', DATE '2024-03-02') AS batch_date",
        "string(NULL) AS reason",
        "0 AS digest",
    )
    batch_dates = [date(2024, 3, 1), date(2024, 3, 2)]
    staged = {"diagnoses": feed_df}
    num_shuffled, findings = shuffled(
        lambda: verdicts.collect_findings(warehouse, staged, batch_dates, DIAGNOSES)
    )
    violations = {
        (finding.day, finding.lines, finding.first_line)
        for finding in findings
        if finding.reason
    }
    assert violations == {(batch_dates[0], 1, 2), (batch_dates[1], 5, NUM_STAYS)}
    # One shuffle to count references per key, and one to co-partition the counts with the buckets.
    assert num_shuffled < 2.1 * NUM_STAYS
