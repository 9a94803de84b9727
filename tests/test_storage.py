"""Tests for atomic table commits, the writer lease, and scratch storage."""

import os
import time
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.records import collect_by_key, collect_values
from wardbook.common import scratch
from wardbook.common.frames import create_small_df
from wardbook.schema import LONG, TEXT, struct
from wardbook.sources import lock
from wardbook.sources import table as tables
from wardbook.sources.table import Table

SCHEMA = struct(key=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), ["key"], SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_df(spark, values.items(), SCHEMA)


def read_contents(table, version=None):
    return collect_by_key(table.read(version), "key", "value")


@pytest.mark.parametrize("changed_share", [0, 1e9], ids=["rewritten", "merged"])
def test_upserts_match_reference_dict(spark, tmp_path, monkeypatch, changed_share):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(tables, "MAX_CHANGED_SHARE", changed_share)
    table = Table(spark, str(tmp_path / "it's here"), ["key"], SCHEMA, null_keys=True)
    rng, expected = Random(5), {"untouched": 1, "a": 1, None: 1}
    table.replace(create_small_df(spark, expected.items(), SCHEMA))
    for _ in range(6):
        batch = {
            key: rng.randint(-3, 6) for key in rng.sample([None, "", "a", "b", "c"], 3)
        }
        version = table.version
        table.upsert(create_small_df(spark, batch.items(), SCHEMA), remove="value < 0")
        expected = {
            key: value for key, value in (expected | batch).items() if value >= 0
        }
        assert read_contents(table) == expected
        assert collect_by_key(table.changes_since(version), "key", "value") == batch


def test_large_initial_load_is_compacted_before_next_upsert(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGED_BYTES", 100)
    table.upsert(rows(a=1, b=1))
    draft = table.draft_upsert(
        table.lookup(rows(b=0)).selectExpr("key", "value + 1 AS value")
    )
    assert draft.buckets and len(draft.changes) == 1
    table.commit(draft)
    assert read_contents(table) == {"a": 1, "b": 2}


def test_lookup_prunes_buckets(table, rows, tmp_path):
    table.replace(rows(**{f"k{n}": n for n in range(50)}))
    table.compact()
    for file in (tmp_path / "data").glob("*/*_0000*.parquet"):
        if "k7" not in pq.read_table(file)["key"].to_pylist():
            # Deliberately corrupt the file so the lookup fails if it reads this bucket.
            file.write_bytes(b"not Parquet")
    assert collect_values(table.lookup(rows(k7=0))) == [("k7", 7)]


def test_appended_folders_are_compacted(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_APPENDED_FOLDERS", 3)
    table = Table(spark, str(tmp_path), schema=SCHEMA, partition_by="key")
    for n in range(7):
        draft = table.draft_append(rows(a=n, b=n))
        assert len(draft.base) <= 3
        table.commit(draft)
    assert sorted(collect_values(table.read())) == [
        (key, n) for key in "ab" for n in range(7)
    ]


def test_failed_and_uncommitted_writes_are_not_visible(spark, table, rows):
    table.upsert(rows(a=1))
    failing_df = spark.range(8).selectExpr(
        "string(id)", "if(id < 7, id, raise_error('full'))"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df.toDF("key", "value"))
    draft = table.draft_upsert(rows(b=2))
    assert read_contents(table) == {"a": 1}
    table.commit(draft)
    assert read_contents(table) == {"a": 1, "b": 2}


def test_reads_use_snapshot_isolation(table, rows):
    table.replace(rows(a=1), step=1, origin="test")
    snapshot_df = table.read()
    table.replace(rows(b=2), step=2)
    assert collect_values(snapshot_df) == [("a", 1)]
    assert read_contents(table, version=1) == {"a": 1}
    reopened = Table(table.spark, table.root, ["key"])
    assert (read_contents(reopened), reopened.notes) == (
        {"b": 2},
        {"step": 2, "origin": "test"},
    )
    assert len(table.unused_folders()) == 1


def test_commit_fails_after_concurrent_write(table, rows):
    draft = table.draft_upsert(rows(a=1))
    Table(table.spark, table.root, ["key"], SCHEMA).upsert(rows(b=2))
    with pytest.raises(FileExistsError):
        table.commit(draft)
    assert read_contents(table) == {"b": 2}


def test_lease_is_exclusive(spark, tmp_path):
    with lock.exclusive(spark, str(tmp_path), lease=2):
        time.sleep(2.5)
        with pytest.raises(lock.AlreadyRunning), lock.exclusive(
            spark, str(tmp_path), lease=2
        ):
            pass
    assert not list(tmp_path.iterdir())


def test_stale_lease_expires(spark, tmp_path):
    stale_lease_file = tmp_path / "000001"
    stale_lease_file.touch()
    os.utime(stale_lease_file, (0, time.time() - lock.LEASE_SECONDS - 1))
    with lock.exclusive(spark, str(tmp_path)):
        assert (tmp_path / "000002").exists()


def test_working_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark, rows):
    with scratch.working_folder(spark, "test") as folder:
        assert collect_values(scratch.materialize(rows(a=1), folder)) == [("a", 1)]
    assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(folder).parent.exists() and not Path(folder).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "test"
        )
