"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tests import awkward, conditions, records
from wardbook import session
from wardbook.jobs import steps
from wardbook.operators import cleaning
from wardbook.sources import csv_reading
from wardbook.sources.folder import TableFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_session = session.start(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables, with about 10,000 stays."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, hot keys, extreme values and edge-case text."""
    return records.write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def folder_of(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory):
    """Return a ``TableFolder`` factory that takes rows by table name. Omitted tables are empty."""
    return lambda **tables: TableFolder(
        spark, records.write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def staging_of(folder_of):
    """Like ``folder_of``, but the factory returns the cleaned staging tables."""
    return lambda **tables: cleaning.Staging(folder_of(**tables).read)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Apply ``conditions.as_if_large`` for the duration of one test."""
    with conditions.as_if_large(spark):
        yield


@pytest.fixture(autouse=True)
def no_pause_between_retries(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(steps, "PAUSE_SECONDS", 0)


@pytest.fixture
def in_small_splits(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Lower the size thresholds so a CSV file of a few kilobytes is treated as large."""
    monkeypatch.setattr(csv_reading, "LARGE_FILE_BYTES", 1_000)
    with conditions.settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield


@pytest.fixture
def remote_folder(spark: SparkSession, tmp_path: Path) -> str:
    """Mount ``tmp_path`` with Hadoop ViewFs to simulate a remote file system such as HDFS."""
    mount_table = uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"
