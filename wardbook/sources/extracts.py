"""Unpack and read CSV extracts from multiple senders, where headers may differ between files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from wardbook.common.files import Files
from wardbook.common.sizing import repartition_for_fanout
from wardbook.sources import csv_reading

# Captures the ``file_id`` from the path of an unpacked file.
FILE_ID_PATTERN = r".*/file_id=(-?\d+)"


def unpack(archive_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as a file in the new ``folder``; see ``FILE_ID_PATTERN``."""
    contents_df = repartition_for_fanout(
        archive_df.select("file_id", "content"), "file_id"
    )
    scheme, _, local_path = (
        Files(archive_df.sparkSession, folder).absolute(folder).partition(":")
    )
    if scheme != "file":
        contents_df.write.partitionBy("file_id").text(folder)
        return
    marker = Path(local_path, f"_shared-{uuid4().hex}")

    # Write directly: on a mounted file system, Hadoop forks a process per file and folder created.
    def write_partition(rows: Iterator[Row]) -> None:
        if not marker.exists():
            raise FileNotFoundError(
                f"{local_path} is not on a mount that the executors share"
            )
        for file_id, content in rows:
            temp_path = Path(local_path, f"_draft-{uuid4().hex}")
            temp_path.write_bytes(content.encode())
            temp_path.rename(temp_path.with_name(f"file_id={file_id}.csv"))

    marker.parent.mkdir(parents=True)
    marker.touch()
    contents_df.foreachPartition(write_partition)


def scan(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read all files under ``folder``, returning ``source_file`` and ``columns`` as strings."""
    return csv_reading.read(spark, [folder], columns).select("source_file", *columns)
