"""Export stored tables as CSV in the format the loader accepts."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardbook.common.files import Files
from wardbook.common.frames import create_small_df
from wardbook.functions import cells
from wardbook.schema import TEXT, TableSpec, struct
from wardbook.sources import csv_reading

RECORDS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that keeps whitespace and writes nulls and empty strings as empty fields."""
    return df.write.options(
        # Spark's defaults treat a backslash, and then a NUL, as an escape character.
        escape='"',
        charToEscapeQuoteEscaping='"',
        encoding="UTF-8",
        header=True,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    )


def export_table(df: DataFrame, spec: TableSpec, folder: str) -> None:
    """Export a stored table to ``folder``, skipping the write if the table is empty.

    Output goes to a temporary folder and is moved into place when complete. A previous export is
    archived under ``<folder>.replaced/``. If ``folder`` contains anything else, it is left
    untouched and ``FileExistsError`` is raised.
    """
    files = Files(df.sparkSession, folder)
    folder = folder.rstrip("/")
    if not all(
        name.startswith("part-") and name.endswith(".csv")
        for name in files.names(folder)
    ):
        raise FileExistsError(f"{folder} holds something other than an earlier export")
    if df.isEmpty():
        return
    temp_dir = f"{folder}.draft-{uuid4().hex}"
    csv_writer(
        df.selectExpr(*(f"{cells.format_value(f)} AS {f.name}" for f in spec.fields))
    ).csv(temp_dir)
    if files.exists(folder):
        files.move(folder, f"{folder}.replaced/{uuid4().hex}")
    files.move(temp_dir, folder)


def list_superseded_exports(spark: SparkSession, folder: str) -> list[str]:
    """List the archived exports of ``folder`` and temporary folders left by failed exports."""
    files = Files(spark, folder)
    parent, _, name = files.absolute(folder).rpartition("/")
    temp_dirs = [
        entry for entry in files.names(parent) if entry.startswith(f"{name}.draft-")
    ]
    archived_dirs = [
        f"{name}.replaced/{entry}" for entry in files.names(f"{parent}/{name}.replaced")
    ]
    return [f"{parent}/{entry}" for entry in [*temp_dirs, *archived_dirs]]


def read_export(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read an export as string columns, or return an empty DataFrame if it doesn't exist."""
    if not Files(spark, folder).exists(folder):
        return create_small_df(spark, [], struct(**dict.fromkeys(spec.columns, TEXT)))
    return csv_reading.read(spark, [folder], spec.columns).select(*spec.columns)
