"""Helpers for building small test tables and CSV deliveries. All records and names are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook.schema import LONG, RUN_LOG, RUN_LOG_SCHEMA, TABLES, TEXT, struct
from wardbook.sources.folder import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    RUN_LOG: RUN_LOG_SCHEMA,
    "admission_files": struct(file_id=LONG, file_name=TEXT, content=TEXT),
}

# Dates, timestamps and decimals may be passed as strings.
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def hospital(key: str = "H1", **columns) -> dict:
    return {
        "hospital_id": key,
        "hospital_name": f"Hospital {key}",
        "state": "MA",
        **columns,
    }


def patient(key: str = "P1", **columns) -> dict:
    return {"patient_id": key, "age": 30, **columns}


def stay(
    key: str, admitted: str = "2022-01-01", discharged: str | None = None, **columns
) -> dict:
    dates = {"admit_date": admitted, "discharge_date": discharged}
    return {
        "admission_id": key,
        "patient_id": "P1",
        "hospital_id": "H1",
        **dates,
        **columns,
    }


def diagnosis(
    key: str, admission_id: str | None, icd_code: str = "I10", **columns
) -> dict:
    return {
        "diagnosis_id": key,
        "admission_id": admission_id,
        "icd_code": icd_code,
        **columns,
    }


def cost(key: str, charges: str | None = "100", **columns) -> dict:
    defaults = {"drg_code": "470", "year": 2022}
    return {
        "cost_id": key,
        "hospital_id": "H1",
        **defaults,
        "avg_covered_charges": charges,
        **columns,
    }


def feed_line(line_id: int, record: dict, day: str = "2024-03-01") -> dict:
    """Convert a record to a feed row with string values, a line ID and a batch date."""
    fields = {
        name: None if value is None else str(value) for name, value in record.items()
    }
    return {"line_id": line_id, "batch_date": day, **fields}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = ALL_SCHEMAS[name]

    def parse_value(column: str, value: object) -> object:
        parser = _PARSERS.get(schema[column].dataType.typeName())
        return parser(str(value)) if parser and value is not None else value

    typed_rows = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table or feed. Missing columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), ALL_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table and feed to Parquet. Those not in ``tables`` are written empty."""
    assert set(tables) <= set(ALL_SCHEMAS)
    for name in ALL_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_delivery(source: Path, day: str, **tables: Sequence[dict]) -> None:
    """Write a day's five CSV files. Headers come from the rows, defaulting to all table columns."""
    (source / day).mkdir(parents=True)
    for name, spec in TABLES.items():
        rows = tables.get(name, [])
        header = (
            list(dict.fromkeys(column for row in rows for column in row))
            or spec.columns
        )
        with open(
            source / day / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, header)
            writer.writeheader()
            writer.writerows(rows)


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if exactly one column is requested.

    Decimals are converted to floats, and dates and timestamps to strings.
    """

    def to_primitive(value: object) -> object:
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    rows = [
        tuple(map(to_primitive, row)) for row in df.select(*columns or ["*"]).collect()
    ]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Return ``collect_values`` results indexed by the ``key`` column, which must be unique."""
    rows = collect_values(df, key, *columns)
    by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(by_key) == len(rows), f"{key} repeats in {rows}"
    return by_key
