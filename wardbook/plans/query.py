"""Shared helpers for the named queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.scratch import scratch_folder
from wardbook.operators import features
from wardbook.operators.cleaning import Staging
from wardbook.operators.marts import Marts
from wardbook.schema import TABLES
from wardbook.sources.folder import TableFolder
from wardbook.sources.warehouse import Warehouse, open_tables

Query = Callable[[SparkSession, str], DataFrame]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if dtype.startswith("decimal") else name
            for name, dtype in df.dtypes
        )
    )


def query(build: Query) -> Query:
    """Wrap ``build`` as a named query that casts decimals to doubles as its final step."""

    @wraps(build)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return cast_decimals_to_double(build(spark, data_dir))

    return wrapper


def get_staging(spark: SparkSession, data_dir: str) -> Staging:
    """Return the cleaned staging tables for ``data_dir``."""
    return Staging(open_tables(spark, data_dir).read)


def score_stays_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned admission in ``data_dir`` exactly once."""
    return features.admission_features(get_staging(spark, data_dir), count_once=True)


def get_marts(spark: SparkSession, data_dir: str) -> Marts:
    """Return the marts for ``data_dir``: published tables if up to date, otherwise lazy plans.

    For a lazy plan, Spark computes only what the query needs.
    """
    tables = open_tables(spark, data_dir)
    published = tables.current_marts() if isinstance(tables, Warehouse) else {}
    return Marts(Staging(tables.read), published=published)


def create_scratch_warehouse(
    folder: TableFolder, table_names: Iterable[str] = TABLES
) -> Warehouse:
    """Create a scratch warehouse seeded with the folder's tables."""
    warehouse = Warehouse(folder.spark, scratch_folder(folder.spark, "warehouse"))
    warehouse.adopt(folder, table_names)
    return warehouse
