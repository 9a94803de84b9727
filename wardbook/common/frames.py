"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Reads a table by name, e.g. ``spark.table`` or a function that reads over JDBC.
TableReader = Callable[[str], DataFrame]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_table_name(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table DataFrames, adding ``table_name`` as the first column."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in dfs.items()
    )
