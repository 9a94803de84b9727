"""Profile table columns without exposing their values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import create_small_df, union_all
from wardbook.schema import INTEGER, TEXT, struct


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and its exact row, null and distinct counts.

    Each table is scanned once. Counts are partially aggregated before the only large shuffle, which
    is keyed by value, so neither a frequent value nor a high-cardinality column causes skew.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        indexed_dtypes = list(enumerate(df.dtypes, start=len(column_metadata)))
        column_metadata += [
            (index, table_name, name, dtype) for index, (name, dtype) in indexed_dtypes
        ]
        stack_args = ", ".join(
            f"{index}, string(`{name}`)" for index, (name, _) in indexed_dtypes
        )
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(indexed_dtypes)}, {stack_args}) AS (number, value)"
            )
        )
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )
    metadata_schema = struct(
        number=INTEGER, model=TEXT, column_name=TEXT, data_type=TEXT
    )
    metadata_df = create_small_df(counts.sparkSession, column_metadata, metadata_schema)
    return metadata_df.join(counts, "number", "left").drop("number").fillna(0)
