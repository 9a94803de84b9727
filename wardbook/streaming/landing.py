"""Streaming sources for Parquet files that arrive in landing folders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.common.files import Files

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    df: DataFrame,
    folder: str,
    timestamp_col: str | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Write ``df`` to ``folder`` and stream it in about ``num_batches`` batches for a backfill.

    If ``timestamp_col`` is set, rows are split into time periods and written oldest period first.
    """
    spark = df.sparkSession
    if timestamp_col:
        _write_by_period(df, folder, timestamp_col, num_batches)
    else:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
    num_files = len(Files(spark, folder).names(folder))
    return read_file_stream(spark, folder, df.schema, max(1, num_files // num_batches))


def _write_by_period(
    df: DataFrame, folder: str, timestamp_col: str, num_periods: int
) -> None:
    day = F.unix_date(F.to_date(timestamp_col))
    min_day, max_day = (
        bound or 0 for bound in df.select(F.min(day), F.max(day)).first()
    )
    period = F.zeroifnull(
        F.floor((day - min_day) * num_periods / (max_day - min_day + 1))
    )
    for period_index in range(num_periods):
        df.filter(period == period_index).write.mode("append").parquet(folder)
