"""Read and write bucketed Parquet folders, which can be joined on their key without a shuffle.

Spark stores bucketing metadata in the catalog, not in the files, so a folder is temporarily
registered as an external table to write it or plan a scan. Dropping the table leaves the files.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.common.scratch import DENSE_CODEC
from wardbook.common.sizing import is_broadcastable

# Maximum number of bucket files a task writes concurrently. Each one uses a few MB of memory.
MAX_OPEN_FILES = 100


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wardbook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _with_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``rows`` in an isolated session so that ``settings`` don't affect concurrent jobs."""
    spark = rows.sparkSession
    view_name = f"wardbook_{uuid4().hex}"
    isolated_session = spark.newSession()
    for conf_key, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(conf_key) or not conf_key.startswith("spark."):
            isolated_session.conf.set(conf_key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write(rows: DataFrame, folder: str, key: Sequence[str], buckets: int) -> None:
    """Write ``rows`` as bucketed Parquet to a new ``folder``, which must be an absolute path.

    Each task writes directly to one file per bucket, avoiding both a shuffle and a sort. The data
    is repartitioned by bucket first only if there would otherwise be too many files or tiny ones.
    """
    if buckets > MAX_OPEN_FILES or is_broadcastable(rows):
        rows = rows.repartition(buckets, *key)
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)}
    with _with_settings(rows, writer_conf) as rows, _temporary_table(
        rows.sparkSession
    ) as table_name:
        writer = rows.write.bucketBy(buckets, *key)
        writer.saveAsTable(table_name, "parquet", path=folder, compression=DENSE_CODEC)


def bucket_clause(key: Sequence[str], buckets: int) -> str:
    """Return the ``CLUSTERED BY`` DDL clause matching the layout produced by ``write``."""
    return f"CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS"


def align_to_buckets(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` to match the bucketing of ``other_df`` on ``key``, if it has any.

    Without this, a join shuffles the bucketed side when the other side has more partitions.
    """
    partitioning = (
        other_df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    match = re.fullmatch(
        rf"hashpartitioning\({re.escape(key)}#\w+, (\d+)\)", partitioning
    )
    return rows.repartition(int(match[1]), key) if match else rows


def get_bucket_ids(keys: DataFrame, buckets: int) -> list[int]:
    """Return the distinct IDs of the buckets that ``keys`` hash to."""
    return [
        bucket_id
        for (bucket_id,) in _compute_bucket_ids(keys, buckets).distinct().collect()
    ]


def max_bucket_size(keys: DataFrame, buckets: int) -> int:
    """Return the largest number of ``keys``, including duplicates, that hash to one bucket."""
    sizes = _compute_bucket_ids(keys, buckets).groupBy("number").count()
    return max((size for _, size in sizes.collect()), default=0)


def _compute_bucket_ids(keys: DataFrame, buckets: int) -> DataFrame:
    return keys.select(F.pmod(F.hash(*keys.columns), F.lit(buckets)).alias("number"))


def read(
    spark: SparkSession, definition: str, only: Collection[int] | None = None
) -> DataFrame:
    """Read the folder described by a table ``definition``, pruned to buckets ``only`` if given."""
    with _temporary_table(spark) as table_name:
        spark.sql(f"CREATE TABLE {table_name} {definition}")
        df = spark.table(table_name)
    if only is None:
        return df
    bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+\.", 1).cast(
        "int"
    )
    return df.filter(bucket_id.isin(list(only)))
