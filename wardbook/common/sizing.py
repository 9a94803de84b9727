"""Helpers for choosing a query plan by input size and skew. These choices never affect results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.common.scratch import materialize

# Maximum number of hot keys to inline in the query plan. Larger sets are materialized as a table.
MAX_HOT_KEYS = 1_000

# Target input bytes and output rows per task for ``repartition_for_fanout``.
SPREAD_BYTES = 64 * 2**20
REPARTITION_ROWS = 2_000_000

# Expected number of sampled rows for a key that is right at the hot key threshold.
_EXPECTED_SAMPLE_HITS = 25


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def with_size_stats(agg_df: DataFrame) -> DataFrame:
    """Return ``agg_df`` with size statistics that Spark can use for join planning.

    Spark assumes that an aggregate of a large table is large, and corrects that only after
    shuffling the other side of the join. A materialized copy is broadcast up front if it is small.
    """
    return agg_df if is_broadcastable(agg_df) else materialize(agg_df)


def repartition_for_fanout(df: DataFrame, *key: str, growing_to: int = 0) -> DataFrame:
    """Repartition ``df`` before a step that may fan out, to ``growing_to`` rows if known.

    Adaptive execution would coalesce partitions based on their size before the fan-out, so the
    count is set explicitly from the input size and expected rows, with at least one per core.
    """
    spark = df.sparkSession
    input_bytes = _scanned_bytes(df)
    input_partitions = (
        spark._jconf.numShufflePartitions()
        if input_bytes is None
        else input_bytes // SPREAD_BYTES
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_partitions,
        growing_to // REPARTITION_ROWS,
    )
    return df.repartition(num_partitions, *key)


def _scanned_bytes(df: DataFrame) -> int | None:
    """Return the total size of the source tables, or None if any is unknown (e.g. over JDBC)."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return total if total < df.sparkSession._jconf.defaultSizeInBytes() else None


def hot_key_condition(df: DataFrame, key: str, max_rows: int) -> Column | None:
    """Return a non-null predicate for ``key`` values with about ``max_rows`` rows or more, if any.

    The predicate only routes rows between two equivalent strategies, so an estimate is enough.
    Values are matched by hash, which keeps IDs out of query plans and therefore out of Spark logs.
    """
    if is_broadcastable(df):
        return None
    hot_keys_df = _sample_hot_keys(df, [key], max_rows).select("hashed")
    hashes = [
        key_hash for (key_hash,) in hot_keys_df.orderBy("hashed").take(MAX_HOT_KEYS + 1)
    ]
    if not hashes:
        return None
    hot_hashes = hashes if len(hashes) <= MAX_HOT_KEYS else materialize(hot_keys_df)
    return F.isnotnull(key) & F.xxhash64(key).isin(hot_hashes)


def estimate_hot_key_pairs(df: DataFrame, key: Sequence[str], min_rows: int) -> int:
    """Estimate the number of row pairs that share a ``key`` with more than ``min_rows`` rows."""
    return int(
        _sample_hot_keys(df, key, min_rows).selectExpr("sum(size * size)").first()[0]
        or 0
    )


def _sample_hot_keys(df: DataFrame, key: Sequence[str], min_rows: int) -> DataFrame:
    """Find non-null hot keys by sampling. Return each ``hashed`` key and its estimated ``size``."""
    fraction = min(1.0, _EXPECTED_SAMPLE_HITS / min_rows)
    sample_df = df.select(*key).dropna().sample(fraction, seed=0)
    counts_df = sample_df.groupBy(F.xxhash64(*key).alias("hashed")).count()
    return counts_df.withColumn("size", F.col("count") / fraction).filter(
        F.col("size") > min_rows
    )
