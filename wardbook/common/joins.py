"""Join helpers shared by several operators.

None of them forces a broadcast. Spark broadcasts a side whose size is below its threshold.
Otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed partitions. AQE
can split only the preserved side, and only if the other side isn't the direct output of an
aggregation on the join key; ``sizing.with_size_stats`` ensures that it isn't.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.sizing import is_broadcastable


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup_df``. Unmatched rows get nulls in the lookup columns and in ``key``."""
    flagged_lookup_df = lookup_df.selectExpr("*", "true AS _matched")
    joined_df = df.join(flagged_lookup_df, key, "left")
    return joined_df.withColumn(key, F.expr(f"if(_matched, `{key}`, NULL)")).drop(
        "_matched"
    )


def select_join_keys(df: DataFrame, *key: str) -> DataFrame:
    """Select the join keys for the right side of a semi join.

    If too large to broadcast, they are deduplicated first so that hot keys don't skew the shuffle.
    """
    keys_df = df.selectExpr(*key)
    return keys_df if is_broadcastable(keys_df) else keys_df.distinct()


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` exists in ``right``."""
    return left.join(select_join_keys(right, key), key, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())
