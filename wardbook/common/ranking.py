"""Exact ranks and order statistics that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardbook.common.joins import null_safe_join
from wardbook.common.scratch import materialize
from wardbook.common.sizing import with_size_stats

_HISTOGRAM_BINS = 4_096


def preceding_window(group_by: Sequence[str], order_by: Column | str) -> WindowSpec:
    """Return a window over the group's preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def range_partitioned_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, range partitioning large groups to number in parallel.

    Range boundaries are non-deterministic, so the partitions are materialized before being read
    twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offsets = (
        partitioned_df.groupBy(*group_by, "_slice")
        .count()
        .select(
            *group_by,
            "_slice",
            F.sum("count").over(preceding_window(group_by, "_slice")).alias("_offset"),
        )
        .filter("_offset IS NOT NULL")
    )
    partition_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    numbered_df = partitioned_df.withColumn(
        output_col, F.row_number().over(partition_window)
    )
    return (
        null_safe_join(
            numbered_df, with_size_stats(offsets), [*group_by, "_slice"], "left"
        )
        .withColumn(output_col, F.col(output_col) + F.zeroifnull("_offset"))
        .drop("_slice", "_offset")
    )


def rank_descending(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    crowded: bool,
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``. Ties share a rank, as in SQL ``RANK``.

    Set ``crowded`` if any group may be too large for a single window partition.
    """
    if not crowded:
        window = Window.partitionBy(*group_by).orderBy(F.desc(value_col))
        return df.withColumn(output_col, F.rank().over(window).cast("long"))
    # The hash is a tiebreaker that lets a long run of equal values be split across partitions.
    numbered_df = range_partitioned_row_number(
        df, group_by, [F.desc(value_col), F.xxhash64(*df.columns)], output_col
    )
    ranks = numbered_df.groupBy(*group_by, value_col).agg(
        F.min(output_col).alias(output_col)
    )
    return null_safe_join(
        numbered_df.drop(output_col), materialize(ranks), [*group_by, value_col]
    )


def top_share_threshold(df: DataFrame, value: Column, one_in: int) -> int | None:
    """Return the lowest integer ``value`` exceeded by less than ``1 / one_in`` of the values.

    Ignores nulls and returns None if there are no values. Each pass builds a fixed-size histogram
    and narrows to the bin containing the threshold, so 64-bit values need at most six passes.
    """
    values = df.select(value.cast("long").alias("value")).dropna()
    stats_exprs = ("count(*) AS size", "min(value) AS low", "max(value) AS high")
    count, low, high = values.selectExpr(*stats_exprs).first()
    target_rank = -(-count // one_in)
    while low != high:
        bin_width = (high - low) // _HISTOGRAM_BINS + 1
        bins = (
            values.filter(F.col("value").between(low, high))
            .groupBy(F.expr(f"value div {bin_width}"))
            .agg(*map(F.expr, stats_exprs))
            .collect()
        )
        for bin_stats in sorted(bins, key=lambda bin_stats: -bin_stats.high):
            if target_rank <= bin_stats.size:
                low, high = bin_stats.low, bin_stats.high
                break
            target_rank -= bin_stats.size
    return low
