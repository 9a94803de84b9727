"""As-of join: match each row to the nearest earlier or later event with the same key.

Rows and events are unioned and matched with a window partitioned by key. This takes a single
shuffle and avoids generating row-event pairs. Rows of a hot key are spread across salt buckets,
and the key's events are deduplicated to one per day and replicated to every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common.sizing import with_size_stats, repartition_for_fanout

LANE_ROWS = 50_000


def with_nearest_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    *,
    later: bool,
    hot: Column | None,
    salt: str,
) -> DataFrame:
    """Add the nearest ``event_day`` and ``event`` strictly before ``day`` (after, if ``later``).

    ``events`` must have non-null ``key``, ``day`` and ``event`` columns. Same-day ties resolve to
    the lowest ``event``. ``hot`` is a condition from ``sizing.hot_key_condition``, and ``salt``
    names a column that distinguishes rows and is hashed to assign their salt buckets.
    """
    salt_cols = []
    if hot is not None:
        df, events = _salt_hot_keys(df, events, key, hot, salt)
        salt_cols = ["_lane"]
    # Within a day, rows sort first to exclude same-day events, and the lowest event sorts last.
    window = (
        Window.partitionBy(key, *salt_cols)
        .orderBy(F.desc("day") if later else F.asc("day"), F.desc_nulls_first("event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest_event_cols = {
        "event_day": F.last(
            F.expr("if(event IS NULL, NULL, day)"), ignorenulls=True
        ).over(window),
        "_nearest": F.last("event", ignorenulls=True).over(window),
    }
    return (
        df.unionByName(events, allowMissingColumns=True)
        .withColumns(nearest_event_cols)
        .filter("event IS NULL")
        .drop("event", *salt_cols)
        .withColumnRenamed("_nearest", "event")
    )


def _salt_hot_keys(
    df: DataFrame, events: DataFrame, key: str, hot: Column, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Add the salt bucket column ``_lane`` to both sides. It is null for keys that aren't hot."""
    bucket_count = F.expr(f"count(*) div {LANE_ROWS} + 1 AS _lanes")
    buckets_per_key = with_size_stats(df.filter(hot).groupBy(key).agg(bucket_count))
    salted_df = df.join(buckets_per_key, key, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(salt), "_lanes")
    )
    daily_events = (
        events.filter(hot).groupBy(key, "day").agg(F.min("event").alias("event"))
    )
    replicated_events = repartition_for_fanout(
        daily_events.join(buckets_per_key, key), key, "day"
    ).selectExpr(key, "day", "event", "explode(sequence(0, _lanes - 1)) AS _lane")
    return salted_df.drop("_lanes"), events.filter(~hot).unionByName(
        replicated_events, allowMissingColumns=True
    )
