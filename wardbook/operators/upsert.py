"""Cast and deduplicate raw feed records, and build the rows to upsert into a target table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.joins import semi_join
from wardbook.functions import cells
from wardbook.operators import checks
from wardbook.schema import TableSpec

# Time of day used for a batch's load timestamp. It is fixed rather than read from the clock so that
# reruns and late runs write identical rows.
LOAD_TIME = time(6, 0)

FEED_ORDER = ("batch_date", "line_id")


def cast_to_schema(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast raw columns to the types in ``spec``. Unparseable values become null."""
    cast_exprs = {
        field.name: f"{cells.value(field)} AS {field.name}" for field in spec.fields
    }
    return raw_df.selectExpr(*(cast_exprs.get(name, name) for name in raw_df.columns))


def cast_with_error_counts(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply ``cast_to_schema`` and count each row's unparseable values in ``bad_cells``."""
    error_flags = [
        f"int({flag})" for flag in map(cells.unreadable, spec.fields) if flag
    ]
    return cast_to_schema(
        raw_df.selectExpr("*", f"{' + '.join(error_flags) or 0} AS bad_cells"), spec
    )


def get_latest_versions(
    typed_df: DataFrame, spec: TableSpec, sort_cols: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Return the latest record per key, with the key's earliest batch date as ``first_batch_date``.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    latest_expr = F.expr(
        f"max(struct({', '.join([*sort_cols, *spec.columns[1:]])})) AS last"
    )
    latest = typed_df.groupBy(spec.key).agg(
        latest_expr, F.expr("min(batch_date) AS first_batch_date")
    )
    return latest.selectExpr(spec.key, "last.*", "first_batch_date")


def build_upsert_rows(
    updates: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Build the full post-upsert row for every key in ``updates``.

    For existing keys, the supplied columns are overwritten, even with nulls, and the rest are
    preserved. New keys get the declared defaults for columns missing from ``updates``.
    """
    supplied_cols = updates.columns
    insert_defaults = {
        field.name: "NULL" if field.default is None else str(field.default)
        for field in spec.fields
        if field.name not in supplied_cols
    }
    insert_defaults["loaded_at"] = (
        f"CAST(first_batch_date AS TIMESTAMP_NTZ) + INTERVAL '{LOAD_TIME}' HOUR TO SECOND"
    )
    insert_defaults["first_batch_date"] = "first_batch_date"
    existing = target.selectExpr(
        spec.key, f"struct({', '.join(insert_defaults)}) AS stored"
    )
    merge_exprs = {
        name: f"if(stored IS NULL, {default}, stored.{name}) AS {name}"
        for name, default in insert_defaults.items()
    }
    joined = updates.join(existing, spec.key, "left")
    return joined.selectExpr(*(merge_exprs.get(name, name) for name in target.columns))


def count_changes(raw_df: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Count new, changed, unchanged and undelivered keys, ignoring malformed rows in ``raw_df``."""
    typed_df = cast_to_schema(
        raw_df.filter(checks.has_valid_cells(spec, checks.FORMAT_RULES)), spec
    )
    value_struct = f"struct({', '.join(spec.columns[1:])})"
    updates = get_latest_versions(typed_df, spec).selectExpr(
        spec.key, f"{value_struct} AS delivered"
    )
    # Target rows that are absent from the feed only need counting, so exclude them from the join.
    matched = semi_join(target, raw_df, spec.key).selectExpr(
        spec.key, f"{value_struct} AS stored"
    )
    counts = updates.join(matched, spec.key, "left").selectExpr(
        "count_if(stored IS NULL) AS new",
        "count_if(delivered != stored) AS changed",
        "count_if(delivered = stored) AS unchanged",
    )
    undelivered_count = target.selectExpr("count(*)").scalar() - F.expr(
        "changed + unchanged"
    )
    return counts.withColumn("not_delivered", undelivered_count).unpivot(
        [], None, "change", "key_count"
    )
