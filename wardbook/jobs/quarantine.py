"""A permissive load that quarantines invalid lines and upserts the rest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardbook.common.scratch import materialize
from wardbook.operators import checks, upsert
from wardbook.schema import TableSpec
from wardbook.sources.warehouse import Warehouse


def upsert_valid_lines(
    warehouse: Warehouse,
    lines_df: DataFrame,
    spec: TableSpec,
    parent_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Upsert the valid lines, quarantine the rest, and return each key's ``source_line_id``.

    ``parent_keys`` holds the keys that lines may reference, from ``checks.get_parent_keys``. Both
    the target and quarantine tables are keyed, so loading the same lines is idempotent.
    """
    checked_df = materialize(checks.with_rejection_reasons(lines_df, spec, parent_keys))
    valid_df = checked_df.filter("reasons IS NULL")
    latest_df = materialize(
        upsert.get_latest_versions(upsert.cast_to_schema(valid_df, spec), spec)
    )
    with warehouse.writing():
        warehouse.quarantine(spec.name).upsert(
            checked_df.filter("reasons IS NOT NULL").distinct()
        )
        table = warehouse.stored(spec.name)
        table.upsert(upsert.build_upsert_rows(latest_df, table.lookup(latest_df), spec))
    return latest_df.selectExpr(spec.key, "line_id AS source_line_id")
