"""Data quality checks on raw feed lines, run before loading while all cells are still strings.

Each line has a ``line_id``, a ``batch_date`` and one cell per field. Checks return *violations*:
rows of ``line_id``, ``column_name``, ``batch_date``, ``problem`` and the cell's raw ``value``. A
*rejection reason* summarises a violation, such as ``age: out_of_range``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import TableReader
from wardbook.common.sizing import is_broadcastable, with_size_stats
from wardbook.functions import cells
from wardbook.schema import Field, TableSpec

Rule = Callable[[Field], str | None]
FORMAT_RULES: tuple[Rule, ...] = (cells.missing, cells.misfit)
CELL_RULES: tuple[Rule, ...] = (*FORMAT_RULES, cells.disallowed)

UNKNOWN_REFERENCE = "unknown_reference"


def _violation_exprs(spec: TableSpec, rules: Sequence[Rule]) -> list[tuple[str, str]]:
    rule_exprs = ((field.name, rule(field)) for field in spec.fields for rule in rules)
    return [(name, expr) for name, expr in rule_exprs if expr]


def _cell_reason_exprs(spec: TableSpec) -> list[str]:
    return [
        f"'{name}: ' || {expr}" for name, expr in _violation_exprs(spec, CELL_RULES)
    ]


def has_valid_cells(spec: TableSpec, rules: Sequence[Rule] = CELL_RULES) -> Column:
    """Return a predicate that is true when every cell in the line passes all rules."""
    violations_sql = ", ".join(expr for _, expr in _violation_exprs(spec, rules))
    return F.expr(f"coalesce({violations_sql}) IS NULL")


def first_rejection_reason(spec: TableSpec) -> Column:
    """Return the rejection reason for the line's leftmost invalid cell, or null if all are valid."""
    return F.expr(f"coalesce({', '.join(_cell_reason_exprs(spec))})")


def find_cell_violations(
    lines: DataFrame, spec: TableSpec, rules: Sequence[Rule] = CELL_RULES
) -> DataFrame:
    """Return one violation per cell and failed rule, using a single scan."""
    stack_args = [
        f"'{name}', {expr}, {name}" for name, expr in _violation_exprs(spec, rules)
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, problem, value)"
    return (
        lines.filter(~has_valid_cells(spec, rules))
        .selectExpr("line_id", "batch_date", stack_expr)
        .filter("problem IS NOT NULL")
        .selectExpr("line_id", "column_name", "batch_date", "problem", "value")
    )


def get_parent_keys(
    spec: TableSpec, stored: TableReader, feeds: TableReader | None = None
) -> dict[str, DataFrame]:
    """Return each parent table's valid keys as ``known_key`` and ``known_from`` columns.

    Stored keys are valid for any batch date and have a null ``known_from``. If ``feeds`` is given,
    incoming keys are also included, each valid from its earliest batch date.
    """
    parent_keys = {}
    for parent in spec.parents:
        key_expr = f"{parent.key} AS known_key"
        keys = stored(parent.name).selectExpr(key_expr, "date(NULL) AS known_from")
        if feeds:
            known_from_expr = (
                "if(bool_or(known_from IS NULL), NULL, min(known_from)) AS known_from"
            )
            incoming_keys = feeds(parent.feed).selectExpr(
                key_expr, "batch_date AS known_from"
            )
            keys = (
                keys.union(incoming_keys)
                .groupBy("known_key")
                .agg(F.expr(known_from_expr))
            )
        parent_keys[parent.name] = keys
    return parent_keys


def as_of_join_condition(field: Field) -> Column:
    """Return the condition that joins ``field`` to a ``known_key`` valid as of the batch date."""
    return F.expr(
        f"{field.name} = known_key AND coalesce(known_from <= batch_date, true)"
    )


def _flag_unknown_references(
    lines: DataFrame, field: Field, parent_keys: DataFrame
) -> DataFrame:
    """Add ``_unknown``, true if a non-empty ``field`` has no parent key as of the batch date.

    If neither side can be broadcast, only the keys are shuffled. The lines are then joined to the
    late-arriving or missing keys, which avoids shuffling the lines as long as that set is small.
    """
    key = field.name
    is_non_empty = cells.is_non_empty(field)
    if is_broadcastable(parent_keys) or is_broadcastable(lines):
        joined = lines.join(parent_keys, as_of_join_condition(field), "left")
        is_unknown = f"{is_non_empty} AND known_key IS NULL"
    else:
        referenced_keys = (
            lines.filter(is_non_empty)
            .groupBy(key)
            .agg(F.expr("min(batch_date) AS first_use"))
        )
        late_or_missing_keys = (
            referenced_keys.join(parent_keys, F.expr(f"{key} = known_key"), "left")
            .filter("known_key IS NULL OR known_from > first_use")
            .selectExpr(f"{key} AS late_key", "known_from")
        )
        join_condition = (
            f"{key} = late_key AND (known_from IS NULL OR known_from > batch_date)"
        )
        joined = lines.join(
            with_size_stats(late_or_missing_keys), F.expr(join_condition), "left"
        )
        is_unknown = "late_key IS NOT NULL"
    return joined.select(*lines.columns, F.expr(f"{is_unknown} AS _unknown"))


def find_unknown_references(
    lines: DataFrame, field: Field, parent_keys: DataFrame
) -> DataFrame:
    """Return one violation per line whose non-empty ``field`` has no parent as of its batch date."""
    return (
        _flag_unknown_references(lines, field, parent_keys)
        .filter("_unknown")
        .selectExpr(
            "line_id",
            f"'{field.name}' AS column_name",
            "batch_date",
            f"'{UNKNOWN_REFERENCE}' AS problem",
            f"{field.name} AS value",
        )
    )


def with_rejection_reasons(
    lines: DataFrame, spec: TableSpec, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reasons`` array of rejection reasons, which is null for valid lines.

    ``parent_keys`` is the output of ``get_parent_keys``.
    """
    lines = lines.selectExpr(
        "*", f"concat_ws(';', {', '.join(_cell_reason_exprs(spec))}) AS reasons"
    )
    for field in spec.references:
        append_reason_expr = (
            f"if(_unknown, reasons || ';{field.name}: {UNKNOWN_REFERENCE}', reasons)"
        )
        lines = (
            _flag_unknown_references(lines, field, parent_keys[field.parent])
            .withColumn("reasons", F.expr(append_reason_expr))
            .drop("_unknown")
        )
    reasons_array_expr = (
        "if(reasons = '', NULL, split(trim(LEADING ';' FROM reasons), ';'))"
    )
    return lines.withColumn("reasons", F.expr(reasons_array_expr))


def find_duplicate_keys(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Return keys duplicated within a batch, with counts of their lines and distinct versions."""
    field_columns = [
        F.expr(f"{cells.text(field)} AS {field.name}") for field in spec.fields
    ]
    return (
        lines.filter(cells.is_non_empty(spec.fields[0]))
        .groupBy("batch_date", *field_columns)
        .agg(F.expr("count(DISTINCT line_id) AS lines"), F.expr("max(line_id) AS last"))
        .groupBy("batch_date", F.expr(f"{spec.key} AS key_value"))
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count(*) AS versions"),
            F.expr("max(last) AS last_line_id"),
        )
        .filter("line_count > 1")
    )
