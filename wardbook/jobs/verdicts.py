"""Decide which batches a load accepts, rejects or skips.

A foreign key's validity can depend on whether the batch containing its parent key was accepted.
To keep each table's checks independent, Spark aggregates the rows into *findings*: counts per
day, reason, and set of days on which the missing key was delivered. The set of days is a bitmask,
so n days produce fewer than 2^(n+1) findings per reason, regardless of the row count. Batch
outcomes are then derived from the findings alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import union_all
from wardbook.jobs.history import Outcome, Status
from wardbook.operators import checks
from wardbook.schema import Field, TableSpec
from wardbook.sources.warehouse import Warehouse


class Finding(NamedTuple):
    """The count of a day's ``lines`` with the same failure ``reason`` (None if values are valid).

    An unknown reference is resolved by any accepted ``parent`` batch in the ``mended_by`` day mask.
    """

    day: date
    reason: str | None
    parent: str | None
    mended_by: int
    lines: int
    first_line: int | None
    digest: int = 0


def collect_findings(
    warehouse: Warehouse,
    staged_dfs: Mapping[str, DataFrame],
    days: Sequence[date],
    spec: TableSpec,
    *,
    reloading: bool = False,
) -> list[Finding]:
    """Collect one table's findings. ``staged_dfs`` holds each table's typed rows with ``reason``.

    When ``reloading``, a row may also reference stored keys that arrived after its batch date.
    """
    row_findings_df = staged_dfs[spec.name].selectExpr(
        "batch_date",
        "reason",
        "string(NULL) AS parent",
        "0 AS mended_by",
        "1 AS lines",
        "line_id",
        "digest",
    )
    unknown_reference_dfs = [
        _find_unknown_references(warehouse, staged_dfs, days, spec, field, reloading)
        for field in spec.references
    ]
    counts_df = (
        union_all([row_findings_df, *unknown_reference_dfs])
        .groupBy("batch_date", "reason", "parent", "mended_by")
        .agg(F.sum("lines"), F.min("line_id"), F.sum("digest"))
    )
    return [Finding(*row) for row in counts_df.collect()]


def _find_unknown_references(
    warehouse: Warehouse,
    staged_dfs: Mapping[str, DataFrame],
    days: Sequence[date],
    spec: TableSpec,
    field: Field,
    reloading: bool,
) -> DataFrame:
    child_df = staged_dfs[spec.name].filter(f"{field.name} IS NOT NULL")
    key = field.name
    references_df = child_df.groupBy(key, "batch_date").agg(
        F.expr("count(*) AS lines"), F.expr("min(line_id) AS line_id")
    )
    # Loads never delete, so a stored key is valid from its first batch date onward.
    parent_df = warehouse.stored(field.parent).all_versions(child_df)
    valid_from = "date(NULL)" if reloading else "first_batch_date"
    known_keys_df = parent_df.selectExpr(
        f"{key} AS known_key", f"{valid_from} AS known_from"
    )
    unmatched_df = references_df.join(
        known_keys_df, checks.as_of_join_condition(field), "left_anti"
    )

    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    day_bit = (
        f"shiftleft(1, int(array_position(array({date_literals}), batch_date)) - 1)"
    )
    resolving_days_mask = "0"
    if field.parent in staged_dfs:
        staged_keys_df = (
            staged_dfs[field.parent]
            .groupBy(key)
            .agg(F.expr(f"bit_or({day_bit}) AS brought_on"))
        )
        unmatched_df = unmatched_df.join(staged_keys_df, key, "left")
        resolving_days_mask = f"coalesce(brought_on, 0) & (2 * {day_bit} - 1)"
    return unmatched_df.selectExpr(
        "batch_date",
        f"'{key}: {checks.UNKNOWN_REFERENCE}' AS reason",
        f"'{field.parent}' AS parent",
        f"{resolving_days_mask} AS mended_by",
        "lines",
        "line_id",
        "0 AS digest",
    )


def decide_outcomes(
    days: Sequence[date],
    findings_by_table: Mapping[str, Sequence[Finding]],
    existing_outcomes: Iterable[Outcome],
    skip_after_rejection: bool,
) -> list[Outcome]:
    """Return outcomes for batches that have none yet. ``findings_by_table`` is in load order."""
    existing_by_batch = {
        (outcome.day, outcome.table): outcome for outcome in existing_outcomes
    }
    accepted_day_masks: Counter[str | None] = Counter()
    new_outcomes = []
    for day_index, day in enumerate(days):
        skip_remaining = False
        for table, table_findings in findings_by_table.items():
            if not (outcome := existing_by_batch.get((day, table))):
                remaining_findings = [
                    finding
                    for finding in table_findings
                    if finding.day == day
                    and not finding.mended_by & accepted_day_masks[finding.parent]
                ]
                skipped = Outcome(day, table, Status.SKIPPED)
                outcome = (
                    skipped
                    if skip_remaining
                    else _decide_batch_outcome(day, table, remaining_findings)
                )
                new_outcomes.append(outcome)
            if outcome.status is Status.LOADED:
                accepted_day_masks[table] |= 1 << day_index
            skip_remaining |= skip_after_rejection and outcome.status is Status.FAILED
    return new_outcomes


def _decide_batch_outcome(
    day: date, table: str, findings: Sequence[Finding]
) -> Outcome:
    reasons = sorted({finding.reason for finding in findings if finding.reason})
    if not reasons:
        return Outcome(
            day, table, Status.LOADED, sum(finding.lines for finding in findings)
        )
    errors = [
        _describe_findings([f for f in findings if f.reason == reason])
        for reason in reasons
    ]
    return Outcome(
        day, table, Status.FAILED, 0, f"{table} of {day} refused: {'; '.join(errors)}"
    )


def _describe_findings(findings: Sequence[Finding]) -> str:
    # Omit cell values from the message, since logs are more widely accessible than patient data.
    line_numbers = [
        finding.first_line for finding in findings if finding.first_line is not None
    ]
    location = f", from line {min(line_numbers)}" if line_numbers else ""
    return f"{findings[0].reason} ({sum(finding.lines for finding in findings)}x{location})"
