"""The daily job: load deliveries, check row counts, rebuild the marts and run quality tests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardbook.common.frames import create_small_df
from wardbook.jobs import publish
from wardbook.jobs.history import Status
from wardbook.jobs.load import StopRequest, load
from wardbook.jobs.steps import run_per_table, with_retries
from wardbook.operators import quality
from wardbook.operators.marts import STANDARD, MartConfig
from wardbook.schema import BOOLEAN, LONG, MARTS, TABLES, TEXT, struct
from wardbook.sources.deliveries import Deliveries
from wardbook.sources.warehouse import Warehouse


class Item(NamedTuple):
    """A stage's result for one table or test. ``value`` is the row count or test failure count."""

    stage: str
    item: str
    value: int
    passed: bool


class RefreshFailed(RuntimeError):
    """Raised when a refresh stage fails."""


@dataclass(frozen=True)
class Report:
    """The results of every stage that ran."""

    items: list[Item]

    @property
    def failed_stage(self) -> str | None:
        """The name of the failed stage, or None if all stages passed."""
        return next((item.stage for item in self.items if not item.passed), None)

    @property
    def marts_published(self) -> bool:
        """Whether the job published the rebuilt marts."""
        return any(item.stage == "build" for item in self.items)

    def raise_for_failure(self) -> None:
        """Raise ``RefreshFailed`` listing the failed items, if there are any."""
        if failed := [
            f"{item.item} ({item.value})" for item in self.items if not item.passed
        ]:
            raise RefreshFailed(
                f"stage {self.failed_stage} failed for {', '.join(failed)}"
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per item."""
        schema = struct(stage=TEXT, item=TEXT, value=LONG, passed=BOOLEAN)
        return create_small_df(spark, self.items, schema)


def refresh(
    spark: SparkSession,
    source: str,
    warehouse_path: str,
    *,
    day: date | None = None,
    conventions: MartConfig = STANDARD,
    stop_before: StopRequest | None = None,
) -> Report:
    """Refresh the warehouse from all daily folders in ``source``, or only ``day`` if given.

    A failed stage ends the job, so marts are never built if the latest delivery was rejected,
    a table is nearly empty, or a changed file still needs reloading. Failed tests are reported
    but leave the marts published. The job is safe to rerun if stopped or killed at any point.
    """
    warehouse = Warehouse(spark, warehouse_path)
    with warehouse.writing():
        items = _load(warehouse, Deliveries.under(spark, source, day), stop_before)
        for stage in (
            _check_row_counts,
            partial(_build_marts, conventions=conventions),
            _run_quality_tests,
        ):
            if all(item.passed for item in items):
                items += stage(warehouse)
    return Report(items)


def _load(
    warehouse: Warehouse, deliveries: Deliveries, stop_before: StopRequest | None
) -> list[Item]:
    outcomes = load(warehouse, deliveries, stop_before=stop_before)
    items = []
    for name in TABLES:
        table_outcomes = [outcome for outcome in outcomes if outcome.table == name]
        has_changed_file = any(
            outcome.status is Status.CHANGED for outcome in table_outcomes
        )
        is_current = not has_changed_file and (
            not table_outcomes or table_outcomes[-1].status is Status.LOADED
        )
        items.append(
            Item(
                "load",
                name,
                sum(outcome.rows_loaded for outcome in table_outcomes),
                is_current,
            )
        )
    return items


def _check_row_counts(warehouse: Warehouse) -> list[Item]:
    results = with_retries(
        "counting rows", lambda: quality.check_row_counts(warehouse.read).collect()
    )
    return [Item("gate", row.table_name, row.row_count, row.passed) for row in results]


def _build_marts(warehouse: Warehouse, conventions: MartConfig) -> list[Item]:
    publish.publish_marts(warehouse, conventions=conventions)
    row_counts = run_per_table(
        warehouse.spark, "counting", lambda name: warehouse.read(name).count(), MARTS
    )
    return [
        Item("build", name, row_count, True) for name, row_count in row_counts.items()
    ]


def _run_quality_tests(warehouse: Warehouse) -> list[Item]:
    results = with_retries(
        "testing the marts",
        lambda: quality.quality_report(warehouse.read, quality.MART_TESTS).collect(),
    )
    return [
        Item("test", f"{table}.{column}.{test}", failures, passed)
        for table, column, test, failures, passed in results
    ]
