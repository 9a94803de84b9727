"""Load daily deliveries into the stored tables.

Each day is one run over the tables in load order. A batch with any invalid line is rejected in
full, and the remaining tables are skipped for that day.

Only the commits follow that order. Several days are loaded in one pass, and each step processes
all tables concurrently: parse the files, validate them, and write the changed rows. A backlog thus
reads each stored table once instead of once per day, and small tables never leave the cluster idle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.files import Files
from wardbook.common.scratch import working_folder
from wardbook.jobs import history, verdicts
from wardbook.jobs.history import Outcome, RunLog, Status
from wardbook.jobs.steps import run_per_table
from wardbook.operators import checks, upsert
from wardbook.schema import TABLES, TableSpec
from wardbook.sources.deliveries import LINE_ORDER, Batches, Deliveries
from wardbook.sources.table import Manifest
from wardbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Keeps the number of validation findings in a pass below 2,048 per reason.
MAX_DAYS_PER_PASS = 10

INCONSISTENT_HEADER = "header: differs_between_parts"

StopRequest = Callable[[str], bool]


class LoadStopped(Exception):
    """The load was stopped on request. Rerunning it resumes where it left off."""


class OutOfOrderDelivery(ValueError):
    """A delivery arrived after a later day was loaded, and would overwrite newer corrections."""


def load(
    warehouse: Warehouse,
    deliveries: Deliveries,
    tables: Collection[TableSpec] = tuple(TABLES.values()),
    *,
    skip_after_refusal: bool = True,
    stop_before: StopRequest | None = None,
) -> list[Outcome]:
    """Load all pending days and return the outcomes of every day so far.

    The load doesn't start if a file is missing. Rejected or skipped batches of the latest day are
    retried, so an invalid file can be corrected in place until the next day's files arrive. A file
    modified after loading is reported as changed and must be applied with ``reload``.

    If ``skip_after_refusal`` is false, a rejected batch blocks only the batches that reference its
    keys. ``stop_before`` is called with each table's name before that table is committed.
    """
    specs = [spec for spec in TABLES.values() if spec in tables]
    with warehouse.writing():
        settled = _settled(warehouse, deliveries.days)
        unfinished_days = set(deliveries.days) - RunLog(warehouse).finished_days()
        pending = deliveries.only(
            unfinished_days | _pending_days(deliveries.days, specs, settled)
        )
        for load_pass in _plan_passes(warehouse, pending, specs, settled):
            load_pass.run(skip_after_refusal, stop_before)
        rechecked = {
            outcome: _detect_file_change(deliveries, outcome) for outcome in settled
        }
        return [
            rechecked.get(outcome, outcome)
            for outcome in history.read_outcomes(warehouse)
        ]


class ReloadResult(NamedTuple):
    """The new ``outcome`` of a file, and whether it ``differs`` from its previous delivery."""

    outcome: Outcome
    differs: bool


def reload(
    warehouse: Warehouse,
    deliveries: Deliveries,
    tables: Collection[TableSpec] = tuple(TABLES.values()),
) -> list[ReloadResult]:
    """Revalidate and reapply every delivered file, oldest day first, regardless of prior status.

    Lines are upserted as usual, so removing one from a file deletes nothing. A day must be reloaded
    together with all later days, since it would otherwise overwrite their corrections.
    """
    specs = [spec for spec in TABLES.values() if spec in tables]
    names = [spec.name for spec in specs]
    days = deliveries.days
    with warehouse.writing():
        old_digests = {
            (o.day, o.table): o.digest for o in history.read_outcomes(warehouse, names)
        }
        if missing_days := {
            day for day, _ in old_digests if days and day > days[0]
        } - set(days):
            raise OutOfOrderDelivery(
                f"{days[0]} can be reloaded only along with {min(missing_days)}"
            )
        for load_pass in _plan_passes(warehouse, deliveries, specs, settled=[]):
            load_pass.run(skip_after_refusal=True, reloading=True)
        outcomes = [o for o in history.read_outcomes(warehouse, names) if o.day in days]
    results = [
        ReloadResult(o, old_digests.get((o.day, o.table), o.digest) != o.digest)
        for o in outcomes
    ]
    for outcome, differs in results:
        if differs:
            log.warning(
                "%s of %s differs from its earlier delivery", outcome.table, outcome.day
            )
    return results


def _plan_passes(
    warehouse: Warehouse,
    deliveries: Deliveries,
    specs: Sequence[TableSpec],
    settled: list[Outcome],
) -> list[_LoadPass]:
    deliveries.require_files(specs)
    batch_groups = deliveries.grouped(specs, MAX_DAYS_PER_PASS)
    return [_LoadPass(warehouse, batches, settled) for batches in batch_groups]


def _detect_file_change(deliveries: Deliveries, outcome: Outcome) -> Outcome:
    """Return the outcome, marked ``CHANGED`` if its file differs. Only rewritten files are read."""
    spec, day = TABLES[outcome.table], outcome.day
    if (
        outcome.status is not Status.LOADED
        or not outcome.stamp
        or day not in deliveries.folders
    ):
        return outcome
    if deliveries.stamp(day, spec) in (outcome.stamp, None):
        return outcome
    lines_df = deliveries.batches(spec, day).lines(deliveries.spark)
    if lines_df.agg(F.zeroifnull(F.sum("digest"))).first()[0] == outcome.digest:
        return outcome
    reason = f"{spec.name} of {day} has changed since it was loaded; reload it"
    log.warning(reason)
    return replace(outcome, status=Status.CHANGED, reason=reason)


def _settled(warehouse: Warehouse, delivered_days: Collection[date]) -> list[Outcome]:
    """Return the final outcomes: those of loaded batches and of all days before the latest."""
    outcomes = history.read_outcomes(warehouse)
    latest_day = max(
        [*delivered_days, *(outcome.day for outcome in outcomes)], default=None
    )
    return [o for o in outcomes if o.status is Status.LOADED or o.day != latest_day]


def _pending_days(
    delivered_days: Collection[date],
    specs: Sequence[TableSpec],
    settled: Sequence[Outcome],
) -> set[date]:
    pending = set()
    for spec in specs:
        processed = {outcome.day for outcome in settled if outcome.table == spec.name}
        unprocessed = set(delivered_days) - processed
        if processed and unprocessed and min(unprocessed) < max(processed):
            raise OutOfOrderDelivery(
                f"{spec.name} of {min(unprocessed)} came after {max(processed)} had been loaded;"
                " deliver it under a later date"
            )
        pending |= unprocessed
    return pending


class _LoadPass:
    """One attempt to load several days of batches, excluding those already in ``settled``."""

    def __init__(
        self, warehouse: Warehouse, batches: Sequence[Batches], settled: list[Outcome]
    ):
        self._warehouse = warehouse
        self._days = list(batches[0].paths)
        self._batches = {
            table_batches.spec.name: table_batches for table_batches in batches
        }
        self._settled = settled

    def run(
        self,
        skip_after_refusal: bool,
        stop_before: StopRequest | None = None,
        reloading: bool = False,
    ) -> None:
        """Prepare all tables concurrently, then commit them in load order."""
        warehouse = self._warehouse
        spark = self._warehouse.spark
        names = list(self._batches)

        def validate_table(name: str) -> list[verdicts.Finding]:
            spec = self._batches[name].spec
            return verdicts.collect_findings(
                warehouse, staged, self._days, spec, reloading=reloading
            )

        def write_draft(name: str) -> Manifest | None:
            return self._draft(name, staged[name], outcomes[name])

        with RunLog(warehouse).attempt(self._days), working_folder(
            spark, "load"
        ) as folder:
            stamps = self._stamps()
            staged = run_per_table(
                spark, "reading", lambda name: self._stage(name, folder), names
            )
            findings = run_per_table(spark, "checking", validate_table, names)
            outcomes = {name: [] for name in names}
            for outcome in verdicts.decide_outcomes(
                self._days, findings, self._settled, skip_after_refusal
            ):
                day, name = outcome.day, outcome.table
                digest = sum(
                    finding.digest for finding in findings[name] if finding.day == day
                )
                outcomes[name].append(
                    replace(outcome, digest=digest, stamp=stamps[day, name])
                )
            drafts = run_per_table(spark, "writing", write_draft, names)
            for name in names:
                if stop_before and stop_before(name):
                    raise LoadStopped(f"stopped on request before {name}")
                if outcomes[name]:
                    self._commit(name, drafts[name], outcomes[name])

    def _stamps(self) -> dict[tuple[date, str], str]:
        """Capture modification stamps before reading, so concurrent writes are detected later."""
        return {
            (day, name): Files(self._warehouse.spark, path).stamp(path)
            for name, batches in self._batches.items()
            for day, path in batches.paths.items()
        }

    def _stage(self, name: str, folder: str) -> DataFrame:
        """Parse the table's lines once and stage them, typed and with any rejection ``reason``."""
        processed = {outcome.day for outcome in self._settled if outcome.table == name}
        batches = self._batches[name].only(
            day for day in self._days if day not in processed
        )
        table = self._warehouse.stored(name)
        table.tidy()
        lines_df = batches.lines(self._warehouse.spark)
        reason = F.when(lines_df.odd_header, INCONSISTENT_HEADER).otherwise(
            checks.first_rejection_reason(batches.spec)
        )
        typed_df = upsert.cast_to_schema(
            lines_df.withColumn("reason", reason), batches.spec
        )
        return table.stage(typed_df, folder)

    def _draft(
        self, name: str, lines_df: DataFrame, outcomes: Sequence[Outcome]
    ) -> Manifest | None:
        accepted_dates = [
            f"DATE '{outcome.day}'" for outcome in outcomes if outcome.rows_loaded
        ]
        if not accepted_dates:
            return None
        table = self._warehouse.stored(name)
        lines_df = lines_df.filter(f"batch_date IN ({', '.join(accepted_dates)})")
        latest_df = upsert.get_latest_versions(
            lines_df, self._batches[name].spec, LINE_ORDER
        )
        return table.draft_upsert(
            upsert.build_upsert_rows(latest_df, table.lookup(lines_df), TABLES[name])
        )

    def _commit(
        self, name: str, draft: Manifest | None, outcomes: Sequence[Outcome]
    ) -> None:
        self._warehouse.stored(name).commit(draft, **history.as_notes(outcomes))
        for outcome in outcomes:
            if outcome.reason:
                log.warning(outcome.reason)
            else:
                log.info("%s of %s %s", name, outcome.day, outcome.status)
