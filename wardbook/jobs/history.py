"""Load history: the outcome of every batch and the audit log of every attempt.

A batch's outcome is stored as metadata in the same commit as its rows, so load progress can be
recovered from the tables alone, wherever the load was interrupted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import union_with_table_name, create_small_df
from wardbook.operators.upsert import LOAD_TIME
from wardbook.schema import DATE, LONG, RUN_LOG_SCHEMA, TABLES, TEXT, struct
from wardbook.sources.warehouse import Warehouse

# Identifiers for load runs in the audit log.
JOB_NAME = "ingestion_dag"
RUN_TYPE = "full_load"

_BATCH_NOTE = "batch "


class Status(StrEnum):
    """Whether a batch was loaded, rejected, or skipped after a rejection on the same day.

    ``CHANGED`` means the batch was loaded, but its file now has changes that haven't been.
    """

    LOADED = "loaded"
    FAILED = "failed"
    SKIPPED = "skipped"
    CHANGED = "changed"


@dataclass(frozen=True)
class Outcome:
    """The result of loading one table's batch for one day.

    ``digest`` is a checksum of the file's lines, and ``stamp`` tracks when the file was written.
    """

    day: date
    table: str
    status: Status
    rows_loaded: int = 0
    reason: str | None = None
    digest: int | None = None
    stamp: str | None = None


def as_notes(outcomes: Iterable[Outcome]) -> dict[str, list]:
    """Serialize one table's outcomes as metadata to commit with its rows."""
    return {
        f"{_BATCH_NOTE}{outcome.day}": list(astuple(outcome)[2:])
        for outcome in outcomes
    }


def read_outcomes(
    warehouse: Warehouse, tables: Iterable[str] = TABLES
) -> list[Outcome]:
    """Return all committed outcomes, sorted by day and then load order."""
    outcomes = []
    for table in tables:
        for name, note in warehouse.stored(table).notes.items():
            if name.startswith(_BATCH_NOTE):
                day = date.fromisoformat(name.removeprefix(_BATCH_NOTE))
                status, *details = note
                outcomes.append(Outcome(day, table, Status(status), *details))
    return sorted(outcomes, key=lambda outcome: outcome.day)


def load_report(
    warehouse: Warehouse, outcomes: Iterable[Outcome] | None = None
) -> DataFrame:
    """Report each batch's status, rows loaded and resulting table row count.

    ``outcomes`` is the result of a load, and defaults to the committed outcomes.
    """
    batches_df = create_small_df(
        warehouse.spark,
        [
            (o.day, o.table, o.status, o.rows_loaded)
            for o in outcomes or read_outcomes(warehouse)
        ],
        struct(batch_date=DATE, table_name=TEXT, status=TEXT, rows_loaded=LONG),
    )
    insert_counts_df = union_with_table_name(
        {
            name: warehouse.stored(name).read().groupBy("first_batch_date").count()
            for name in TABLES
        }
    )
    rows_inserted = F.expr("if(first_batch_date > batch_date, 0, coalesce(count, 0))")
    return (
        batches_df.join(insert_counts_df, "table_name", "left")
        .groupBy(*batches_df.columns)
        .agg(F.sum(rows_inserted).alias("table_rows"))
    )


class RunLog:
    """Append-only audit log with one row per day and attempt."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.run_log

    def finished_days(self) -> set[date]:
        """Return the days whose runs completed, including those with a rejected batch."""
        return self._days("finished")

    @contextmanager
    def attempt(self, days: Sequence[date]) -> Iterator[None]:
        """Log the enclosed block as one run per day, whether it succeeds or fails.

        A killed attempt can't log itself, so the next attempt logs it.
        """
        if interrupted_days := sorted(self._days("under_way")):
            self._append(
                interrupted_days, error="the attempt ended without reporting back"
            )
        self._table.commit(under_way=[str(day) for day in days])
        try:
            yield
        except Exception as error:
            self._append(days, error=f"{type(error).__name__}: {error}")
            raise
        self._append(days)

    def _append(self, days: Sequence[date], error: str | None = None) -> None:
        """Log one run per day. If ``error`` is set, the days are not marked as finished."""
        finished = self.finished_days().union([] if error else days)
        last_id = self._last_run_id()
        outcomes = read_outcomes(self._warehouse)
        now = datetime.now(UTC).replace(tzinfo=None)
        rows = []
        for run_id, day in enumerate(days, last_id + 1):
            day_outcomes = [outcome for outcome in outcomes if outcome.day == day]
            message = next(
                (o.reason for o in day_outcomes if o.status is Status.FAILED), error
            )
            rows_loaded = sum(outcome.rows_loaded for outcome in day_outcomes)
            status = "failed" if message else "success"
            start = datetime.combine(day, LOAD_TIME)
            rows.append(
                (
                    run_id,
                    JOB_NAME,
                    RUN_TYPE,
                    start,
                    now,
                    rows_loaded,
                    status,
                    message,
                    now,
                )
            )
        log_df = create_small_df(self._warehouse.spark, rows, RUN_LOG_SCHEMA).coalesce(
            1
        )
        self._table.commit(
            self._table.draft_append(log_df),
            last_run_id=last_id + len(rows),
            finished=[str(day) for day in sorted(finished)],
            under_way=[],
        )

    def _days(self, note_key: str) -> set[date]:
        return set(map(date.fromisoformat, self._table.notes.get(note_key, [])))

    def _last_run_id(self) -> int:
        stored_id = self._table.notes.get("last_run_id")
        return stored_id or self._table.read().agg(F.max("run_id")).first()[0] or 0
