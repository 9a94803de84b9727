"""Streaming jobs for the admissions feed, which may contain duplicate and out-of-order records.

The current version of a stay is the record with the latest ``batch_date``, with ties broken by the
highest ``line_id``. Both are stored with the stay, so stale records that arrive late are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.scratch import materialize, working_folder
from wardbook.functions import exact
from wardbook.operators import checks, cleaning, upsert
from wardbook.schema import (
    ADMISSIONS,
    DATE,
    LABEL,
    LONG,
    RATE,
    TEXT_ARRAY,
    TEXT,
    TableSpec,
    struct,
)
from wardbook.sources.folder import TableFolder
from wardbook.sources.table import Table
from wardbook.sources.warehouse import StoredTables
from wardbook.streaming.job import Change, StreamJob


def _initialize_stays_table(stays_table: Table, stored: StoredTables) -> None:
    """Seed a new table from the stored admissions. Small exported files need not be copied."""
    if stays_table.version:
        return
    if isinstance(stored, TableFolder):
        stays_table.adopt(stored.path(ADMISSIONS.name))
    else:
        null_version_cols = dict.fromkeys(upsert.FEED_ORDER, F.lit(None))
        stays_table.replace(stored.read(ADMISSIONS.name).withColumns(null_version_cols))
    stays_table.tidy()


def _get_latest_updates(
    df: DataFrame, spec: TableSpec, current_df: DataFrame
) -> DataFrame:
    """Return the latest record for each stay, if it is new or newer than its row in ``current_df``.

    ``df`` must already be cast to the schema. The existing row is attached as a ``before`` struct.
    """
    before_df = current_df.selectExpr("admission_id", "struct(*) AS before")
    is_newer = "before.line_id IS NULL OR (batch_date, line_id) > (before.batch_date, before.line_id)"
    return (
        upsert.get_latest_versions(df, spec)
        .join(before_df, "admission_id", "left")
        .filter(is_newer)
    )


class AdmissionLoader(StreamJob):
    """Upserts valid records into ``stays`` and routes invalid records to ``quarantine``.

    Foreign keys are validated against the stored patients and hospitals.
    """

    INPUTS = {ADMISSIONS.feed: ADMISSIONS.feed_schema.names}

    def __init__(self, stored: StoredTables, folder: str):
        super().__init__(stored, folder)
        self._stored = stored
        stays_schema = struct(
            ADMISSIONS.delivered_schema, batch_date=DATE, line_id=LONG
        )
        self.stays = self._table("admissions", ["admission_id"], stays_schema)
        quarantine_schema = struct(ADMISSIONS.feed_schema, reasons=TEXT_ARRAY)
        self.quarantine = self._table("quarantine", ["line_id"], quarantine_schema)
        _initialize_stays_table(self.stays, stored)

    def result(self) -> DataFrame:
        return self.stays.read().selectExpr(
            *ADMISSIONS.columns, "line_id AS source_line_id"
        )

    def _transform(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "batch") as folder:
            # Materializing gives Spark size statistics, so it can broadcast a small batch in joins.
            feed_df = materialize(batch_df, folder)
            parent_keys = checks.get_parent_keys(
                ADMISSIONS, lambda name: self._stored.lookup(name, feed_df)
            )
            checked_df = materialize(
                checks.with_rejection_reasons(feed_df, ADMISSIONS, parent_keys), folder
            )
            valid_df = upsert.cast_to_schema(
                checked_df.filter("reasons IS NULL"), ADMISSIONS
            )
            # Seeded rows have no line_id and are always superseded, so exclude them from the lookup.
            current_df = self.stays.lookup(valid_df).filter("line_id IS NOT NULL")
            self._commit(
                batch_id,
                Change(
                    self.quarantine, checked_df.filter("reasons IS NOT NULL").distinct()
                ),
                Change(
                    self.stays, _get_latest_updates(valid_df, ADMISSIONS, current_df)
                ),
            )


class IncrementalReadmissionRates(StreamJob):
    """Incrementally maintains readmission ``rates`` per hospital and month.

    ``stays`` holds the currently counted version of each stay, which a correction retracts.
    """

    _COUNTED = ADMISSIONS.supplied_by(["hospital_id", LABEL])
    _MONTH = ("hospital_id", "admit_month_key")

    INPUTS = {ADMISSIONS.feed: _COUNTED.feed_schema.names}

    def __init__(self, stored: StoredTables, folder: str):
        super().__init__(stored, folder)
        stays_schema = struct(
            self._COUNTED.delivered_schema, batch_date=DATE, line_id=LONG
        )
        self.stays = self._table("stays", ["admission_id"], stays_schema)
        rates_schema = struct(
            hospital_id=TEXT,
            admit_month_key=TEXT,
            stays=LONG,
            labelled=LONG,
            readmissions=LONG,
            readmission_rate_pct=RATE,
        )
        self.rates = self._table("rates", self._MONTH, rates_schema, null_keys=True)
        _initialize_stays_table(self.stays, stored)
        if not self.rates.version:
            self.rates.replace(self._summed(self._counts(self.stays.read(), sign=1)))

    def result(self) -> DataFrame:
        return self.rates.read().drop("labelled")

    def _transform(self, feed_df: DataFrame) -> DataFrame:
        return upsert.cast_to_schema(feed_df, self._COUNTED).dropna(
            subset=["admission_id", "admit_date"]
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "batch") as folder:
            feed_df = materialize(batch_df, folder)
            current_df = self.stays.lookup(feed_df)
            updates_df = materialize(
                _get_latest_updates(feed_df, self._COUNTED, current_df), folder
            )
            retracted_df = updates_df.filter("before IS NOT NULL").select("before.*")
            deltas_df = self._counts(updates_df, sign=1).union(
                self._counts(retracted_df, sign=-1)
            )
            totals_df = self.rates.lookup(deltas_df).selectExpr(*deltas_df.columns)
            # Commit rates first: retrying the batch requires the pre-batch state of stays.
            self._commit(
                batch_id,
                Change(
                    self.rates,
                    self._summed(deltas_df.union(totals_df)),
                    remove="stays = 0",
                ),
                Change(self.stays, updates_df),
            )

    @staticmethod
    def _counts(stays_df: DataFrame, sign: int) -> DataFrame:
        return stays_df.select(
            "hospital_id",
            cleaning.month_key().alias("admit_month_key"),
            F.expr(f"{sign}L AS stays"),
            F.expr(f"if({LABEL} IS NULL, 0, {sign}L) AS labelled"),
            F.expr(f"if({LABEL}, {sign}L, 0) AS readmissions"),
        )

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        sums = [
            F.expr(f"sum({name}) AS {name}")
            for name in ("stays", "labelled", "readmissions")
        ]
        rate = exact.percent("readmissions", "labelled")
        return (
            counts_df.groupBy(*self._MONTH)
            .agg(*sums)
            .withColumn("readmission_rate_pct", rate)
        )
