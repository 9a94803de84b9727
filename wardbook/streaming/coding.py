"""Incremental join of the admissions and diagnoses streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.joins import semi_join
from wardbook.common.scratch import materialize, working_folder
from wardbook.schema import BOOLEAN, INTEGER, LONG, TEXT, TIMESTAMP, struct
from wardbook.sources.warehouse import StoredTables
from wardbook.streaming.job import Change, StreamJob

TIMELY_WINDOW_DAYS = 30

# Number of days covered by each partition of the arrivals table.
PERIOD_DAYS = 60


class TimelyDiagnoses(StreamJob):
    """Maintains ``counts`` of diagnoses loaded within 30 days before or after each stay was loaded.

    A stream-stream join would delay a stay's result until the watermark passes, and keep all of its
    diagnoses in a single task's state. Instead, each micro-batch is aggregated by stay and load
    time into ``arrivals``, and counts for the affected stays are recomputed from that table.
    Partitions outside the batch's time window are pruned, and either stream may run far ahead.
    """

    INPUTS = {
        "admissions": ("admission_id", "hospital_id", "loaded_at"),
        "diagnoses": ("admission_id", "loaded_at"),
    }

    def __init__(self, stored: StoredTables, folder: str):
        super().__init__(stored, folder)
        stay_schema = struct(admission_id=TEXT, hospital_id=TEXT)
        arrival_schema = struct(
            stay_schema, loaded_at=TIMESTAMP, day=INTEGER, is_stay=BOOLEAN, count=LONG
        )
        partitioned_schema = struct(arrival_schema, period=INTEGER)
        self.arrivals = self._table(
            "arrivals", [], partitioned_schema, partition_by="period"
        )
        counts_schema = struct(
            stay_schema, comorbidity_count=LONG, last_coded_at=TIMESTAMP
        )
        self.counts = self._table("counts", ["admission_id"], counts_schema)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _transform(
        self, admissions_df: DataFrame, diagnoses_df: DataFrame
    ) -> DataFrame:
        stays_df = admissions_df.selectExpr(
            "admission_id", "hospital_id", "loaded_at", "true AS is_stay"
        )
        codes_df = diagnoses_df.selectExpr(
            "admission_id", "loaded_at", "false AS is_stay"
        )
        arrivals_df = stays_df.unionByName(codes_df, allowMissingColumns=True)
        valid_df = arrivals_df.dropna(subset=["admission_id", "loaded_at"])
        return valid_df.withColumn("day", F.unix_date(F.to_date("loaded_at")))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "batch") as folder:
            aggregated_df = batch_df.groupBy(batch_df.columns).count()
            period = F.floor(F.col("day") / PERIOD_DAYS)
            incoming_df = materialize(
                aggregated_df.withColumn("period", period), folder
            )
            min_day, max_day = incoming_df.selectExpr("min(day)", "max(day)").first()
            if min_day is None:
                return
            self._commit(batch_id, Change(self.arrivals, incoming_df))
            arrivals_df = self.arrivals.read()

            def filter_arrivals(window_days: int) -> DataFrame:
                start = min_day - window_days
                end = max_day + window_days
                partition_filter = F.col("period").between(
                    start // PERIOD_DAYS, end // PERIOD_DAYS
                )
                return arrivals_df.filter(
                    partition_filter & F.col("day").between(start, end)
                )

            affected_df = semi_join(
                filter_arrivals(TIMELY_WINDOW_DAYS).filter("is_stay"),
                incoming_df,
                "admission_id",
            )
            stays_df = materialize(
                affected_df.select("admission_id", "hospital_id", "loaded_at"), folder
            )
            codes_df = filter_arrivals(2 * TIMELY_WINDOW_DAYS).filter("NOT is_stay")
            self._commit(
                batch_id,
                Change(self.counts, _count_timely_diagnoses(stays_df, codes_df)),
            )


def _count_timely_diagnoses(stays_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    # Use an inner join: Spark can't split skewed partitions on the diagnoses side of an outer join.
    timely_df = (
        codes_df.selectExpr("admission_id", "loaded_at AS coded_at", "count")
        .join(stays_df, "admission_id")
        .filter(f"abs(coded_at - loaded_at) <= INTERVAL {TIMELY_WINDOW_DAYS} DAYS")
    )
    return (
        timely_df.unionByName(stays_df, allowMissingColumns=True)
        .groupBy("admission_id", "hospital_id")
        .agg(
            F.expr("coalesce(sum(count), 0) AS comorbidity_count"),
            F.expr("max(coded_at) AS last_coded_at"),
        )
    )
