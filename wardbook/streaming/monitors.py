"""Monitoring jobs for the admissions and cost streams. Rows are never dropped for arriving late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from wardbook.common.scratch import materialize, working_folder
from wardbook.functions import exact, labels
from wardbook.operators import checks, cleaning, upsert
from wardbook.operators.marts import HIGH_USE_CHARGES, HIGH_USE_STAYS
from wardbook.schema import COSTS, DATE, INTEGER, LABEL, LONG, RATE, TEXT, struct
from wardbook.sources.warehouse import StoredTables
from wardbook.streaming.job import Change, StreamJob

_MONEY = DecimalType(18, 2)


class _StatefulJob(StreamJob):
    """A job that keeps its state in Spark's state store and writes only its output to tables."""

    def _store(self, batch_id: int, change: Change) -> None:
        if not self._commit(batch_id, change):
            # A retried batch must still be fully consumed so that the state store is updated.
            change.rows.write.format("noop").mode("append").save()


class RollingReadmissions(_StatefulJob):
    """Maintains readmission ``rates`` per hospital over four-week windows starting each Monday.

    The state is one set of counts per hospital and week. There is no watermark because stays can
    arrive years late and must still be counted.
    """

    INPUTS = {"admissions": ("hospital_id", "admit_date", "discharge_date", LABEL)}
    OUTPUT_MODE = "update"
    WEEKS = 4

    def __init__(self, stored: StoredTables, folder: str):
        super().__init__(stored, folder)
        key_schema = struct(hospital_id=TEXT, period_start=DATE)
        rates_schema = struct(
            key_schema, stays=LONG, readmissions=LONG, readmission_rate_pct=RATE
        )
        self.rates = self._table(
            "rates", key_schema.names, rates_schema, null_keys=True
        )

    def result(self) -> DataFrame:
        return self.rates.read()

    def _transform(self, admissions_df: DataFrame) -> DataFrame:
        # Use date arithmetic because ``window`` boundaries shift with the session time zone.
        period_start = F.expr(
            "admit_date - weekday(admit_date) - 7 * weeks_back AS period_start"
        )
        return (
            admissions_df.filter(cleaning.has_valid_dates())
            .withColumn("weeks_back", F.expr(f"explode(sequence(0, {self.WEEKS - 1}))"))
            .groupBy("hospital_id", period_start)
            .agg(
                F.count("*").alias("stays"),
                F.count_if(LABEL).alias("readmissions"),
                exact.rate(LABEL).alias("readmission_rate_pct"),
            )
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(batch_id, Change(self.rates, batch_df))


class HighUtilisers(StreamJob):
    """Maintains ``alerts`` with the stay at which each patient became a high utiliser.

    The alert triggers by the fifth stay at the latest, so ``first_stays`` retains only the earliest
    five per patient. A late-arriving stay can displace one of them and move or retract the alert.
    """

    _STAY = ("patient_id", "admission_id", "admit_date", "total_charges")

    INPUTS = {"admissions": (*_STAY, "discharge_date")}

    def __init__(self, stored: StoredTables, folder: str):
        super().__init__(stored, folder)
        stay_schema = struct(patient_id=TEXT, admission_id=TEXT, admit_date=DATE)
        state_schema = struct(
            patient_id=TEXT, stays=ArrayType(struct(stay_schema, total_charges=_MONEY))
        )
        self.first_stays = self._table("first_stays", ["patient_id"], state_schema)
        alert_schema = struct(
            stay_schema, stays_so_far=LONG, charges_so_far=_MONEY, reason=TEXT
        )
        self.alerts = self._table("alerts", ["patient_id"], alert_schema)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _transform(self, admissions_df: DataFrame) -> DataFrame:
        valid_df = admissions_df.filter(cleaning.has_valid_dates()).filter(
            "patient_id IS NOT NULL"
        )
        return valid_df.select(*self._STAY)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window = Window.partitionBy("patient_id").orderBy("admit_date", "admission_id")
        with working_folder(self.spark, "batch") as folder:
            incoming_df = materialize(batch_df, folder)
            existing_df = self.first_stays.lookup(incoming_df).select(F.inline("stays"))
            # Spark also applies the row_number limit before the shuffle, which reduces skew from
            # patients with many stays.
            first_stays_df = materialize(
                incoming_df.union(existing_df)
                .withColumn("stays_so_far", F.row_number().over(window))
                .filter(f"stays_so_far <= {HIGH_USE_STAYS}")
                .withColumn(
                    "charges_so_far", F.sum(F.zeroifnull("total_charges")).over(window)
                ),
                folder,
            )
            stays_agg = F.collect_list(F.struct(*self._STAY)).alias("stays")
            # Commit alerts first: retrying the batch requires the pre-batch state of first_stays.
            self._commit(
                batch_id,
                Change(
                    self.alerts, self._triggers(first_stays_df), remove="reason IS NULL"
                ),
                Change(
                    self.first_stays,
                    first_stays_df.groupBy("patient_id").agg(stays_agg),
                ),
            )

    @staticmethod
    def _triggers(first_stays_df: DataFrame) -> DataFrame:
        """Return each patient's first alert, with null alert columns if no threshold is reached."""
        by_stays = f"stays_so_far >= {HIGH_USE_STAYS}"
        by_charges = f"charges_so_far >= {HIGH_USE_CHARGES}"
        reason = (
            f"if({by_stays}, if({by_charges}, 'both', 'stays'), 'charges') AS reason"
        )
        alert = (
            f"struct(stays_so_far, admission_id, admit_date, charges_so_far, {reason})"
        )
        first_alert = F.expr(
            f"min(if({by_stays} OR {by_charges}, {alert}, NULL)) AS alert"
        )
        return (
            first_stays_df.groupBy("patient_id")
            .agg(first_alert)
            .select("patient_id", "alert.*")
        )


class CostOutliers(_StatefulJob):
    """Appends cost records to ``alerts`` when their charges fall outside the benchmark range.

    ``benchmarks`` is computed once from the stored costs when the job first starts.
    """

    INPUTS = {COSTS.feed: COSTS.feed_schema.names}

    def __init__(self, stored: StoredTables, folder: str):
        super().__init__(stored, folder)
        benchmark_schema = struct(
            drg_code=TEXT, year=INTEGER, national_avg_charges=_MONEY
        )
        self.benchmarks = self._table("benchmarks", [], benchmark_schema)
        alert_schema = struct(
            line_id=LONG,
            cost_id=TEXT,
            hospital_id=TEXT,
            drg_code=TEXT,
            year=INTEGER,
            avg_covered_charges=_MONEY,
            national_avg_charges=_MONEY,
            cost_efficiency_flag=TEXT,
        )
        self.alerts = self._table("alerts", [], alert_schema)
        if not self.benchmarks.version:
            national_avg = exact.mean("avg_covered_charges").alias(
                "national_avg_charges"
            )
            costs_df = stored.read(COSTS.name).filter(cleaning.has_charges())
            self.benchmarks.replace(
                costs_df.groupBy("drg_code", "year").agg(national_avg)
            )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _transform(self, feed_df: DataFrame) -> DataFrame:
        valid_df = feed_df.filter(checks.has_valid_cells(COSTS, checks.FORMAT_RULES))
        flag = labels.cost_flag("avg_covered_charges", "national_avg_charges")
        # Deduplicate last so that the state store only holds the IDs of alerts.
        return (
            upsert.cast_to_schema(valid_df, COSTS)
            .filter(cleaning.has_charges())
            .join(self.benchmarks.read(), ["drg_code", "year"])
            .withColumn("cost_efficiency_flag", flag)
            .filter(F.col("cost_efficiency_flag") != labels.WITHIN_BENCHMARK)
            .dropDuplicates(["line_id"])
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store(batch_id, Change(self.alerts, batch_df))
