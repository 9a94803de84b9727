"""Readmissions, readmission chains and episodes of care derived from stay dates.

These use per-patient as-of joins and interval merges instead of pairwise self-joins. Patients with
many stays (hot keys) are reduced to one row per day before windowing or collecting, so window
partitions and arrays are bounded by the number of distinct dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common import ranking
from wardbook.common.as_of import with_nearest_event
from wardbook.common.sizing import with_size_stats
from wardbook.functions import exact
from wardbook.operators.cleaning import Staging

READMISSION_DAYS = 30


def latest_admit_date(stays: DataFrame) -> Column:
    """Return the end of the observation period as a scalar subquery."""
    return stays.select(F.max("admit_date")).scalar()


def _follow_up_days(staging: Staging) -> Column:
    """Return the number of days from discharge to the end of the observation period."""
    return F.datediff(latest_admit_date(staging.admissions), "discharge_date")


def _with_nearest_stay(
    staging: Staging, left_on: str, right_on: str, event_expr: str, later: bool
) -> DataFrame:
    """As-of join each stay to the same patient's nearest stay and add that stay's ``event_expr``.

    The ``left_on`` date of each stay is matched against the ``right_on`` dates of the candidates.
    """
    stays = staging.admissions.dropna(subset="patient_id")
    return with_nearest_event(
        stays.dropna(subset=left_on).selectExpr("*", f"{left_on} AS day"),
        stays.dropna(subset=right_on).selectExpr(
            "patient_id", f"{right_on} AS day", f"{event_expr} AS event"
        ),
        "patient_id",
        later=later,
        hot=staging.busy_patients,
        salt="admission_id",
    )


def _with_next_stay(staging: Staging, event_expr: str = "admission_id") -> DataFrame:
    gap = "datediff(event_day, discharge_date)"
    return _with_nearest_stay(
        staging, "discharge_date", "admit_date", event_expr, later=True
    ).selectExpr(
        "*",
        f"{gap} AS days_to_next",
        f"({gap} <= {READMISSION_DAYS}) IS TRUE AS observed_30_days",
    )


def observed_readmissions(staging: Staging) -> DataFrame:
    """Find the patient's first admission to any hospital after each stay's discharge date."""
    return _with_next_stay(staging).selectExpr(
        "admission_id",
        "patient_id",
        "hospital_id",
        "readmitted_30_days",
        "event AS next_admission_id",
        "days_to_next",
        "observed_30_days",
    )


def readmission_label_audit(staging: Staging) -> DataFrame:
    """Compare reported readmission labels with observed readmissions for each hospital.

    Stays without a complete follow-up period are excluded.
    """
    has_full_follow_up = _follow_up_days(staging) >= READMISSION_DAYS
    return (
        _with_next_stay(staging)
        .filter(has_full_follow_up)
        .groupBy("hospital_id")
        .agg(
            F.count("*").alias("stays"),
            F.expr("count_if(readmitted_30_days IS NULL) AS unlabelled"),
            F.expr("count_if(readmitted_30_days AND observed_30_days) AS both_true"),
            F.expr(
                "count_if(readmitted_30_days AND NOT observed_30_days) AS reported_only"
            ),
            F.expr(
                "count_if(observed_30_days AND NOT readmitted_30_days) AS observed_only"
            ),
            F.expr(
                "count_if(NOT readmitted_30_days AND NOT observed_30_days) AS both_false"
            ),
            exact.rate("readmitted_30_days = observed_30_days").alias("agreement_pct"),
        )
    )


def readmission_leakage(staging: Staging) -> DataFrame:
    """Count each hospital's observed readmissions to other hospitals, which its records miss."""
    return (
        _with_next_stay(staging, "struct(admission_id, hospital_id)")
        .filter("observed_30_days AND hospital_id IS NOT NULL")
        .withColumn("went_to", F.col("event.hospital_id"))
        .groupBy("hospital_id")
        .agg(
            F.count("*").alias("readmissions"),
            F.expr("count_if(went_to = hospital_id) AS same_hospital"),
            F.expr("count_if(went_to != hospital_id) AS other_hospital"),
            exact.rate("went_to != hospital_id").alias("leakage_pct"),
        )
    )


def time_to_readmission(staging: Staging, *, horizon: int = 90) -> DataFrame:
    """Estimate the cumulative readmission rate by days since discharge for each disposition.

    Returns a Kaplan-Meier estimate with one row per day that has a readmission. Recent stays are
    right-censored at the latest admission date so that they don't bias the rate downwards.
    """
    duration = F.coalesce("days_to_next", _follow_up_days(staging))
    window = Window.partitionBy("discharge_disposition")
    at_risk = F.sum("leaving").over(window.orderBy(F.desc("day")))
    survival = F.product(F.expr("1 - readmissions / at_risk")).over(
        window.orderBy("day")
    )
    return (
        _with_next_stay(staging)
        .withColumn("day", F.least(F.greatest(duration, F.lit(0)), F.lit(horizon)))
        .groupBy("discharge_disposition", "day")
        .agg(
            F.expr("count(*) AS leaving"),
            F.expr("count_if(days_to_next = day) AS readmissions"),
        )
        .select(
            "discharge_disposition", "day", at_risk.alias("at_risk"), "readmissions"
        )
        .filter("readmissions > 0")
        .withColumn("share_readmitted", 1 - survival)
    )


def readmission_chains(staging: Staging) -> DataFrame:
    """Return each stay's predecessor, index admission and depth in its readmission chain.

    A predecessor is the patient's stay with the latest discharge 1 to 30 days before the admission.
    """
    link_expr = "struct(day, event.admission_id, event.admit_date)"
    previous_stay_expr = "struct(admission_id, admit_date)"
    links = (
        _with_nearest_stay(
            staging, "admit_date", "discharge_date", previous_stay_expr, later=False
        )
        .filter(f"datediff(day, event_day) <= {READMISSION_DAYS}")
        .groupBy("patient_id")
        # Same-day admissions share a predecessor, so the set has at most one link per day.
        .agg(F.expr(f"collect_set({link_expr}) AS links"))
    )
    with_roots = links.select(
        "patient_id",
        F.inline(F.arrays_zip("links", _find_chain_roots().alias("origin"))),
    )
    chains_by_day = with_roots.selectExpr(
        "patient_id",
        "links.day AS admit_date",
        "links.admission_id AS previous_admission_id",
        "origin.stay AS origin",
        "origin.steps AS depth",
    )
    return (
        staging.admissions.dropna(subset="patient_id")
        .join(chains_by_day, ["patient_id", "admit_date"], "left")
        .selectExpr(
            "admission_id",
            "patient_id",
            "previous_admission_id",
            "coalesce(origin, admission_id) AS index_admission_id",
            "coalesce(depth, 0) AS depth",
        )
    )


def _find_chain_roots() -> Column:
    """Resolve each of a patient's ``links`` to its root ``stay`` and its depth in ``steps``.

    Uses pointer doubling: ``up`` is the 1-based index of the parent link, or 0 at the root. Each
    iteration doubles the jump distance, so n links need log n iterations.
    """

    def make_pointer(stay: Column, steps: Column, parent_idx: Column) -> Column:
        return F.struct(
            stay.alias("stay"), steps.alias("steps"), parent_idx.cast("int").alias("up")
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        def advance_pointer(pointer: Column) -> Column:
            parent = F.get(pointers, pointer.up - 1)
            advanced = make_pointer(
                parent.stay, pointer.steps + parent.steps, parent.up
            )
            return F.when(pointer.up == 0, pointer).otherwise(advanced)

        return F.transform(pointers, advance_pointer)

    initial_pointers = F.transform(
        "links",
        lambda link: make_pointer(
            link.admission_id, F.lit(1), F.array_position("links.day", link.admit_date)
        ),
    )
    return F.aggregate(
        F.expr("array_repeat(0, int(ceil(log2(size(links)))))"),
        initial_pointers,
        double_pointers,
    )


def care_episodes(staging: Staging) -> DataFrame:
    """Merge each patient's stays that share a day into episodes. An open stay counts as one day."""
    stays = staging.admissions.dropna(subset="patient_id").withColumn(
        "last_day", F.coalesce("discharge_date", "admit_date")
    )
    is_hot_key = staging.busy_patients
    day_keys = ["patient_id", "admit_date"]
    if is_hot_key is None:
        return _aggregate_episodes(_with_episode_start(stays))
    hot_key_days = (
        stays.filter(is_hot_key)
        .groupBy(*day_keys)
        .agg(F.max("last_day").alias("last_day"))
    )
    start_dates = with_size_stats(
        _with_episode_start(hot_key_days).select(*day_keys, "start_date")
    )
    # Aggregate before the union so that the non-skewed rows stay partitioned by patient.
    non_skewed = _aggregate_episodes(_with_episode_start(stays.filter(~is_hot_key)))
    return non_skewed.union(
        _aggregate_episodes(stays.filter(is_hot_key).join(start_dates, day_keys))
    )


def _with_episode_start(intervals: DataFrame) -> DataFrame:
    covered_until = F.max("last_day").over(
        ranking.preceding_window(["patient_id"], "admit_date")
    )
    new_episode_start = F.expr("if(covered_until >= admit_date, NULL, admit_date)")
    running_window = Window.partitionBy("patient_id").orderBy("admit_date")
    with_coverage = intervals.withColumn("covered_until", covered_until)
    return with_coverage.withColumn(
        "start_date", F.max(new_episode_start).over(running_window)
    )


def _aggregate_episodes(stays: DataFrame) -> DataFrame:
    return stays.groupBy("patient_id", "start_date").agg(
        F.max("last_day").alias("end_date"),
        F.count("*").alias("stays"),
        F.count_distinct("hospital_id").alias("hospitals"),
        F.sum("total_charges").alias("total_charges"),
    )
