"""Readmission outcomes: national benchmarks, score evaluation, risk adjustment and restatements.

``scored`` is always the output of ``features.admission_features`` with ``count_once``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common import ranking
from wardbook.common.joins import null_safe_join
from wardbook.common.scratch import materialize
from wardbook.functions import exact
from wardbook.operators import features
from wardbook.operators.cleaning import Staging
from wardbook.schema import LABEL


def filter_labelled(stays: DataFrame) -> DataFrame:
    """Return the stays with a non-null readmission label."""
    return stays.filter(f"{LABEL} IS NOT NULL")


def readmission_vs_annual_rate(staging: Staging) -> DataFrame:
    """Compare quarterly hospital rates with the annual national rate and rank them within state."""
    stays = filter_labelled(staging.admissions)
    quarter_cols = ("admit_year", "admit_quarter")
    national_rates = stays.groupBy("admit_year").agg(
        exact.rate(LABEL).alias("national_rate_pct")
    )
    rates = (
        stays.groupBy("hospital_id", *quarter_cols)
        .agg(
            F.count("*").alias("labelled_stays"),
            F.count_if(LABEL).alias("readmissions"),
        )
        .join(
            staging.hospitals.selectExpr("hospital_id", "state AS hospital_state"),
            "hospital_id",
        )
        # Safe to broadcast: one row per calendar year.
        .join(F.broadcast(national_rates), "admit_year")
        .withColumn(
            "readmission_rate_pct", exact.percent("readmissions", "labelled_stays")
        )
        .selectExpr(
            "hospital_id",
            *quarter_cols,
            "hospital_state",
            "labelled_stays",
            "readmissions",
            "readmission_rate_pct",
            "national_rate_pct",
            "readmission_rate_pct - national_rate_pct AS vs_national",
        )
    )
    return ranking.rank_descending(
        rates,
        ["hospital_state", *quarter_cols],
        "readmission_rate_pct",
        "state_rank",
        crowded=staging.has_crowded_state,
    )


def readmission_cube(staging: Staging) -> DataFrame:
    """Compute totals for every combination of hospital state, age group and year.

    A distinct count inside a cube would shuffle every patient eight times. Instead, each patient's
    first row overall, per state and per year is flagged. A patient has one age group, so the flags
    are additive and the cube's input can be pre-aggregated to one row per cell.
    """
    state_col = "hospital_state"
    year_col = "admit_year"
    dimensions = {"by_state": state_col, "by_age": "age_group", "by_year": year_col}

    def is_first(*partition_cols: str) -> Column:
        order_cols = [dim for dim in (state_col, year_col) if dim not in partition_cols]
        return (
            F.row_number().over(
                Window.partitionBy("patient_id", *partition_cols).orderBy(*order_cols)
            )
            == 1
        )

    first_row_flags = {
        "once": is_first(),
        "per_state": is_first(state_col),
        "per_year": is_first(year_col),
    }
    per_patient = (
        features.with_hospitals(staging.admissions, staging.hospitals)
        .groupBy("patient_id", state_col, year_col)
        .agg(
            F.count("*").alias("stays"),
            F.count(LABEL).alias("labelled"),
            F.count_if(LABEL).alias("readmissions"),
            F.sum("total_charges").alias("total_charges"),
        )
        .withColumns(first_row_flags)
    )
    measures = ("stays", "labelled", "readmissions", "total_charges")
    cells = (
        features.with_patients(per_patient, staging.patients)
        .groupBy(*dimensions.values())
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in measures),
            *(
                F.expr(f"count(if({name}, patient_id, NULL)) AS {name}")
                for name in first_row_flags
            ),
            F.expr("count(patient_id) AS per_cell"),
        )
    )
    patient_count = (
        "if(by_state, if(by_year, per_cell, per_state), if(by_year, per_year, once))"
    )
    return (
        cells.cube(*dimensions.values())
        .agg(
            *(
                F.expr(f"grouping({dim}) = 0 AS {flag}")
                for flag, dim in dimensions.items()
            ),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in (*measures, *first_row_flags, "per_cell")
            ),
        )
        .select(
            *dimensions,
            *dimensions.values(),
            "stays",
            F.expr(patient_count).alias("patients"),
            "readmissions",
            exact.percent("readmissions", "labelled").alias("readmission_rate_pct"),
            "total_charges",
        )
    )


def risk_tier_calibration(scored: DataFrame) -> DataFrame:
    """Compute readmission rates per risk tier and ten-point score band."""
    band = F.expr("bigint(floor(readmission_risk_score, -1)) AS score_band")
    return (
        filter_labelled(scored)
        .groupBy("risk_tier", band)
        .agg(
            F.count("*").alias("stays"),
            F.count_if(LABEL).alias("readmissions"),
            exact.rate(LABEL).alias("readmission_rate_pct"),
            exact.mean("readmission_risk_score").alias("avg_risk_score"),
            F.expr("count_if(los_days IS NULL) AS unknown_los"),
        )
    )


def compute_auc(
    scored: DataFrame, score_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half.

    Uses a score histogram to avoid pairwise comparisons. ``score_col`` should have low cardinality,
    for example by being rounded to a fixed number of decimal places.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(score_col)
    negatives_below = F.sum("negatives").over(running_window) - F.col("negatives") / 2
    return (
        filter_labelled(scored)
        .groupBy(*group_cols, score_col)
        .agg(
            F.count_if(LABEL).alias("positives"),
            F.count_if(~F.col(LABEL)).alias("negatives"),
        )
        .withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.expr(
                "try_divide(sum(wins), double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def risk_score_auc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the fixed risk score per year and age group."""
    return compute_auc(scored, "readmission_risk_score", ["admit_year", "age_group"])


def risk_adjusted_readmissions(scored: DataFrame) -> DataFrame:
    """Compute observed-to-expected ratios per hospital and year, adjusted for age and risk tier."""
    strata_cols = ["admit_year", "age_group", "risk_tier"]
    case_mix = materialize(
        filter_labelled(scored)
        .groupBy("hospital_id", *strata_cols)
        .agg(F.count("*").alias("stays"), F.count_if(LABEL).alias("observed"))
    )
    rates = case_mix.groupBy(*strata_cols).agg(
        F.expr("sum(observed) / sum(stays) AS rate")
    )
    return (
        # Safe to broadcast: 18 rows per calendar year (6 age groups x 3 risk tiers).
        null_safe_join(case_mix, F.broadcast(rates), strata_cols)
        .groupBy("hospital_id", "admit_year")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("observed").alias("observed"),
            F.expr("sum(stays * rate) AS expected"),
        )
        .withColumn("observed_to_expected", F.try_divide("observed", "expected"))
    )


def readmission_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the hospital quarters that differ between two versions of the readmission mart."""
    join_keys = ["hospital_id", "admit_year", "admit_quarter"]
    metrics = {
        "admissions": "total_admissions",
        "rate": "readmission_rate_pct",
        "risk": "avg_risk_score",
    }
    metrics_struct = F.struct(*metrics.values())
    joined = null_safe_join(
        before.select(*join_keys, metrics_struct.alias("before")),
        after.select(*join_keys, metrics_struct.alias("after")),
        join_keys,
        "full",
    )
    change_type = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    return joined.filter("NOT before <=> after").select(
        *join_keys,
        change_type.otherwise("restated").alias("change"),
        *(
            F.expr(f"{side}.{column} AS {name}_{side}")
            for name, column in metrics.items()
            for side in ("before", "after")
        ),
    )
