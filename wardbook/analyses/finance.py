"""Annual financial metrics per hospital and per diagnosis-related group (DRG)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.common import ranking
from wardbook.functions import exact, labels
from wardbook.operators.cleaning import Staging


def hospital_write_off_exposure(staging: Staging) -> DataFrame:
    """Compute each hospital's annual write-off, top contributing DRG and rank within its state."""
    drg_code = F.col("drg_code")
    sort_key = F.when(drg_code.isNotNull(), F.struct(F.negative("write_off"), drg_code))
    exposure = (
        staging.costs.withColumn(
            "write_off", F.expr("cost_payment_gap * total_discharges")
        )
        .dropna(subset=["write_off", "year"])
        .groupBy("hospital_id", "year", "drg_code")
        .agg(
            F.sum("total_discharges").alias("discharges"),
            F.sum("write_off").alias("write_off"),
        )
        .groupBy("hospital_id", "year")
        .agg(
            F.sum("discharges").alias("discharges"),
            F.sum("write_off").alias("total_write_off"),
            F.min_by(drg_code, sort_key).alias("top_drg_code"),
        )
        .join(staging.hospitals, "hospital_id")
        .select(
            "hospital_id",
            "year",
            "state",
            "discharges",
            "total_write_off",
            "top_drg_code",
        )
    )
    return ranking.rank_descending(
        exposure,
        ["state", "year"],
        "total_write_off",
        "state_rank",
        crowded=staging.has_crowded_state,
    )


def hospital_scorecard(readmission_mart: DataFrame, cost_mart: DataFrame) -> DataFrame:
    """Aggregate the readmission and cost marts per hospital and year, and full outer join them."""
    admissions = "sum(total_admissions)"
    clinical = readmission_mart.groupBy(
        "hospital_id", F.col("admit_year").alias("year")
    ).agg(
        F.expr(admissions).alias("total_admissions"),
        exact.percent("sum(readmissions)", admissions).alias("readmission_rate_pct"),
        exact.percent("sum(high_risk_patients)", admissions).alias("high_risk_pct"),
    )
    financial = cost_mart.groupBy("hospital_id", "year").agg(
        F.count("*").alias("cost_rows"),
        exact.rate(f"cost_efficiency_flag = '{labels.HIGH_COST}'").alias(
            "high_cost_pct"
        ),
        F.sum("total_write_off_estimate").alias("total_write_off"),
    )
    join_keys = ["hospital_id", "year"]
    return clinical.dropna(subset=join_keys).join(
        financial.dropna(subset=join_keys), join_keys, "full"
    )


def drg_charge_growth(costs: DataFrame) -> DataFrame:
    """Compute year-over-year growth in each DRG's charge per discharge from cleaned costs."""
    window = Window.partitionBy("drg_code").orderBy("year")
    is_consecutive = F.col("year").cast("long") - F.lag("year").over(window) == 1
    discharges = "sum(total_discharges)"
    charges = "sum(avg_covered_charges * total_discharges)"
    change, base = map(
        exact.cents, ("weighted_charges - previous_charges", "previous_charges")
    )
    return (
        costs.filter(
            "drg_code IS NOT NULL AND year IS NOT NULL AND total_discharges > 0"
        )
        .groupBy("drg_code", "year")
        .agg(
            F.expr(discharges).alias("discharges"),
            exact.ratio(charges, discharges).alias("weighted_charges"),
        )
        .withColumn(
            "previous_charges",
            F.when(is_consecutive, F.lag("weighted_charges").over(window)),
        )
        .withColumn("growth_pct", exact.percent(change, base))
    )
