"""Approximate aggregates from bounded-size sketches, merged map-side regardless of skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^13 registers: at most about 8 kB per sketch, and a standard error of 1.2%.
_LOG_REGISTERS = 13

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# Partial frequent-item sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 64


def patient_sketches(stays: DataFrame) -> DataFrame:
    """Count stays and build a HyperLogLog sketch of patient IDs per hospital and year."""
    # Hash the IDs first because the sketch ignores empty strings, which are valid IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("patient_id"), _LOG_REGISTERS)
    return (
        stays.dropna(subset=["patient_id", "hospital_id"])
        .groupBy("hospital_id", "admit_year")
        .agg(F.count("*").alias("stays"), sketch.alias("sketch"))
    )


def distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per hospital and year, per hospital, per year and overall."""
    levels = F.lit(["hospital_year", "hospital", "year", "all"])
    return (
        sketches.cube("hospital_id", "admit_year")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("stays").alias("stays"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
        .select("level", "hospital_id", "admit_year", "stays", "patients")
    )


def charge_percentiles(stays: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of charges per primary diagnosis and year."""
    percentiles = F.percentile_approx(
        "total_charges", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    group_cols = ("primary_diagnosis_code", "admit_year")
    return (
        stays.filter("total_charges IS NOT NULL")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("stays"), percentiles.alias("amounts"))
        .selectExpr(
            *group_cols,
            "stays",
            "amounts[0] AS p50",
            "amounts[1] AS p90",
            "amounts[2] AS p99",
        )
    )


def frequent_diagnoses(
    diagnoses: DataFrame,
    stays: DataFrame,
    *,
    one_in: int = 1_000,
    error: float = 0.0002,
) -> DataFrame:
    """Find primary and secondary code pairs that occur in at least ``1 / one_in`` of diagnoses.

    Uses a single-pass frequent-items sketch. It never underestimates counts, so there are no false
    negatives, and overestimates by at most ``error`` times the total row count.
    """
    # The sketch's error is 3.5 divided by the size of its hash table, whose load factor is 0.75.
    max_items_tracked = math.ceil(3.5 * 0.75 / error)
    top_k = math.ceil(1 / (1 / one_in - error))
    item_schema = "struct<primary_diagnosis_code: string, icd_code: string>"
    return (
        diagnoses.join(stays, "admission_id")
        .filter("primary_diagnosis_code != '' AND icd_code != ''")
        .selectExpr(
            "to_json(struct(primary_diagnosis_code, icd_code)) AS item",
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        )
        # Without a grouping key, Spark fails on any task that has no sketch to combine.
        .groupBy(F.lit(True))
        .agg(
            F.expr("sum(rows) AS total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows")
        .filter(f"count * {one_in} >= total_rows")
        .withColumn("codes", F.from_json("item", item_schema))
        .selectExpr("codes.*", "count AS estimated_rows", "total_rows")
    )
