"""Secondary diagnosis analyses: burden per ICD chapter and code co-occurrence."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common.frames import union_all
from wardbook.common.joins import join_lookup, null_safe_join
from wardbook.common.scratch import materialize, working_folder
from wardbook.common.sizing import with_size_stats, repartition_for_fanout
from wardbook.functions import exact
from wardbook.operators import features
from wardbook.operators.cleaning import Staging
from wardbook.schema import LABEL

# Block size for pair generation. Longer code arrays are split into blocks of this many codes.
TILE_CODES = 64


def chapter_burden(staging: Staging) -> DataFrame:
    """Compute diagnosis prevalence and readmission rate per ICD chapter and age group."""
    stays = features.with_patients(staging.admissions, staging.patients)
    stays = materialize(stays.select("admission_id", "patient_id", "age_group", LABEL))
    group_sizes = stays.groupBy("age_group").agg(F.count("*").alias("all_stays"))
    burden = (
        staging.codes.groupBy("admission_id", "icd_chapter")
        .count()
        .join(stays, "admission_id")
        .groupBy("icd_chapter", "age_group")
        .agg(
            F.sum("count").alias("diagnosis_rows"),
            F.count("*").alias("stays"),
            F.count_distinct("patient_id").alias("patients"),
            exact.rate(LABEL).alias("readmission_rate_pct"),
        )
    )
    return null_safe_join(burden, group_sizes, ["age_group"]).select(
        "icd_chapter",
        "age_group",
        "diagnosis_rows",
        "stays",
        "patients",
        exact.percent("stays", "all_stays").alias("prevalence_pct"),
        "readmission_rate_pct",
    )


def _filter_coded_diagnoses(diagnoses: DataFrame) -> DataFrame:
    coded = diagnoses.filter("admission_id IS NOT NULL AND icd_code != ''")
    return coded.select("admission_id", "icd_code")


def _collect_code_sets(diagnoses: DataFrame, min_rows: int) -> DataFrame:
    """Collect each stay's sorted, distinct ``codes`` that occur on at least ``min_rows`` rows.

    An infrequent code cannot be part of a frequent itemset. Pruning bounds each set by the number
    of frequent codes, however many rows the stay has. Sets are partially aggregated before the
    shuffle.
    """
    coded = _filter_coded_diagnoses(diagnoses)
    frequent = (
        coded.groupBy("icd_code")
        .count()
        .filter(F.col("count") >= min_rows)
        .drop("count")
    )
    return (
        join_lookup(coded, with_size_stats(frequent), "icd_code")
        .groupBy("admission_id")
        .agg(F.expr("sort_array(collect_set(icd_code)) AS codes"))
    )


def comorbidity_pairs(
    diagnoses: DataFrame, stays: DataFrame, *, min_stays: int = 5
) -> DataFrame:
    """Return code pairs shared by at least ``min_stays`` stays, with lift and readmission rate."""
    baskets = materialize(
        _collect_code_sets(diagnoses, min_stays)
        .join(stays, "admission_id")
        .select("codes", LABEL)
    )
    code_counts = materialize(
        baskets.selectExpr("explode(codes) AS code").groupBy("code").count()
    )
    pairs = (
        _split_into_pair_blocks(baskets)
        .withColumn("code_a", F.explode("firsts"))
        .withColumn("code_b", F.explode("seconds"))
        .filter("code_a < code_b")
        .groupBy("code_a", "code_b")
        .agg(
            F.count("*").alias("stays"), exact.rate(LABEL).alias("readmission_rate_pct")
        )
        .filter(F.col("stays") >= min_stays)
    )
    lift = f"stays * {baskets.count()}D / (double(stays_a) * stays_b) AS lift"
    return (
        pairs.join(code_counts.toDF("code_a", "stays_a"), "code_a")
        .join(code_counts.toDF("code_b", "stays_b"), "code_b")
        .selectExpr(
            "code_a",
            "code_b",
            "stays",
            "stays_a",
            "stays_b",
            lift,
            "readmission_rate_pct",
        )
    )


def _split_into_pair_blocks(baskets: DataFrame) -> DataFrame:
    """Split each stay's codes into ``firsts`` and ``seconds`` blocks that cover every pair once.

    Blocks of a large basket are spread across tasks, which avoids stragglers without truncating it.
    """
    small_baskets = baskets.filter(f"size(codes) BETWEEN 2 AND {TILE_CODES}")
    split_blocks = (
        baskets.filter(f"size(codes) > {TILE_CODES}")
        .withColumn("row", F.expr(f"explode(sequence(1, size(codes), {TILE_CODES}))"))
        .withColumn(
            "column", F.expr(f"explode(sequence(row, size(codes), {TILE_CODES}))")
        )
        .select(
            F.slice("codes", "row", TILE_CODES).alias("firsts"),
            F.slice("codes", "column", TILE_CODES).alias("seconds"),
            LABEL,
        )
    )
    single_blocks = small_baskets.selectExpr(
        "codes AS firsts", "codes AS seconds", LABEL
    )
    return single_blocks.union(
        repartition_for_fanout(split_blocks, "firsts", "seconds")
    )


def frequent_comorbidity_sets(
    diagnoses: DataFrame,
    *,
    min_support: float = 0.002,
    min_stays: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of 2 to ``max_size`` diagnosis codes.

    As in Apriori, only frequent itemsets are extended, one code at a time. MLlib's FP-growth has
    no size limit and would enumerate every subset of thirty codes shared by a few stays.
    """
    stay_count = (
        _filter_coded_diagnoses(diagnoses)
        .select(F.count_distinct("admission_id"))
        .first()[0]
    )
    min_count = max(min_stays, math.ceil(Fraction(str(min_support)) * stay_count))
    baskets = _collect_code_sets(diagnoses, min_count).filter("size(codes) > 1")
    item_cols, itemsets = ["code_1"], []
    with working_folder(diagnoses.sparkSession, "sets") as folder:
        baskets = materialize(
            baskets.groupBy("codes").agg(F.count("*").alias("stays")), folder
        )
        for size in range(2, max_size + 1):
            prefixes = materialize(expand_prefixes(baskets, item_cols), folder)
            item_cols.append(f"code_{size}")
            candidates = prefixes.withColumn(item_cols[-1], F.explode("codes")).drop(
                "codes"
            )
            counts = candidates.groupBy(*item_cols).agg(F.sum("stays").alias("stays"))
            frequent = materialize(counts.filter(F.col("stays") >= min_count))
            # Keep only the codes that extend each prefix to a frequent itemset.
            baskets = (
                candidates.join(frequent, item_cols, "left_semi")
                .groupBy("basket", *item_cols[:-1], "stays")
                .agg(F.sort_array(F.collect_list(item_cols[-1])).alias("codes"))
            )
            codes_col = F.concat_ws("|", *item_cols).alias("codes")
            itemsets.append(
                frequent.select(codes_col, F.lit(size).alias("set_size"), "stays")
            )
    return union_all(itemsets).withColumn("support", F.col("stays") / stay_count)


def expand_prefixes(baskets: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    """Explode ``codes`` into the last of ``item_cols``, keeping the suffix after each code.

    Identical rows are aggregated under one ``basket`` ID. Large baskets are spread across tasks.
    """
    exploded = repartition_for_fanout(
        baskets.filter("size(codes) > 1"), *item_cols[:-1], "codes"
    ).selectExpr(
        "*", f"posexplode(slice(codes, 1, size(codes) - 1)) AS (place, {item_cols[-1]})"
    )
    suffixes = exploded.selectExpr(
        *item_cols, "slice(codes, place + 2, size(codes)) AS codes", "stays"
    )
    return (
        repartition_for_fanout(suffixes, *item_cols, "codes")
        .groupBy(*item_cols, "codes")
        .agg(F.sum("stays").alias("stays"))
        .withColumn("basket", F.monotonically_increasing_id())
    )
