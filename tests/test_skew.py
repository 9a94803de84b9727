"""Tests for data skew handling: no single task processes most of a hot key's rows."""

import re

import pytest
from pyspark.sql import functions as F

from tests import conditions
from tests.records import hospital, patient, stay
from wardbook.analyses import comorbidity
from wardbook.common import as_of, sizing
from wardbook.operators import cleaning, features


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_same_day_fanout_in_small_table_is_distributed(staging_of):
    staging = staging_of(
        patients=[patient()], admissions=[stay(f"A{n}") for n in range(400)]
    )
    assert sizing.is_broadcastable(staging.admissions)
    features_df = features.admission_features(staging)
    assert features_df.count() == 400**2 and largest_partition_share(features_df) < 0.35


def test_handles_more_hot_patients_than_plan_can_inline(
    spark, staging_of, as_if_large, monkeypatch
):
    monkeypatch.setattr(cleaning, "MAX_PATIENT_STAYS", 2)
    patient_ids = [
        *(f"busy{n}" for n in range(1_001) for _ in range(3)),
        *map(str, range(500)),
    ]
    staging = staging_of(
        patients=map(patient, set(patient_ids)),
        admissions=[
            stay(f"A{n}", patient_id=patient_id)
            for n, patient_id in enumerate(patient_ids)
        ],
    )
    assert staging.patients.filter(staging.busy_patients).count() == 1_001
    risk_inputs_df = features.build_risk_inputs(staging)
    assert risk_inputs_df.agg(F.sum("repeats")).first()[0] == 9 * 1_001 + 500
    assert largest_partition_share(risk_inputs_df) < 0.35


def test_large_basket_expansion_is_distributed(spark):
    basket_df = spark.range(1).selectExpr("sequence(1, 600) AS codes", "1L AS stays")
    pairs_df = comorbidity.expand_prefixes(basket_df, ["code_1"]).select(
        F.explode("codes")
    )
    assert (
        pairs_df.count() == 600 * 599 // 2 and largest_partition_share(pairs_df) < 0.35
    )


def test_hot_key_event_replication_is_distributed(spark, monkeypatch):
    monkeypatch.setattr(as_of, "LANE_ROWS", 10)
    events_df = spark.range(400).selectExpr("0 AS key", "id AS day", "id AS event")
    _, replicated_df = as_of._salt_hot_keys(
        events_df, events_df, "key", F.lit(True), "event"
    )
    assert largest_partition_share(replicated_df) < 0.35


def test_partition_count_scales_with_data_size(spark, staging_of, monkeypatch):
    stays_df = staging_of(admissions=[stay(f"A{n}") for n in range(400)]).admissions
    assert (
        sizing.repartition_for_fanout(
            stays_df, growing_to=9 * sizing.REPARTITION_ROWS
        ).rdd.getNumPartitions()
        == 9
    )
    monkeypatch.setattr(sizing, "SPREAD_BYTES", 100)
    assert sizing.repartition_for_fanout(stays_df).rdd.getNumPartitions() > 20


@pytest.mark.parametrize("key", ["patient_id", "hospital_id"])
def test_skew_join_splits_null_patient_and_hot_hospital_keys(
    spark, folder_of, as_if_large, capsys, key
):
    def make_skewed_key(index, hot_key):
        return str(index % 500) if index % 2 else hot_key

    stays = [
        stay(
            f"A{n}",
            patient_id=make_skewed_key(n, None),
            hospital_id=make_skewed_key(n // 2, "0"),
        )
        for n in range(8_000)
    ]
    keys = list(map(str, range(500)))
    folder = folder_of(
        admissions=stays, patients=map(patient, keys), hospitals=map(hospital, keys)
    )
    staging = cleaning.Staging(lambda name: folder.read(name).repartition(4))
    skew_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with conditions.settings(spark, skew_conf):
        enriched_df = features.enriched_admissions(staging)
        assert len(enriched_df.collect()) == len(stays)
        enriched_df.explain()
    assert re.search(rf"Join\(skew=true\) \[{key}", capsys.readouterr().out)
