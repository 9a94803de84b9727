"""Tests for risk scores and marts against hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from tests.records import (
    cost,
    diagnosis,
    hospital,
    collect_by_key,
    collect_values,
    patient,
    stay,
)
from wardbook.common import sizing
from wardbook.operators import cleaning, features
from wardbook.operators.marts import CORRECTED, Marts, build_patient_mart

SAME_DAY_STAYS = [
    stay("A", "2022-01-01", total_charges=100, los_days=0),
    stay("C", "2022-02-01", total_charges=300, los_days=0),
    stay("B", "2022-02-01", total_charges=200, los_days=0),
]


def test_risk_scores_and_tiers(staging_of):
    # Keys: comorbidities, prior admissions, length of stay, ICU hours, age and disposition.
    cases = {
        (0, 0, 1, 0, 30, "Home"): (1.5, "Low"),
        (0, 0, 7, None, 64, None): (10.5, "Low"),
        (2, 0, 8, 0, 30, "Home"): (25, "Medium"),
        (1, 0, 10, 0, 30, "SNF"): (30, "Low"),
        (5, 0, 8, 1, 65, "Home"): (55, "High"),
        (5, 4, 30, 72, 80, "Rehab"): (100, "High"),
        (0, 0, None, 0, 30, "Home"): (100, "High"),
        (0, 1, -4, 0, 30, "SNF "): (-3, "Low"),
    }
    patients, stays, diagnoses = [], [], []
    for index, (
        code_count,
        prior_count,
        los_days,
        icu_hours,
        age,
        disposition,
    ) in enumerate(cases):
        key = str(index)
        patients.append(patient(key, age=age))
        stays += [
            stay(f"{key}-{n}", f"202{n}-01-01", patient_id=key)
            for n in range(prior_count)
        ]
        fields = {
            "los_days": los_days,
            "icu_hours": icu_hours,
            "discharge_disposition": disposition,
        }
        stays.append(stay(key, "2025-01-01", patient_id=key, **fields))
        diagnoses += [diagnosis(f"{key}-{n}", key) for n in range(code_count)]
    staging = staging_of(patients=patients, admissions=stays, diagnoses=diagnoses)
    scored_df = (
        features.admission_features(staging)
        .filter("admit_year = 2025")
        .orderBy("admission_id")
    )
    assert collect_values(scored_df, "readmission_risk_score", "risk_tier") == list(
        cases.values()
    )


def test_same_day_stays_fan_out_unless_count_once_is_set(staging_of):
    staging = staging_of(patients=[patient()], admissions=SAME_DAY_STAYS)

    def get_prior_counts(**options):
        scored_df = features.admission_features(staging, **options)
        return sorted(
            collect_values(scored_df, "admission_id", "prior_admission_count")
        )

    assert get_prior_counts() == [("A", 0), ("B", 1), ("B", 2), ("C", 1), ("C", 2)]
    assert get_prior_counts(count_once=True) == [("A", 0), ("B", 1), ("C", 2)]
    metrics = (
        "total_admissions",
        "total_lifetime_charges",
        "avg_risk_score",
        "high_utiliser",
    )
    assert collect_values(Marts(staging).patients, *metrics) == [(5, 1100, 3.6, True)]
    assert collect_values(Marts(staging, CORRECTED).patients, *metrics) == [
        (3, 600, 3, False)
    ]


def test_marts_do_not_materialize_same_day_fan_out(staging_of, as_if_large):
    stays = [stay(str(index), los_days=0, total_charges=1) for index in range(100_000)]
    mart_df = Marts(staging_of(patients=[patient()], admissions=stays)).patients
    metrics = ("total_admissions", "total_lifetime_charges", "avg_risk_score")
    assert collect_values(mart_df, *metrics) == [(10**10, 10**10, 99.98)]


def test_averages_are_exact_for_repeat_counts_near_int64_limit(staging_of):
    admission = stay("A", los_days=3, total_charges="9999.99", readmitted_30_days=True)
    staging = staging_of(patients=[patient()], admissions=[admission])
    weighted_df = Marts(staging).stays.withColumn("repeats", F.lit(10**17))
    metrics = (
        "personal_readmission_rate_pct",
        "avg_los",
        "avg_charge_per_visit",
        "avg_risk_score",
    )
    assert collect_values(
        build_patient_mart(weighted_df, staging.patients), *metrics
    ) == [(100, 3, 9999.99, 100)]


@pytest.mark.parametrize("most_listed", [0, 10])
def test_prior_admission_counts_are_correct_for_skewed_patient_keys(
    staging_of, as_if_large, monkeypatch, most_listed
):
    monkeypatch.setattr(cleaning, "MAX_PATIENT_STAYS", 2)
    monkeypatch.setattr(sizing, "MAX_HOT_KEYS", most_listed)
    orphan_stays = [stay(f"S{index}", patient_id="nobody") for index in range(3)]
    others = [stay("O", patient_id="P2"), stay("P2", patient_id=None), *orphan_stays]
    staging = staging_of(
        patients=[patient(), patient("P2")], admissions=SAME_DAY_STAYS + others
    )
    assert staging.admissions.filter(staging.busy_patients).count() == 6
    scored_df = features.admission_features(staging, count_once=True)
    assert collect_by_key(
        scored_df, "admission_id", "patient_id", "prior_admission_count"
    ) == {
        "A": ("P1", 0),
        "B": ("P1", 1),
        "C": ("P1", 2),
        "O": ("P2", 0),
        **dict.fromkeys(["P2", "S0", "S1", "S2"], (None, 0)),
    }


def test_stays_of_dropped_patients_are_grouped_under_null_key(staging_of):
    staging = staging_of(
        patients=[patient("P1", age=None), patient("P2", age=121)],
        admissions=[
            stay("A"),
            stay("B"),
            stay("C", patient_id="P2"),
            stay("D", patient_id=None),
        ],
    )
    actual = collect_values(
        Marts(staging).patients, "patient_id", "total_admissions", "high_utiliser"
    )
    assert actual == [(None, 4, None)]


def test_most_common_diagnosis_and_high_utiliser_edge_cases(staging_of):
    codes = ["J18.9", "a41.9", "J18.9", "A41.9 ", None, None, None]
    stays = [
        stay(str(n), f"201{n}-01-01", primary_diagnosis_code=c)
        for n, c in enumerate(codes)
    ]
    stays += [
        stay("dear", patient_id="P2", total_charges="100000.00"),
        stay("less", patient_id="P3", total_charges="99999.99"),
    ]
    staging = staging_of(
        patients=map(patient, ["P1", "P2", "P3", "P4"]), admissions=stays
    )
    actual = collect_by_key(
        Marts(staging).patients, "patient_id", "most_common_diagnosis", "high_utiliser"
    )
    assert actual == {"P1": ("A41.9", True), "P2": (None, True), "P3": (None, False)}


def test_national_rate_uses_june_unless_corrected(staging_of):
    labels = {
        "2022-01-01": False,
        "2022-01-02": False,
        "2022-06-01": True,
        "2022-06-30": False,
    }
    stays = [stay(day, day, readmitted_30_days=label) for day, label in labels.items()]
    stays.append(stay("no june", "2024-01-01", readmitted_30_days=True))
    staging = staging_of(hospitals=[hospital()], patients=[patient()], admissions=stays)

    def get_national_comparison(marts):
        quarterly_df = marts.readmissions.orderBy("admit_year", "admit_quarter")
        return collect_values(
            quarterly_df, "national_avg_readmission_rate", "vs_national_avg"
        )

    assert get_national_comparison(Marts(staging)) == [(50, -50), (50, 0), (None, None)]
    assert get_national_comparison(Marts(staging, CORRECTED)) == [
        (25, -25),
        (25, 25),
        (100, 0),
    ]


def test_cost_outliers_deviate_by_more_than_25_percent(staging_of):
    groups = {"edge": ["75", "100", "125"], "beyond": ["74.99", "125.01"]}
    costs = [
        cost(c, c, drg_code=code) for code, charges in groups.items() for c in charges
    ]
    mart_df = Marts(
        staging_of(medicare_costs=[*costs, cost("free", "0"), cost("n", None)])
    ).costs
    assert collect_by_key(
        mart_df, "avg_covered_charges", "charge_pct_vs_national", "cost_efficiency_flag"
    ) == {
        74.99: (-25.01, "Low Cost Outlier"),
        75: (-25, "Within Benchmark"),
        100: (0, "Within Benchmark"),
        125: (25, "Within Benchmark"),
        125.01: (25.01, "High Cost Outlier"),
    }


def test_benchmark_is_computed_per_drg_description(staging_of):
    costs = [
        cost("A", "10", drg_description="Hip"),
        cost("B", "30"),
        cost("C", "50", year=None),
    ]
    mart_df = Marts(staging_of(medicare_costs=costs)).costs
    actual = sorted(
        collect_values(mart_df, "avg_covered_charges", "national_avg_charges")
    )
    assert actual == [(10, 10), (10, 30), (30, 10), (30, 30), (50, None)]


def test_max_amounts_do_not_overflow(staging_of):
    max_amount = "999999999999.99"
    costs = [
        cost(
            "A",
            max_amount,
            avg_total_payments=f"-{max_amount}",
            total_discharges=2**31 - 1,
        ),
        cost("B", "0.01", avg_medicare_payments=max_amount, drg_description="other"),
    ]
    mart_df = Marts(staging_of(medicare_costs=costs)).costs.selectExpr(
        "string(max(medicare_payment_ratio))",
        "string(max(charge_pct_vs_national))",
        "string(max(total_write_off_estimate))",
    )
    assert collect_values(mart_df) == [
        ("99999999999999.0000", "9999999999999800.00", "4294967293999957050327.06")
    ]
