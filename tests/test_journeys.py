"""Test readmission leakage, time to readmission and excess bed days on hand-computed cases."""

import pytest

from tests.records import collect_values, stay
from wardbook.analyses import journeys, utilisation


def test_leakage_is_share_of_known_readmissions_at_other_hospitals(staging_of):
    # Four patients are readmitted within 30 days: one to H1, two to H2, one to an unknown hospital.
    readmissions = {
        "loyal": ("2022-01-10", "H1"),
        "early": ("2022-01-06", "H2"),
        "on day 30": ("2022-02-04", "H2"),
        "untraced": ("2022-01-10", None),
        "on day 31": ("2022-02-05", "H2"),
        "transferred": ("2022-01-05", "H2"),
    }
    stays = [
        stay(name, "2022-01-01", "2022-01-05", patient_id=name) for name in readmissions
    ]
    for name, (admit_date, hospital_id) in readmissions.items():
        stays.append(
            stay(f"{name} again", admit_date, patient_id=name, hospital_id=hospital_id)
        )
    leakage_df = journeys.readmission_leakage(staging_of(admissions=stays))
    assert collect_values(leakage_df) == [("H1", 4, 1, 2, 66.67)]


def test_recent_discharge_is_censored_at_end_of_observation(staging_of):
    # One of four discharged patients is readmitted on day 2. The recent discharge is censored after
    # five days, so two are at risk on day 10 and the survival probability is (3/4) * (1/2).
    stays = [stay(name, "2022-01-01", "2022-01-01", patient_id=name) for name in "ABC"]
    stays += [
        stay("A again", "2022-01-03", patient_id="A"),
        stay("B again", "2022-01-11", patient_id="B"),
        stay("recent", "2022-01-05", "2022-01-06", patient_id="D"),
    ]
    curve_df = journeys.time_to_readmission(staging_of(admissions=stays)).orderBy("day")
    assert collect_values(curve_df, "day", "at_risk", "readmissions") == [
        (2, 4, 1),
        (10, 2, 1),
    ]
    assert collect_values(curve_df, "share_readmitted") == pytest.approx([1 / 4, 5 / 8])


def test_excess_bed_days_are_relative_to_diagnosis_mean(staging_of):
    # Mean length of stay is (2 + 4 + 9) / 3 = 5 days for I50 and 2 days for J18.
    # Null and negative lengths are excluded.
    los_rows = [("H1", "I50", 2), ("H1", "i50 ", 4), ("H2", "I50", 9), ("H1", "J18", 3)]
    los_rows += [("H2", "J18", 1), ("H2", "J18", None), ("H2", "J18", -4)]
    stays = [
        stay(
            str(i), hospital_id=hospital_id, primary_diagnosis_code=code, los_days=days
        )
        for i, (hospital_id, code, days) in enumerate(los_rows)
    ]
    excess_df = utilisation.excess_bed_days(staging_of(admissions=stays).admissions)
    assert sorted(collect_values(excess_df)) == [
        ("H1", 2022, 3, 9, 12, -3),
        ("H2", 2022, 2, 10, 7, 3),
    ]
