"""Staging layer: standardise stored rows and derive the categories that reports group by."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook import schema
from wardbook.common import sizing
from wardbook.common.frames import TableReader
from wardbook.functions import exact, labels, text

# Minimum age for Medicare eligibility, and the length above which a stay is flagged as long.
MEDICARE_AGE = 65
LONG_STAY_DAYS = 7

# Skew thresholds above which a patient's stays or a state's hospitals are split across tasks.
MAX_PATIENT_STAYS = 5_000
MAX_STATE_HOSPITALS = 100_000

# With at least this many same-day stays for a patient, the exploded rows are spread across tasks.
HOT_DAY_STAYS = 100

_VALID_AGE = "age BETWEEN {} AND {}".format(*schema.VALID_AGES)
_VALID_DATES = "coalesce(discharge_date, admit_date) >= admit_date"
_HAS_CHARGES = "avg_covered_charges > 0"
_MONTH_KEY = "date_format(admit_date, 'yyyy-MM')"


@dataclass(frozen=True)
class TableCleaner:
    """Filter to rows with a non-null key that meet ``condition``, and add or replace ``columns``.

    Rules are SQL expressions on the stored columns, so they work for DataFrames and catalog views.
    """

    spec: schema.TableSpec
    columns: Mapping[str, str]
    condition: str = "true"

    def __call__(self, stored: DataFrame) -> DataFrame:
        return stored.filter(self._kept).selectExpr(*self._selected)

    def query(self, source: str) -> str:
        """Return a SQL query that applies the cleaning rules to the table named ``source``."""
        return f"SELECT {', '.join(self._selected)} FROM {source} WHERE {self._kept}"

    @property
    def _kept(self) -> str:
        return f"{self.spec.key} IS NOT NULL AND {self.condition}"

    @property
    def _selected(self) -> list[str]:
        names = dict.fromkeys([*self.spec.columns, *self.columns, "loaded_at"])
        return [
            f"{self.columns[name]} AS {name}" if name in self.columns else name
            for name in names
        ]


clean_hospitals = TableCleaner(
    schema.HOSPITALS,
    {
        "hospital_name": "trim(hospital_name)",
        "state": text.normalise_code("state"),
        "city": "trim(city)",
        "hospital_size": labels.HOSPITAL_SIZE.of("bed_count"),
    },
)

# Medicare eligibility is based on age, not insurance type.
clean_patients = TableCleaner(
    schema.PATIENTS,
    {
        "gender": "upper(gender)",
        "race": text.title_case("race"),
        "insurance_type": text.title_case("insurance_type"),
        "state": "upper(state)",
        "age_group": labels.AGE_GROUP.of("age"),
        "medicare_eligible": f"age >= {MEDICARE_AGE}",
    },
    _VALID_AGE,
)

# Length of stay is used as reported rather than recomputed from the dates.
clean_admissions = TableCleaner(
    schema.ADMISSIONS,
    {
        "admission_type": text.title_case("admission_type"),
        "primary_diagnosis_code": text.normalise_code("primary_diagnosis_code"),
        "discharge_disposition": text.title_case("discharge_disposition"),
        "had_icu_stay": "icu_hours > 0",
        "long_stay_flag": f"los_days > {LONG_STAY_DAYS}",
        "los_bucket": labels.STAY_LENGTH.of("los_days"),
        "admit_year": "year(admit_date)",
        "admit_month": "month(admit_date)",
        "admit_quarter": "quarter(admit_date)",
        "admit_month_key": _MONTH_KEY,
    },
    _VALID_DATES,
)

clean_diagnoses = TableCleaner(
    schema.DIAGNOSES,
    {
        "icd_code": text.normalise_code("icd_code"),
        "icd_chapter": labels.icd_chapter(text.normalise_code("icd_code")),
    },
)

# Derive the share of charges paid by Medicare and the unpaid amount.
clean_costs = TableCleaner(
    schema.COSTS,
    {
        "medicare_payment_ratio": exact.quotient(
            exact.cents("avg_medicare_payments"),
            exact.cents("avg_covered_charges"),
            places=4,
        ),
        "cost_payment_gap": "avg_covered_charges - avg_total_payments",
        "volume_tier": labels.VOLUME_TIER.of("total_discharges"),
    },
    _HAS_CHARGES,
)

CLEANERS = (
    clean_hospitals,
    clean_patients,
    clean_admissions,
    clean_diagnoses,
    clean_costs,
)


def has_valid_age() -> Column:
    """Return the patient filter: age is in range. A null age yields null, dropping the row."""
    return F.expr(_VALID_AGE)


def has_valid_dates() -> Column:
    """Return the stay filter: the admit date is set and any discharge date is not before it."""
    return F.expr(_VALID_DATES)


def has_charges() -> Column:
    """Return the cost filter: charges are positive. Null charges yield null, dropping the row."""
    return F.expr(_HAS_CHARGES)


def month_key() -> Column:
    """Return the admission month, such as ``2022-06``."""
    return F.expr(_MONTH_KEY)


class Staging:
    """Lazy access to the five cleaned tables. ``read_table`` loads a stored table by name."""

    def __init__(self, read_table: TableReader):
        self._read = read_table

    @cached_property
    def hospitals(self) -> DataFrame:
        return clean_hospitals(self._read("hospitals"))

    @cached_property
    def patients(self) -> DataFrame:
        return clean_patients(self._read("patients"))

    @cached_property
    def admissions(self) -> DataFrame:
        return clean_admissions(self._read("admissions"))

    @cached_property
    def diagnoses(self) -> DataFrame:
        return clean_diagnoses(self._read("diagnoses"))

    @cached_property
    def codes(self) -> DataFrame:
        """The admission ID, ICD code and ICD chapter of each diagnosis.

        Assumes stored primary keys are non-null, which avoids reading the largest column.
        """
        column_exprs = (
            f"{sql} AS {name}" for name, sql in clean_diagnoses.columns.items()
        )
        return self._read("diagnoses").selectExpr("admission_id", *column_exprs)

    @cached_property
    def costs(self) -> DataFrame:
        return clean_costs(self._read("medicare_costs"))

    @cached_property
    def busy_patients(self) -> Column | None:
        """A predicate matching hot ``patient_id`` keys (too many stays for one task), or None."""
        return sizing.hot_key_condition(
            self._read("admissions"), "patient_id", MAX_PATIENT_STAYS
        )

    @cached_property
    def crowded_day_pairs(self) -> int:
        """The estimated number of stay pairs sharing a hot ``(patient_id, admit_date)`` key."""
        patient_day_keys = ("patient_id", "admit_date")
        return sizing.estimate_hot_key_pairs(
            self._read("admissions"), patient_day_keys, HOT_DAY_STAYS
        )

    @cached_property
    def has_crowded_state(self) -> bool:
        """Whether any state has too many hospitals to rank in a single task."""
        return (
            sizing.hot_key_condition(self.hospitals, "state", MAX_STATE_HOSPITALS)
            is not None
        )

    def views(self) -> dict[str, DataFrame]:
        """Return all five cleaned tables, keyed by published view name."""
        return {
            "clean_hospitals": self.hospitals,
            "clean_patients": self.patients,
            "clean_admissions": self.admissions,
            "clean_diagnoses": self.diagnoses,
            "clean_costs": self.costs,
        }
