"""Reporting categories: hospital sizes, age groups, stay lengths, ICD chapters and outliers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Labels for consecutive numeric ranges. Nulls get the last label."""

    below: Mapping[int, str]
    otherwise: str

    def of(self, column: str) -> str:
        """Return SQL for the label of the first band whose upper bound exceeds the column value."""
        cases = {f"`{column}` < {bound}": label for bound, label in self.below.items()}
        return _case_when(cases, self.otherwise)


# Bands for bed count, age in years, length of stay in days and annual discharges.
HOSPITAL_SIZE = Bands({100: "Small", 300: "Medium", 600: "Large"}, "Extra-Large")
AGE_GROUP = Bands(
    {18: "Pediatric", 45: "Adult", 65: "Middle-Aged", 75: "Senior"}, "Elderly"
)
STAY_LENGTH = Bands(
    {2: "0-1 days", 4: "2-3 days", 8: "4-7 days", 15: "8-14 days"}, "15+ days"
)
VOLUME_TIER = Bands({50: "Low Volume", 200: "Mid Volume"}, "High Volume")

# ICD-10 chapters and the first letters of their codes.
ICD_CHAPTERS = {
    "Infectious & Parasitic": "AB",
    "Neoplasms": "C",
    "Blood & Immune": "D",
    "Endocrine & Metabolic": "E",
    "Mental & Behavioral": "F",
    "Nervous System": "G",
    "Eye/Ear": "H",
    "Circulatory System": "I",
    "Respiratory System": "J",
    "Digestive System": "K",
    "Skin & Subcutaneous": "L",
    "Musculoskeletal": "M",
    "Genitourinary": "N",
    "Pregnancy & Childbirth": "O",
    "Perinatal": "P",
    "Congenital Malformations": "Q",
    "Symptoms & Signs": "R",
    "Injury & Trauma": "ST",
    "Health Status Factors": "Z",
}

# The cost flags, and how far from its benchmark a charge must be to count as an outlier.
HIGH_COST = "High Cost Outlier"
LOW_COST = "Low Cost Outlier"
WITHIN_BENCHMARK = "Within Benchmark"
OUTLIER_MARGIN = Decimal("0.25")


def _case_when(cases: Mapping[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for condition, label in cases.items()
    )
    return f"CASE {branches} ELSE '{otherwise}' END"


def icd_chapter(code: str) -> str:
    """Return SQL for the ICD-10 chapter of a cleaned diagnosis code, given as a SQL expression."""
    pairs = (
        f"'{letter}', '{name}'"
        for name, letters in ICD_CHAPTERS.items()
        for letter in letters
    )
    return f"coalesce(map({', '.join(pairs)})[left({code}, 1)], 'Other')"


def cost_flag(charges: str, benchmark: str) -> Column:
    """Label charges as outliers if they are strictly more than 25% above or below the benchmark."""
    cases = {
        f"`{charges}` > `{benchmark}` * {1 + OUTLIER_MARGIN}": HIGH_COST,
        f"`{charges}` < `{benchmark}` * {1 - OUTLIER_MARGIN}": LOW_COST,
    }
    return F.expr(_case_when(cases, WITHIN_BENCHMARK))
