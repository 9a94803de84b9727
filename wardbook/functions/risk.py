"""The rule-based readmission risk score and its tiers.

The score is a weighted sum capped at 100. The tier depends only on the core terms, so it isn't
simply a band of the score. A stay of unknown length scores 100 and is ``High``.

Points are counted in tenths, which keeps all arithmetic in exact integers. Arguments are column
names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per unit of a count, or for a flag that is true.
CORE_COUNTS = {"comorbidity_count": 4, "prior_admission_count": 3, "los_days": 1.5}
CORE_FLAGS = {"had_icu_stay": 10, "medicare_eligible": 8}
EXTRA_FLAGS = {"long_stay_flag": 5, "complex_discharge": 6}

# The score cap, and the minimum core points for the Medium and High tiers.
MAX_SCORE = 100
MEDIUM_THRESHOLD = 20
HIGH_THRESHOLD = 50

# Cleaned discharge dispositions that indicate post-acute care.
COMPLEX_DISPOSITIONS = ("Snf", "Rehab", "Home Health")

TENTHS = 10
CAP = MAX_SCORE * TENTHS
_STEP = round(CORE_COUNTS["prior_admission_count"] * TENTHS)


def _points_sql(flag_weights: Mapping[str, int]) -> str:
    terms = [
        f"{round(weight * TENTHS)}L * {name}" for name, weight in CORE_COUNTS.items()
    ]
    terms += [
        f"if({name}, {weight * TENTHS}, 0)" for name, weight in flag_weights.items()
    ]
    return f"({' + '.join(terms)})"


# SQL for the core points that determine the tier, and for the uncapped total.
CORE_POINTS = _points_sql(CORE_FLAGS)
ALL_POINTS = _points_sql(CORE_FLAGS | EXTRA_FLAGS)


def complex_discharge() -> Column:
    """Return whether the cleaned disposition indicates post-acute care. Never null."""
    return F.col("discharge_disposition").isin(*COMPLEX_DISPOSITIONS).eqNullSafe(True)


def score(points: str) -> Column:
    """Return the capped score as a decimal with one decimal place."""
    return F.expr(f"CAST(least({points}, {CAP}) * 0.1 AS DECIMAL(18, 1))")


def tier(core_points: str) -> Column:
    """Map core points to a risk tier: ``Low``, ``Medium`` or ``High``."""
    return F.expr(
        f"CASE WHEN {core_points} < {MEDIUM_THRESHOLD * TENTHS} THEN 'Low'"
        f" WHEN {core_points} < {HIGH_THRESHOLD * TENTHS} THEN 'Medium' ELSE 'High' END"
    )


# A stay that shares its admission day with others is scored once per stay of that day, each time
# with one more prior admission. Its points form an arithmetic series of ``num_terms`` terms from
# ``start``. The functions below return SQL that aggregates the series without exploding it.


def series_peak(start: str, num_terms: str) -> str:
    """Return the last and highest term, capped."""
    return f"least({start} + ({num_terms} - 1) * {_STEP}, {CAP})"


def series_below(start: str, num_terms: str, limit: int) -> str:
    """Count the terms below ``limit`` points. The count is 0 if the points are null."""
    return f"least({num_terms}, greatest(div({limit * TENTHS + _STEP - 1} - {start}, {_STEP}), 0))"


def series_shortfall(start: str, num_terms: str) -> str:
    """Sum each term's shortfall from the cap. Unlike the sum of the terms, this stays small."""
    num_uncapped = series_below(start, num_terms, MAX_SCORE)
    endpoint_shortfalls = f"{2 * CAP} - {start} - {series_peak(start, num_uncapped)}"
    return f"coalesce(div({num_uncapped} * ({endpoint_shortfalls}), 2), 0)"
