"""Means, rates and ratios that are rounded exactly once, half away from zero.

Spark's ``avg`` uses a double for integers and rounds to six places for decimals, so
``round(avg(x), 2)`` can be off by 0.01: 23 readmissions in 160 stays come out as 14.37%. These
functions use integer division to count half-units of the last decimal place, then round from that.

Arguments are column names or SQL expressions. Results are decimals, and null for a divisor of 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: str) -> str:
    """Return SQL for a monetary amount in integer cents, which are much faster to divide."""
    return f"bigint(({amount}) * 100)"


def quotient(numerator: str, denominator: str, places: int, factor: int = 1) -> str:
    """Return SQL for ``factor * numerator / denominator``, rounded to ``places`` decimals."""
    scale = 2 * factor * 10**places
    divisor = f"nullif({denominator}, 0)"
    bigint_div = (
        f"div(try_cast(try_multiply({numerator}, {scale}L) AS BIGINT), {divisor})"
    )
    decimal_div = f"div(({numerator}) * {scale}BD, {divisor})"
    half_units = f"coalesce({bigint_div}, {decimal_div})"
    return f"CAST({half_units} * 5E-{places + 1}BD AS DECIMAL(18, {places}))"


def ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Divide a number with at most ``places`` decimal places by an integer."""
    return F.expr(quotient(numerator, denominator, places))


def percent(part: str, total: str) -> Column:
    """Return one integer as a percentage of another, to two decimal places."""
    return F.expr(quotient(part, total, places=2, factor=100))


def mean(values: str, places: int = 2) -> Column:
    """Aggregate to the mean of the non-null values, or null if there are none."""
    return ratio(f"sum({values})", f"count({values})", places)


def rate(flags: str) -> Column:
    """Aggregate to the percentage of non-null flags that are true, or null if all are null."""
    return percent(f"count_if({flags})", f"count({flags})")
