"""Rates and rounded percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_2dp(num: Column, den: Column) -> Column:
    """``num / den`` as a percentage rounded half up to two decimals.

    Computed in doubles in the order floor(num / den * 100 * 100 + 0.5) / 100;
    Spark's ``round(x, 2)`` rounds the decimal value instead and disagrees on
    some ratios. A zero denominator gives 0.
    """
    n = num.cast("double")
    d = den.cast("double")
    return F.when(d == F.lit(0.0), F.lit(0.0)).otherwise(
        F.floor(n / d * F.lit(100.0) * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)
    )


def floor_mean(total: Column, count: Column) -> Column:
    """Exact floor of ``total / count`` for non-negative BIGINT sums; null when count is 0."""
    exact = (total - F.pmod(total, count)).cast("decimal(38,0)") / count.cast("decimal(38,0)")
    return F.when(count > F.lit(0), exact.cast("long"))
