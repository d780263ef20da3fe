"""Comparing a stored result table with what the event log gives now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_by_day(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Keys per ``day`` with equal values on both sides, with different ones, only in ``fresh`` and only in ``stored``.

    ``keys`` include ``day`` and are unique and never null in both tables, whose columns have the same names. Nulls are equal to nulls.
    """
    values = [c for c in fresh.columns if c not in keys]
    was = stored.select(*keys, F.struct(*values).alias("was"))
    now = fresh.select(*keys, F.struct(*values).alias("now"))
    both = F.col("was").isNotNull() & F.col("now").isNotNull()
    alike = F.col("was").eqNullSafe(F.col("now"))
    return was.join(now, keys, "full").groupBy("day").agg(
        F.count_if(both & alike).alias("same"),
        F.count_if(both & ~alike).alias("changed"),
        F.count_if(F.col("was").isNull()).alias("missing"),
        F.count_if(F.col("now").isNull()).alias("extra"),
    )
