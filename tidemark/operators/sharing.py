"""A copy of the event log that can be given to outside analysts.

Users are replaced by keyed digests, addresses and query strings are left out, and a
value that only few users have is blanked, since it could single them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.url import domain
from tidemark.sources import store
from tidemark.sources.tables import new_warehouse

#: Columns whose rare values are blanked.
GUARDED = ("event_type", "page_path", "referrer_site", "user_agent")
COLUMNS = ("user_key", *GUARDED, "ts_ms", "duration_ms")


def common_values(rows: DataFrame, min_users: int) -> DataFrame:
    """Values of the guarded columns that at least ``min_users`` users have: field, value.

    Repeats are removed before the shuffle, so the rows of a busy user or a common
    value shrink to one per task.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in GUARDED)))
    users = rows.select(values.alias("v"), "user_key").select("v.*", "user_key").where("value IS NOT NULL").distinct()
    return users.groupBy("field", "value").agg(F.count("user_key").alias("users")).where(F.col("users") >= min_users).drop("users")


def shareable_log(ev: DataFrame, secret: str, min_users: int = 5) -> DataFrame:
    """One row per event, without ids, addresses, query strings and values of fewer than ``min_users`` users.

    Equal users get equal keys, which cannot be traced back without ``secret``.
    """
    rows = ev.select(
        F.sha2(F.concat(F.lit(secret), "user_id"), 256).alias("user_key"),
        "event_type",
        F.regexp_extract("page_url", "^[^?#]*", 0).alias("page_path"),
        domain("referrer").alias("referrer_site"),
        "user_agent",
        "ts_ms",
        "duration_ms",
    )
    # Spark knows the size of a file before it plans, and so sends a short list of values to
    # all tasks. Otherwise it would bring all rows with the same value to one task.
    spark = ev.sparkSession
    folder = new_warehouse(spark, "common-values")
    common_values(rows, min_users).write.partitionBy("field").parquet(folder)
    fields = store.partition_values(spark, folder, "field")
    for column in GUARDED:
        if column not in fields:
            rows = rows.withColumn(column, F.lit(None).cast("string"))
            continue
        common = spark.read.schema("value string").parquet(f"{folder}/field={column}")
        shared = common.select(F.col("value").alias(column), F.lit(True).alias("shared"))
        rows = rows.join(shared, column, "left").withColumn(column, F.when(F.col("shared"), F.col(column))).drop("shared")
    return rows.select(*COLUMNS)
