"""Crediting purchases to the outside site that last brought the buyer.

Each purchase takes the latest earlier row of its user that names such a site. A
user's rows are cut into days: within a day rows are put in order, and from one day
to the next only the last site is carried, one row a day. So an account that sends a
tenth of all rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.functions.url import domain
from tidemark.operators.events import user_events
from tidemark.sources.tables import WEB_EVENT_FIELDS


def purchase_attribution(ev: DataFrame, own_site: str) -> DataFrame:
    """Purchases and buyers per UTC day and site; the site is null for purchases that none precedes.

    Equal rows count once. Of several sites at the same time the first by code point is taken.
    """
    rows = user_events(ev)
    bought = F.col("event_type") == "purchase"
    site = F.when(~domain("referrer").startswith(own_site), domain("referrer"))
    purchases = rows.where(bought).select(*WEB_EVENT_FIELDS).distinct().select("user_id", "ts_ms", F.lit(1).alias("n"), F.lit(None).cast("string").alias("site"))
    visits = rows.select("user_id", "ts_ms", F.lit(0).alias("n"), site.alias("site")).where("site IS NOT NULL")
    moments = purchases.union(visits).groupBy("user_id", "ts_ms").agg(F.sum("n").alias("n"), F.min("site").alias("site"))
    moments = moments.withColumn("day", utc_day("ts_ms"))

    last = moments.groupBy("user_id", "day").agg(F.max(F.when(F.col("site").isNotNull(), F.struct("ts_ms", "site")))["site"].alias("last"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("user_id", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("user_id", "day").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = moments.withColumn("latest", F.last("site", ignorenulls=True).over(within)).where("n > 0")
    return (
        latest.join(carried, ["user_id", "day"])
        .groupBy("day", F.coalesce("latest", "carried").alias("source"))
        .agg(F.sum("n").alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    )
