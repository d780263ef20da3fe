"""Idempotent micro-batch writes for ``foreachBatch`` sinks.

A micro-batch that is replayed after a restart carries the same batch id and
the same rows. Its output goes to partitions that include the batch id and
is written with dynamic partition overwrite, so a replay replaces its own
earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COL = "batch"
#: Versions of a table that stay readable while a stream keeps replacing it.
KEPT_VERSIONS = 3


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``partition_by`` and the batch id, replacing a replay."""
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )
