"""Table access and the warehouse folder.

Input tables are Parquet datasets named ``<tables_dir>/<name>.parquet``.
Result tables written by the jobs live under a warehouse folder; by default
it is a fresh folder below the session's checkpoint directory, which on a
cluster is shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("received_ms", T.LongType()),
    ]
)
EVENT_FIELDS = [f.name for f in WEB_EVENT_SCHEMA.fields if f.name != "received_ms"]
WEB_EVENT_FIELDS = [f.name for f in WEB_EVENT_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_web_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_events")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    A single-machine ``local`` session without the setting gets a fresh
    folder of its own; on a cluster a missing setting is an error, since
    results must survive executor loss and a machine-local folder would not.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_warehouse(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
