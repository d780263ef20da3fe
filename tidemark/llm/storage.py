"""Files of their own format in shared storage, written and read inside tasks.

Tasks open files by full URI through Arrow's file systems, so the same code
serves a mounted folder, HDFS or an object store. A task never overwrites:
every attempt names its own file, and only the files named in the table that
a job commits count. Files of lost or repeated attempts are left unread.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and host, as tasks on any machine need it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def stored(frame: DataFrame, folder: str) -> DataFrame:
    """Write a table below ``folder`` and return it as read from there.

    Cuts the lineage like a checkpoint, but computes the rows once, and the
    planner starts afresh, which keeps it fast over many rounds.
    """
    path = new_file(folder, "")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _locate(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return pafs.FileSystem.from_uri(uri)


def create_folder(uri: str) -> None:
    file_system, path = _locate(uri)
    file_system.create_dir(path, recursive=True)


def new_file(folder: str, suffix: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str) -> pa.NativeFile:
    file_system, path = _locate(uri)
    return file_system.open_output_stream(path, compression=None)


def open_input(uri: str) -> pa.NativeFile:
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)
