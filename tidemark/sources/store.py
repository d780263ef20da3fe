"""Files and folders of tables: listing, moving, plain writes, several writes at once and sorted text copies.

Tables whose partitions are replaced later are kept by ``tidemark.sources.versions``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path``."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    prefix = column + "="
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def day_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Data files in the ``day=...`` folders directly under ``path``, with their sizes in bytes."""
    fs, pattern = file_system(spark, f"{path}/day=*/*")
    files = {s.getPath(): s.getLen() for s in fs.globStatus(pattern) or [] if s.isFile()}
    return {p.toString(): n for p, n in files.items() if p.getName()[0] not in "._"}


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ("day",)) -> None:
    """Write a new table; the folder must not exist yet."""
    cols = list(partition_by)
    writer = df.write.mode("errorifexists")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def export_sorted_text(lines: DataFrame, path: str, key: str = "key", line: str = "line") -> None:
    """Write ``line`` as text, globally sorted by ``key`` (range-partitioned sort)."""
    lines.orderBy(F.col(key)).select(line).write.mode("errorifexists").text(path)


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that don't depend on each other side by side; returns their results in order.

    Planning the write of a small table takes longer than the write itself, and the last tasks
    of a large one leave cores idle. All steps end before an error of one of them is raised.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]
