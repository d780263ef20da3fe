"""Tables whose partitions are replaced in one step, so that readers always see a whole table.

Data files are never changed. Each write puts new partition folders under
``data/write=<id>`` and then publishes a version: a small file that names, for every
partition, the folder that holds it. A reader takes the newest version, so it sees
either all partitions of a write or none. A write that fails, or loses executors on
the way, publishes nothing. One job at a time may write a table; readers need not wait.

The list has one entry per partition value (a day), whatever the number of rows. A day
usually has a folder of its own. Days that no web log can hold come from wrong clocks:
there may be thousands, with a few rows each, so those of one write share a folder, and
so do all days of small tables that are replaced often. A reader takes from a shared
folder only the days that the list names for it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import store

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Days in this range have folders of their own, others share one.
FIRST_DAY, LAST_DAY = "1990-01-01", "2099-12-31"
PART, SHARED = "part", "shared"

#: Folders that this process wrote; only these may be removed by it.
_written_here: set[str] = set()


@dataclass
class Version:
    number: int
    column: str
    schema: T.StructType
    folders: dict[str, str]  # partition value -> folder below the table's data folder


def _numbers(spark: SparkSession, path: str) -> list[int]:
    files, folder = store.file_system(spark, f"{path}/versions")
    if not files.exists(folder):
        return []
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    return sorted(int(name) for name in names if name.isdigit())


def _load(spark: SparkSession, path: str, number: int) -> Version:
    files, file = store.file_system(spark, f"{path}/versions/{number:010d}")
    source = files.open(file)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()
    return Version(number, found["column"], T.StructType.fromJson(found["schema"]), found["folders"])


def newest(spark: SparkSession, path: str) -> Version | None:
    numbers = _numbers(spark, path)
    return _load(spark, path, numbers[-1]) if numbers else None


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_numbers(spark, path))


def _publish(spark: SparkSession, path: str, version: Version) -> None:
    text = json.dumps({"column": version.column, "schema": version.schema.jsonValue(), "folders": version.folders})
    files, draft = store.file_system(spark, f"{path}/versions/_{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    target = f"{path}/versions/{version.number:010d}"
    if store.path_exists(spark, target):
        raise RuntimeError(f"{path} was written by another job meanwhile")
    store.rename(spark, draft.toString(), target)


def read(spark: SparkSession, path: str, values: Iterable[str] | None = None) -> DataFrame:
    """The newest version of a table; with ``values``, only those partitions."""
    version = newest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    return _open(spark, path, version, version.folders if values is None else map(str, values))


def _is_shared(folder: str) -> bool:
    return folder.endswith(f"/{PART}={SHARED}")


def _open(spark: SparkSession, path: str, version: Version, values: Iterable[str]) -> DataFrame:
    wanted = {v: version.folders[v] for v in values if v in version.folders}
    own = [folder for folder in wanted.values() if not _is_shared(folder)]
    shared = {v: folder for v, folder in wanted.items() if _is_shared(folder)}
    found = []
    if own:
        found.append(spark.read.schema(version.schema).parquet(*(f"{path}/data/{folder}" for folder in own)))
    if shared:
        reader = spark.read.schema(T.StructType([*version.schema.fields]).add("write", "string")).option("basePath", f"{path}/data")
        rows = reader.parquet(*(f"{path}/data/{folder}" for folder in sorted(set(shared.values()))))
        current = ", ".join(f"'{folder.split('/')[0]}/{v}'" for v, folder in shared.items())
        found.append(rows.where(f"concat('write=', write, '/', CAST(`{version.column}` AS STRING)) IN ({current})").select(*version.schema.names))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], version.schema)


def read_range(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The partitions whose values lie from ``first`` to ``last``, both included; no other files are opened."""
    version = newest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table at {path}")
    inside = [v for v in version.folders if v != NO_VALUE and (first is None or first <= v) and (last is None or v <= last)]
    return _open(spark, path, version, inside)


def _written(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Partition values that a write has rows for, with their folders."""
    parts = store.partition_values(spark, folder, PART)
    found = {v: f"{PART}={v}" for v in parts if v != SHARED}
    if SHARED in parts:
        days = spark.read.schema(f"`{column}` date").parquet(f"{folder}/{PART}={SHARED}").select(F.col(column).cast("string")).distinct()
        found |= {r[0]: f"{PART}={SHARED}" for r in days.collect()}
    return found


def replace(
    df: DataFrame, path: str, column: str, values: Iterable[str] | None = None, whole: bool = False, together: bool = False
) -> list[str]:
    """Replace partitions of a table by the rows of ``df``; creates the table if there is none.

    ``column`` holds dates. ``values`` names the partitions to replace: those without rows are cleared.
    Without it, the ones that ``df`` has rows for are. Other partitions stay as they
    are, unless ``whole`` asks for a table of ``df`` alone. ``df`` may read the table itself.
    ``together`` puts all days into one folder, for small tables that are replaced often, and writes it as one file. Returns the values that have rows now.
    """
    spark = df.sparkSession
    before = newest(spark, path)
    write = f"write={uuid.uuid4().hex}"
    day = F.col(column)
    usual = F.lit(False) if together else day.between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    part = F.when(day.isNull(), NO_VALUE).when(usual, day.cast("string")).otherwise(SHARED)
    rows = df.withColumn(PART, part)
    (rows.coalesce(1) if together else rows.hint("rebalance", PART)).write.partitionBy(PART).parquet(f"{path}/data/{write}")
    _written_here.add(f"{path}/data/{write}")
    written = _written(spark, f"{path}/data/{write}", column)
    cleared = set(written if values is None else map(str, values))
    if not cleared.issuperset(written):
        raise ValueError(f"rows outside of the partitions to replace: {sorted(set(written) - cleared)[:5]}")
    kept = {v: folder for v, folder in before.folders.items() if v not in cleared} if before and not whole else {}
    folders = kept | {v: f"{write}/{folder}" for v, folder in written.items()}
    schema = before.schema if before else T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    _publish(spark, path, Version(before.number + 1 if before else 1, column, schema, dict(sorted(folders.items()))))
    return sorted(written)


def rewrite_shared(spark: SparkSession, path: str) -> None:
    """Write the days in shared folders anew, so that the old folders, which may hold replaced rows, can be deleted."""
    version = newest(spark, path)
    days = [v for v, folder in version.folders.items() if _is_shared(folder)] if version else []
    if days:
        replace(_open(spark, path, version, days), path, version.column, days)


def merge(fresh: DataFrame, path: str, keys: list[str], column: str) -> None:
    """Merge ``fresh`` into a table by ``keys``: fresh rows replace stored ones, stored keys that it lacks stay.

    Only the partitions that ``fresh`` has rows for are read and rewritten. Keys are compared null-safely.
    """
    spark = fresh.sparkSession
    fresh = fresh.checkpoint()
    touched = [NO_VALUE if r[0] is None else str(r[0]) for r in fresh.select(column).distinct().collect()]
    stored, new = read(spark, path, touched).alias("stored"), fresh.select(*keys).alias("new")
    same = [F.col(f"stored.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
    kept = stored.join(new, same, "left_anti")
    replace(kept.unionByName(fresh.select(*kept.columns)), path, column, touched)


def remove_replaced(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Delete partition folders that none of the last ``keep`` versions names.

    Only folders that this process wrote are deleted. Others are returned, for the
    owner of the storage to remove.
    """
    used = {folder for n in _numbers(spark, path)[-keep:] for folder in _load(spark, path, n).folders.values()}
    files, data = store.file_system(spark, f"{path}/data")
    left = []
    for write in files.listStatus(data) if files.exists(data) else []:
        name = write.getPath().getName()
        for part in files.listStatus(write.getPath()):
            folder = f"{name}/{part.getPath().getName()}"
            if not part.isDirectory() or folder in used:
                continue
            if f"{path}/data/{name}" in _written_here:
                files.delete(part.getPath(), True)
            else:
                left.append(f"{path}/data/{folder}")
    return left
