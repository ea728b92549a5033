"""Versioned Parquet tables.

A table is a folder of ``version=NNNNNNNN`` subfolders. Readers take the highest version
whose write has committed (``_SUCCESS`` present), so a rewrite or refresh never exposes a
half-written table and a failed one leaves the previous version readable. Older versions
are left in place for the table's owner to expire; this code never deletes a path it was
given.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_APPEND = "_append-"  # readers skip folders whose names start with an underscore
_VERSION = re.compile(r"version=(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.search(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:08d}"


def current_path(spark: SparkSession, root: str) -> str | None:
    v = _versions(spark, root)
    return version_path(root, v[-1]) if v else None


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The committed current version, or ``None`` when the table has none yet."""
    path = current_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_new_version(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version; readers switch to it once its commit marker exists."""
    versions = _versions(spark, root)
    fs, p, jvm = _fs(spark, root)
    taken = [int(m.group(1)) for s in (fs.listStatus(p) if fs.exists(p) else [])
             if (m := _VERSION.search(s.getPath().getName()))]
    target = version_path(root, max(taken + versions + [0]) + 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def append_to_current(spark: SparkSession, df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the current version (creating the first one when needed), as a whole or not at all.

    The rows are written to a hidden folder of the version first. Once that write has committed, its files move to
    their places; if the run stops between, the next append moves the rest (``finish_appends``) before it looks up
    what is stored. A write that did not commit is never read."""
    path = current_path(spark, root)
    if path is None:
        return write_new_version(spark, df, root, partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{_APPEND}{uuid.uuid4().hex}")
    finish_appends(spark, root)
    return path


def finish_appends(spark: SparkSession, root: str) -> None:
    """Move the files of committed appends to their places in the current version. Only the table's writer calls this."""
    path = current_path(spark, root)
    if path is None:
        return
    fs, p, jvm = _fs(spark, path)
    for append in fs.listStatus(p):
        folder = append.getPath()
        if not folder.getName().startswith(_APPEND) or not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            continue
        files = fs.listFiles(folder, True)
        while files.hasNext():
            file = files.next().getPath()
            if file.getName().startswith("part-"):
                place = file.toString()[len(folder.toString()) + 1:]
                target = jvm.org.apache.hadoop.fs.Path(p, place)
                fs.mkdirs(target.getParent())
                if not fs.rename(file, target):
                    raise OSError(f"can't move {file} to {target}")


def rewrite(spark: SparkSession, root: str, transform, first: DataFrame | None = None) -> str:
    """Replace the table with ``transform(current)`` as a new version (e.g. a purge or a
    deduplication); the source version is fully read before the new one is committed.
    A table without a version starts from ``first``."""
    current = read_current(spark, root)
    current = first if current is None else current
    if current is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return write_new_version(spark, transform(current), root)
