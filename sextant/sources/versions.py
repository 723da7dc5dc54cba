"""Versioned tables: every write is a new folder; readers take the newest complete one.

A Parquet table cannot be overwritten while it is being read, and a failed
overwrite loses it. Instead each version is written to its own folder named
``v=<number>-<unique>``; Spark's commit protocol marks a finished folder with
``_SUCCESS``. The current version is the highest-numbered finished folder, so
readers always see a whole version, a failed write leaves the previous one
current, and nothing is ever deleted or renamed. Folders are listed through
Hadoop's file system API, so this works on any cluster file system.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)-[0-9a-f]+$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every finished version under ``root``, oldest first."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), status.getPath().toString()))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    versions = list_versions(spark, root)
    return versions[-1] if versions else None


def new_version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/v={number:012d}-{uuid.uuid4().hex}"


def write_version(df: DataFrame, root: str, number: int) -> str:
    """Write ``df`` as version ``number`` (a fresh folder) and return its path."""
    path = new_version_path(root, number)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    latest = latest_version(spark, root)
    return None if latest is None else spark.read.parquet(latest[1])


def refresh_table(spark: SparkSession, name: str, select_sql: str, root: str) -> DataFrame:
    """Rebuild a table from a SELECT: write a new version first, then point the view at it.

    If the SELECT or the write fails, the view keeps showing the previous version.
    """
    latest = latest_version(spark, root)
    number = 0 if latest is None else latest[0] + 1
    path = write_version(spark.sql(select_sql), root, number)
    spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.table(name)
