"""Reading the raw input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("log_posts", "startup_log", "event_log", "db_changes", "dashboard_requests")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Names, sizes and times of a table's files: equal as long as nobody has written to it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files, found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
