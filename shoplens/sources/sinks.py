"""Keyed tables on plain Parquet: idempotent batch writes and newest-row-per-key reads.

An upsert writes one batch of rows into its own ``batch_id=N`` folder with
overwrite, so replaying a batch rewrites only itself.  Readers resolve each
key to its preferred row (for instance the highest ``seq``) across batches.
``compact`` stores the resolved rows in a ``compacted=N`` folder beside the
batches; readers then take it in place of all batches up to N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import new_work_dir

BATCH_COLUMN = "batch_id"
SNAPSHOT = "compacted"
#: Tasks that write into one partition folder of a batch, where the folders are few and large.
FOLDER_WRITERS = 4


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = (), writers: int = FOLDER_WRITERS) -> None:
    """Write one batch of a keyed table; rewriting the same ``batch_id`` replaces it.

    Rows of one partition folder are gathered in ``writers`` tasks first.  Otherwise
    every task writes a file into every folder, and small files take most of the time.
    """
    if partition_by:
        shares = df.withColumn("_share", F.pmod(F.spark_partition_id(), F.lit(writers)))
        writer = shares.repartition(*partition_by, "_share").drop("_share").write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.mode("overwrite").parquet(batch_path(path, batch_id))


def _last_finished(spark: SparkSession, path: str, kind: str) -> int | None:
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def last_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch that a finished snapshot of the table covers."""
    return _last_finished(spark, path, SNAPSHOT)


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The last batch that was written whole."""
    return _last_finished(spark, path, BATCH_COLUMN)


def _read_folders(spark: SparkSession, folders: str, base: str, schema: str | None) -> DataFrame | None:
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(folders)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The last snapshot and all later batches of a keyed table, with their ``batch_id``.

    ``schema`` names all columns, ``batch_id`` included; with it, a table that
    has no rows yet reads as empty.  Without it, that gives None.
    """
    rows = _read_folders(spark, f"{path}/{BATCH_COLUMN}=*", path, schema)
    covered = last_snapshot(spark, path)
    if covered is not None:
        snapshot = f"{path}/{SNAPSHOT}={covered}"
        kept = _read_folders(spark, snapshot, snapshot, schema)
        if kept is not None:
            rows = kept if rows is None else kept.unionByName(rows.where(F.col(BATCH_COLUMN) > covered))
    return spark.createDataFrame([], schema) if rows is None and schema is not None else rows


def newest_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``prefer`` (already directed, e.g. ``desc('seq')``)."""
    w = Window.partitionBy(*keys).orderBy(*prefer)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], prefer: Sequence[Column],
               columns: Sequence[str] | None = None, schema: str | None = None) -> DataFrame | None:
    """Resolved keyed table: one row per key across all written batches.

    ``prefer`` orders candidate rows of one key; the later batch wins ties.
    """
    rows = read_batches(spark, path, schema)
    if rows is None:
        return None
    resolved = newest_per_key(rows, keys, [*prefer, F.col(BATCH_COLUMN).desc()])
    return resolved.select(*(columns or [c for c in rows.columns if c != BATCH_COLUMN]))


def compact(spark: SparkSession, path: str, keys: Sequence[str], prefer: Sequence[Column], partition_by: Sequence[str] = ()) -> int | None:
    """Store the preferred row of each key, so that readers skip the batches written so far.

    Returns the last batch covered, or None for a table without rows.  The
    covered folders stay as they are, for readers that have already begun;
    writing one of them again no longer changes what is read.
    """
    rows = read_batches(spark, path)
    through = None if rows is None else rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if through is None or through == last_snapshot(spark, path):
        return through
    resolved = newest_per_key(rows.where(F.col(BATCH_COLUMN) <= through), keys, [*prefer, F.col(BATCH_COLUMN).desc()])
    resolved.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{SNAPSHOT}={through}")
    return through


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared work folder and read back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_day(df: DataFrame, day: str, label: str) -> DataFrame:
    """``df`` written below the shared work folder, partitioned by ``day``, and read back.

    Days are gathered into few files, large ones into several.
    """
    path = new_work_dir(df.sparkSession, label)
    df.hint("rebalance", day).write.partitionBy(day).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_day_snapshots(snapshot: DataFrame, path: str, batch_id: int, date_col: str) -> None:
    """Writes recomputed rows of whole days; each day's latest snapshot replaces its earlier ones.

    A day that is recomputed to nothing must still carry one marker row
    (all value columns null) so that readers drop its older rows.
    """
    write_batch(snapshot, path, batch_id, partition_by=[date_col])


def read_day_snapshots(spark: SparkSession, path: str, date_col: str, marker_col: str) -> DataFrame | None:
    """Rows of each day's latest snapshot, without marker rows (``marker_col`` null)."""
    rows = read_batches(spark, path)
    if rows is None:
        return None
    latest = rows.groupBy(date_col).agg(F.max(BATCH_COLUMN).alias("_latest"))
    current = rows.join(latest, date_col).where(F.col(BATCH_COLUMN) == F.col("_latest"))
    return current.where(F.col(marker_col).isNotNull()).drop(BATCH_COLUMN, "_latest")
