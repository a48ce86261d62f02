"""Tables that a job keeps between its steps, and offsets over their partitions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_work_dir

PART, RANK = "__part", "__rank"


def texts_of(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` and ``columns`` of ``docs``, with ``text_hash``: with the id, it tells which row a result is about."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text).alias("text_hash"), *columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then survive the loss of executors and do not repeat the work.
    The table stays until the folder is cleared, as lazy results still read it.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query that ends within this block at once, not when memory is tidied up."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def partition_offsets(spark: SparkSession, totals: dict[int, int]) -> tuple[DataFrame, int]:
    """Where each partition starts when they are laid end to end, as a table (``__part``, ``__base``), and the sum.

    The table has one row per partition, so it can be broadcast.
    """
    parts = sorted(totals)
    sums = list(accumulate((totals[p] for p in parts), initial=0))
    return spark.createDataFrame(list(zip(parts, sums[:-1])), f"{PART} int, __base long"), sums[-1]


def numbered(df: DataFrame, order: list[str], name: str, label: str) -> tuple[DataFrame, int]:
    """Number the rows from 0 in the order of ``order``; also returns their count.

    Two passes: the rows are range-partitioned, sorted and stored with their
    rank in the partition; the partitions' row counts then give each its offset.
    """
    ranked = (df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
              .withColumn(PART, F.spark_partition_id())
              .withColumn(RANK, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    table = stored(ranked, label)
    totals = {r[PART]: r["count"] for r in table.groupBy(PART).count().collect()}
    bases, count = partition_offsets(df.sparkSession, totals)
    return (table.join(F.broadcast(bases), PART)
            .withColumn(name, F.col("__base") + F.col(RANK)).drop(PART, RANK, "__base"), count)
