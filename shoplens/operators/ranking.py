"""Distributed 1-based positions in a total order, without a single-partition window.

Rows are range-partitioned on the sort key, numbered inside each range, and
shifted by the row counts of the ranges before them.  Only one row per range
(its count) is combined across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the row's 1-based position in ``order``.

    The rows numbered within their range are stored once in the shared work
    folder; counts and positions both come from that table, so they agree.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    folder = new_work_dir(spark, "positions")
    ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))).write.parquet(folder)
    local = spark.read.schema(ranged.withColumn("_local", F.lit(1)).schema).parquet(folder)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def with_running_total(df: DataFrame, order: str, amount: str, name: str = "total") -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over all rows up to this one, in the order of distinct values of ``order``."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id())
    folder = new_work_dir(spark, "running-total")
    ranged.write.parquet(folder)
    stored = spark.read.schema(ranged.schema).parquet(folder)
    sums = stored.groupBy("_part").agg(F.sum(amount).alias("_n"))
    offsets = sums.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.sum(amount).over(Window.partitionBy("_part").orderBy(order))
    return stored.withColumn("_local", local).join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
