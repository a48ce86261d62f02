"""Distinct devices over weeks and months, from sketches stored per day.

A sketch of a day's devices is a few kilobytes and can be united with others, so
launches are read once, when they are loaded.  Late launches add a further sketch to
their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import sinks

SKETCH_BITS = 14  # 2^14 registers: an error of about 0.8 %
DEVICE_SKETCHES = "sketch binary, log_date date, batch_id int"


def add_device_sketches(launches: DataFrame, table: str, batch_id: int) -> None:
    """Take in one load of launches; loading it again changes nothing."""
    sketches = launches.groupBy("log_date").agg(F.hll_sketch_agg("mid", F.lit(SKETCH_BITS)).alias("sketch"))
    sinks.write_batch(sketches, table, batch_id, partition_by=["log_date"])


def active_devices_between(spark: SparkSession, table: str, first: str, last: str) -> float:
    """About how many devices were active from ``first`` to ``last``; only these days' sketches are read."""
    days = sinks.read_batches(spark, table, DEVICE_SKETCHES).where(F.col("log_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0)


def active_devices_week_month(spark: SparkSession, table: str) -> DataFrame:
    """For every day with launches, the devices of the 7 and of the 30 days that end with it."""
    sketches = sinks.read_batches(spark, table, DEVICE_SKETCHES).groupBy("log_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    counted = sketches.select("sketch", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(29)), lambda d: F.date_add("log_date", d))).alias("later", "log_date"))
    counted = counted.join(sketches.select("log_date"), "log_date", "left_semi")
    estimate = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double")
    return counted.groupBy("log_date").agg(estimate(F.when(F.col("later") < 7, F.col("sketch"))).alias("week_devices"), estimate("sketch").alias("month_devices"))
