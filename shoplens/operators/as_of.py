"""As-of join: each event gets what was known about its key at its time.

Events and versions are laid in one order of time and the best version so far is
carried forward, so the cost follows the number of rows and not the versions of a
key.  The work is cut into days: what a day begins with comes from a small table of
one row per key and day, and a busy key is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import MS_PER_DAY


def join_as_of(events: DataFrame, versions: DataFrame, key: str, time: str, prefer: list[str], found: str = "found", day: int = MS_PER_DAY) -> DataFrame:
    """``events`` with ``found``: the preferred of the key's versions at or before the event, as a struct; null without any.

    ``time`` (a whole number in both tables, of which ``day`` make a day) orders them; of all versions that count, the one
    with the highest ``prefer`` columns wins.  The struct holds these columns first,
    then the versions' others.  An event with a null key or time finds nothing.
    """
    rest = [c for c in versions.columns if c not in (key, time, *prefer)]
    of_day = F.floor(F.col("_time") / day)
    known = versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*prefer, *rest).alias("_version")).withColumn("_day", of_day)
    asked = events.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*events.columns).alias("_event")).withColumn("_day", of_day)
    placed = asked.where(F.col("_key").isNotNull() & F.col("_time").isNotNull())
    lost = asked.where(F.col("_key").isNull() | F.col("_time").isNull())

    days = known.groupBy("_key", "_day").agg(F.max("_version").alias("_top"), F.lit(False).alias("_wanted")).unionByName(
        placed.select("_key", "_day", F.lit(None).cast(known.schema["_version"].dataType).alias("_top"), F.lit(True).alias("_wanted")).distinct())
    days = days.groupBy("_key", "_day").agg(F.max("_top").alias("_top"), F.max("_wanted").alias("_wanted"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_version", F.max("_top").over(before)).where("_wanted and _version is not null").select(
        "_key", "_day", (F.col("_day") * day).alias("_time"), "_version")

    merged = (known.unionByName(carried).withColumn("_side", F.lit(0))
              .unionByName(placed.withColumn("_side", F.lit(1)), allowMissingColumns=True))
    so_far = Window.partitionBy("_key", "_day").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = merged.withColumn("_best", F.max("_version").over(so_far)).where("_side = 1")
    return matched.select("_event.*", F.col("_best").alias(found)).unionByName(
        lost.select("_event.*", F.lit(None).cast(known.schema["_version"].dataType).alias(found)))
