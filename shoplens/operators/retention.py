"""How long people stay with the app: devices that come back, and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import bucket_start_millis, millis_to_timestamp

VISIT_GAP_MINUTES = 30


def device_retention(launches: DataFrame) -> DataFrame:
    """Per first day and days since: devices first seen that day, those active again, and their share.

    A device's days are gathered in one aggregation and number at most the
    days of the input.
    """
    days = launches.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    seen = days.select(F.array_min("days").alias("first_date"), F.explode("days").alias("day"))
    active = (seen.groupBy("first_date", F.datediff("day", "first_date").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    devices = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("first_date"))
    return (active.withColumn("devices", devices)
            .select("first_date", "days_after", "devices", "active", (F.col("active") / F.col("devices")).alias("retention")))


def app_visits(launches: DataFrame, actions: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Runs of one device's messages that follow each other by at most ``gap_minutes``.

    Messages of one account in one interval of that length always belong
    together, so they are summed up first.  A busy shared device then brings
    a row per account and interval to the window, not one per message.
    """
    gap = gap_minutes * 60_000
    kinds = {"launches": F.col("launch"), "events": ~F.col("launch"), "clicks": F.col("evid") == "clickItem", "carts": F.col("evid") == "addCart"}
    messages = (launches.select("mid", "uid", "ts", F.lit(None).cast("string").alias("evid"), F.lit(True).alias("launch"))
                .unionByName(actions.select("mid", "uid", "ts", "evid", F.lit(False).alias("launch"))))
    spans = messages.groupBy("mid", "uid", bucket_start_millis("ts", gap).alias("interval")).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), *[F.count_if(c).alias(k) for k, c in kinds.items()])
    in_time = Window.partitionBy("mid").orderBy("start", "end", "uid")
    latest_end = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - latest_end > gap, F.lit(True)).cast("int")
    numbered = spans.withColumn("opens", opens).withColumn(
        "visit", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    visits = numbered.groupBy("mid", "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count_distinct("uid").alias("accounts"), *[F.sum(k).alias(k) for k in kinds])
    return visits.select("mid", millis_to_timestamp("start").alias("visit_start"), millis_to_timestamp("end").alias("visit_end"),
                         "launches", "events", "accounts", "clicks", "carts")
