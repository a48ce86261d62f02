"""Daily active devices: first launch per UTC day and device, and the figures built on it.

The first launch of a (log_date, mid) is the launch with the smallest
``(ts, seq)``.  It is computed as a grouped minimum over a struct led by
``ts, seq``, which Spark aggregates partially before the shuffle; a hot
device (a shared kiosk) therefore collapses map-side instead of landing
whole in one task.  Replayed copies of a message do not change a minimum,
so no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import bucket_start_millis, epoch_millis, hours_of_day, millis_to_timestamp
from ..sources.topics import one_per_seq

DAU_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "log_type", "vs", "ts", "log_hour"]
LAUNCH_FIELDS = ["uid", "appid", "area", "os", "ch", "log_type", "vs", "log_hour"]
BATCH_MS = 5_000


def first_launches(launches: DataFrame) -> DataFrame:
    """One row per (log_date, mid): the launch with the smallest (ts, seq), all its fields."""
    first = F.min(F.struct("ts", "seq", *LAUNCH_FIELDS)).alias("_f")
    return (launches.groupBy("log_date", "mid").agg(first)
            .select("log_date", "mid", *[F.col(f"_f.{c}").alias(c) for c in LAUNCH_FIELDS],
                    F.col("_f.ts").alias("ts"), F.col("_f.seq").alias("seq")))


def daily_active_devices(launches: DataFrame) -> DataFrame:
    return first_launches(launches).select(*DAU_COLUMNS)


def first_active_days(launches: DataFrame) -> DataFrame:
    """Each device's earliest log_date: ``mid, first_date``."""
    return launches.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices_by_day(launches: DataFrame) -> DataFrame:
    return (first_active_days(launches).groupBy(F.col("first_date").alias("log_date"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def dau_per_day(launches: DataFrame) -> DataFrame:
    """Number of daily-active rows per log_date (distinct devices of the day)."""
    return launches.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def date_spine(df: DataFrame, date_col: str, name: str) -> DataFrame:
    """Every calendar date from the earliest to the latest value of ``date_col``."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(name))


def dau_daily_series(launches: DataFrame) -> DataFrame:
    per_day = dau_per_day(launches)
    spine = date_spine(per_day, "log_date", "log_date")
    prev = per_day.select(F.date_add("log_date", 1).alias("log_date"), F.col("dau").alias("previous_dau"))
    new = new_devices_by_day(launches)
    out = (spine.join(per_day, "log_date", "left").join(prev, "log_date", "left").join(new, "log_date", "left"))
    return out.select(
        "log_date",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("previous_dau", F.lit(0)).cast("bigint").alias("previous_dau"),
        F.coalesce("new_devices", F.lit(0)).cast("bigint").alias("new_devices"),
    )


def first_launch_hour_counts(launches: DataFrame) -> DataFrame:
    """Daily-active rows per (log_date, log_hour of the first launch)."""
    return (first_launches(launches).groupBy("log_date", F.col("log_hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_comparison(counts: DataFrame, date_col: str, day, value_type: str) -> DataFrame:
    """24 rows for ``day``: ``hour, today, yesterday`` from ``counts(date_col, hour, n)``; gaps are 0."""
    spark = counts.sparkSession
    d = F.to_date(F.lit(day)) if isinstance(day, str) else F.lit(day)
    zero = F.lit(0).cast(value_type)
    agg = (counts.where(F.col(date_col).isin(d, F.date_sub(d, 1)))
           .groupBy("hour")
           .agg(F.sum(F.when(F.col(date_col) == d, F.col("n"))).alias("today"),
                F.sum(F.when(F.col(date_col) == F.date_sub(d, 1), F.col("n"))).alias("yesterday")))
    return (hours_of_day(spark).join(agg, "hour", "left")
            .select("hour", F.coalesce(F.col("today").cast(value_type), zero).alias("today"),
                    F.coalesce(F.col("yesterday").cast(value_type), zero).alias("yesterday"))
            .orderBy("hour"))


def hourly_comparison_all_days(counts: DataFrame, date_col: str, value_type: str) -> DataFrame:
    """For every date of the data, 24 hours of ``today`` and the previous day's ``yesterday``."""
    zero = F.lit(0).cast(value_type)
    grid = date_spine(counts, date_col, date_col).select(
            date_col, F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)),
                                            lambda h: F.lpad(h.cast("string"), 2, "0"))).alias("hour"))
    today = counts.select(date_col, "hour", F.col("n").alias("today"))
    yesterday = counts.select(F.date_add(date_col, 1).alias(date_col), "hour", F.col("n").alias("yesterday"))
    return (grid.join(today, [date_col, "hour"], "left").join(yesterday, [date_col, "hour"], "left")
            .select(date_col, "hour",
                    F.coalesce(F.col("today").cast(value_type), zero).alias("today"),
                    F.coalesce(F.col("yesterday").cast(value_type), zero).alias("yesterday")))


def dau_hourly_comparison(launches: DataFrame, day: str) -> DataFrame:
    return hourly_comparison(first_launch_hour_counts(launches), "log_date", day, "bigint")


def dau_hourly_all_days(launches: DataFrame) -> DataFrame:
    return hourly_comparison_all_days(first_launch_hour_counts(launches), "log_date", "bigint")


def dau_by_area_os(launches: DataFrame) -> DataFrame:
    return (first_launches(launches).groupBy("log_date", "area", "os")
            .agg(F.count(F.lit(1)).alias("devices")))


def dau_by_version_channel(launches: DataFrame) -> DataFrame:
    """Active devices per day, app version and channel of the first launch (text as sent, null its own group)."""
    return (first_launches(launches).groupBy("log_date", "vs", "ch")
            .agg(F.count(F.lit(1)).alias("devices")))


def approx_dau_by_day(launches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (relative std. error ``rsd``)."""
    return launches.groupBy("log_date").agg(F.approx_count_distinct("mid", rsd).cast("double").alias("approx_devices"))


def approx_hourly_active_devices(launches: DataFrame, actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    seen = launches.select("mid", "log_date", "log_hour").unionByName(actions.select("mid", "log_date", "log_hour"))
    return (seen.groupBy("log_date", "log_hour")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("approx_devices")))


def seen_devices(dau: DataFrame) -> DataFrame:
    """The distinct (log_date, mid) pairs already in a daily-active table."""
    return dau.select("log_date", "mid").distinct()


def drop_seen_devices(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose (log_date, mid) is not yet in ``seen`` (an anti-join on the pair)."""
    return launches.join(seen, ["log_date", "mid"], "left_anti")


def with_arrival_batch(df: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Adds ``batch_ms``: start of the epoch-aligned arrival interval holding the row."""
    return df.withColumn("batch_ms", bucket_start_millis(epoch_millis("arrival"), batch_ms))


def dau_first_arrival_incremental(launches: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Per (log_date, mid), the first launch of the earliest arrival batch that brought the pair.

    This is what an incremental load that drops already-seen pairs keeps: the
    lexicographic minimum of (batch, ts, seq) in one partial aggregation.
    """
    b = with_arrival_batch(launches, batch_ms)
    first = F.min(F.struct("batch_ms", "ts", "seq", *LAUNCH_FIELDS)).alias("_f")
    return (b.groupBy("log_date", "mid").agg(first)
            .select("log_date", "mid", *[F.col(f"_f.{c}").alias(c) for c in LAUNCH_FIELDS if c != "log_hour"],
                    F.col("_f.ts").alias("ts"), F.col("_f.log_hour").alias("log_hour"),
                    millis_to_timestamp(F.col("_f.batch_ms")).alias("batch_start")))


def dau_dedup_counts(launches: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Per arrival batch: launches, launches of pairs unseen before, and new pairs.

    Launches are first reduced to counts per (pair, batch), so a device with
    thousands of launches contributes one row per batch, not one per launch.
    """
    per = (with_arrival_batch(one_per_seq(launches), batch_ms)
           .groupBy("log_date", "mid", "batch_ms").agg(F.count(F.lit(1)).alias("n")))
    first = per.withColumn("first_ms", F.min("batch_ms").over(Window.partitionBy("log_date", "mid")))
    new = F.col("batch_ms") == F.col("first_ms")
    return (first.groupBy("batch_ms")
            .agg(F.sum("n").alias("launches"),
                 F.sum(F.when(new, F.col("n")).otherwise(0)).alias("unseen"),
                 F.count_if(new).alias("new_pairs"))
            .select(millis_to_timestamp("batch_ms").alias("batch_start"),
                    F.col("launches").cast("bigint"), F.col("unseen").cast("bigint"),
                    F.col("new_pairs").cast("bigint")))
