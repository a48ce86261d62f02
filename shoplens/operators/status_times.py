"""How long orders stay in each status before the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.changes import explode_images, field, shop_rows

HOUR_US = 3_600_000_000
QUANTILES = [("median_hours", 50), ("p90_hours", 90)]


def status_stays(changes: DataFrame) -> DataFrame:
    """One row per unbroken stay of an order in a status: ``id, from_status, to_status, lasted`` (microseconds).

    The last stay of an order has a null ``to_status`` and length.
    """
    rows = shop_rows(changes).where((F.col("table_name") == "order_info") & F.col("event_type").isin("INSERT", "UPDATE"))
    versions = explode_images(rows.select("seq", "executed_at", "row_images").dropDuplicates(["seq"])).select(
        "seq", "row_index", F.unix_micros(F.col("executed_at").cast("timestamp")).alias("at"), field("id").alias("id"), field("order_status").alias("from_status"))
    by_time = Window.partitionBy("id").orderBy("at", "seq", "row_index")
    first = versions.where((F.col("id") != "") & F.col("from_status").isNotNull()).withColumn("before", F.lag("from_status").over(by_time))
    stays = first.where(F.col("before").isNull() | (F.col("before") != F.col("from_status")))
    return stays.select("id", "from_status", F.lead("from_status").over(by_time).alias("to_status"), (F.lead("at").over(by_time) - F.col("at")).alias("lasted"))


def order_status_times(changes: DataFrame) -> DataFrame:
    """Per pair of consecutive statuses: cases, and the hours that half and nine tenths of them don't exceed.

    The exact quantiles are found in two steps: counts per hour tell in which hour a
    quantile lies, and only the durations within that hour are put in order.
    """
    pair = ["from_status", "to_status"]
    lasted = status_stays(changes).groupBy(*pair, "lasted").agg(F.count("*").alias("n")).withColumn("hour", F.floor(F.col("lasted") / HOUR_US))
    hours = lasted.groupBy(*pair, "hour").agg(F.sum("n").alias("n"))
    by_hour = Window.partitionBy(*pair).orderBy("hour")
    totals = F.sum("n").over(Window.partitionBy(*pair))
    hours = hours.select(*pair, "hour", "n", (F.sum("n").over(by_hour) - F.col("n")).alias("before"), totals.alias("cases"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("cases") * q / 100).alias("rank")) for name, q in QUANTILES])
    asked = hours.withColumn("q", F.explode(wanted)).where((F.col("q.rank") > F.col("before")) & (F.col("q.rank") <= F.col("before") + F.col("n")))
    inside = lasted.where("to_status is not null").join(asked.select(*pair, "hour", "before", "q.name", "q.rank"), [*pair, "hour"])
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy(*pair, "name").orderBy("lasted"))
    found = inside.withColumn("so_far", so_far).where(F.col("so_far") >= F.col("rank")).groupBy(*pair).agg(
        *[(F.min(F.when(F.col("name") == name, F.col("lasted"))) / HOUR_US).alias(name) for name, _ in QUANTILES])
    cases = hours.groupBy(*pair).agg(F.sum("n").alias("cases"))
    return cases.join(found, pair, "left").select(*pair, "cases", *[name for name, _ in QUANTILES])
