"""The dashboard's reports: headline totals, hourly series, and batches of logged requests.

Requests are answered set-wise: every request is joined to per-day figures
computed once for all requested days, rather than running one query per
request from the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import activity, orders as order_ops

TOTAL_ROWS = [("dau", 1, "daily active devices"), ("new_mid", 2, "new devices"), ("order_amount", 3, "order amount")]
HOURLY_METRICS = ("dau", "order_amount")
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def daily_figures(launches: DataFrame, orders: DataFrame, day_launches: DataFrame | None = None) -> DataFrame:
    """``day, dau, new_mid, order_amount`` for every day with launches or orders.

    ``day_launches`` may restrict the launches counted for ``dau`` to some
    days; first days of devices always come from all ``launches``.
    """
    dau = activity.dau_per_day(launches if day_launches is None else day_launches).withColumnRenamed("log_date", "day")
    new = activity.new_devices_by_day(launches).select(F.col("log_date").alias("day"), F.col("new_devices").alias("new_mid"))
    amount = order_ops.order_amount_by_day(orders).select(F.col("create_date").alias("day"), "order_amount")
    return dau.join(new, "day", "full_outer").join(amount, "day", "full_outer")


def hourly_figures(launches: DataFrame, orders: DataFrame) -> DataFrame:
    """``metric, d, hour, n``: first launches and order amounts of each hour that has any."""
    value = F.col("n").cast("decimal(28,2)").alias("n")
    dau = activity.first_launch_hour_counts(launches).select(F.lit("dau").alias("metric"), F.col("log_date").alias("d"), "hour", value)
    amount = order_ops.amount_hour_sums(orders).select(F.lit("order_amount").alias("metric"), F.col("create_date").alias("d"), "hour", value)
    return dau.unionByName(amount)


def realtime_total(launches: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Three rows: 'dau', 'new_mid', 'order_amount' for ``day`` (counts 0 when absent, amount null)."""
    d = F.to_date(F.lit(day))
    dau = launches.where(F.col("log_date") == d).agg(F.count_distinct("mid").alias("v"))
    new = activity.first_active_days(launches).where(F.col("first_date") == d).agg(F.count(F.lit(1)).alias("v"))
    amount = orders.where(F.col("create_date") == d).agg(F.sum("total_amount").alias("v"))
    parts = []
    for (rid, pos, name), df in zip(TOTAL_ROWS, (dau, new, amount)):
        parts.append(df.select(F.lit(rid).alias("id"), F.lit(pos).cast("int").alias("position"), F.lit(name).alias("name"),
                               F.col("v").cast("decimal(28,2)").alias("value")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def split_realtime_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(served, rejected) requests of the 'realtime-total' and 'realtime-hour' endpoints."""
    r = requests.where(F.col("endpoint").isin("realtime-total", "realtime-hour"))
    date_ok = F.coalesce(F.col("req_date").rlike(DATE_SHAPE) & F.try_to_date("req_date", "yyyy-MM-dd").isNotNull(), F.lit(False))
    metric_ok = (F.col("endpoint") == "realtime-total") | F.coalesce(F.col("metric").isin(*HOURLY_METRICS), F.lit(False))
    reason = F.when(~date_ok, F.lit("bad_date")).when(~metric_ok, F.lit("unsupported_metric"))
    r = r.withColumn("reason", reason)
    served = r.where(F.col("reason").isNull()).withColumn("day", F.to_date("req_date"))
    return served, r.where(F.col("reason").isNotNull()).select("request_id", "endpoint", "metric", "req_date", "reason")


def realtime_reports_for_requests(requests: DataFrame, launches: DataFrame, orders: DataFrame) -> DataFrame:
    """``request_id, label, today, yesterday`` for every served realtime request."""
    served, _ = split_realtime_requests(requests)
    # Only the requested days and the days before them are read: first launches
    # and day sums depend on a day's own rows.  New devices need each device's
    # first day over the whole input, which daily_figures computes before filtering.
    days = served.select("day").unionByName(served.select(F.date_sub("day", 1).alias("day"))).distinct()
    launches_needed = launches.join(days.withColumnRenamed("day", "log_date"), "log_date", "left_semi")
    orders = orders.join(days.withColumnRenamed("day", "create_date"), "create_date", "left_semi")
    figures = daily_figures(launches, orders, launches_needed)
    totals = served.where(F.col("endpoint") == "realtime-total").join(figures, "day", "left")
    total_rows = totals.select("request_id", F.explode(F.array(
        F.struct(F.lit("dau").alias("label"), F.coalesce(F.col("dau"), F.lit(0)).cast("decimal(28,2)").alias("today")),
        F.struct(F.lit("new_mid").alias("label"), F.coalesce(F.col("new_mid"), F.lit(0)).cast("decimal(28,2)").alias("today")),
        F.struct(F.lit("order_amount").alias("label"), F.col("order_amount").cast("decimal(28,2)").alias("today")),
    )).alias("r")).select("request_id", "r.label", "r.today", F.lit(None).cast("decimal(28,2)").alias("yesterday"))

    hourly = hourly_figures(launches_needed, orders)
    hour_req = served.where(F.col("endpoint") == "realtime-hour").select(
        "request_id", "metric", "day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)),
                                                             lambda h: F.lpad(h.cast("string"), 2, "0"))).alias("hour"))
    today = hourly.select("metric", F.col("d").alias("day"), "hour", F.col("n").alias("today"))
    yesterday = hourly.select("metric", F.date_add("d", 1).alias("day"), "hour", F.col("n").alias("yesterday"))
    zero = F.lit(0).cast("decimal(28,2)")
    hour_rows = (hour_req.join(today, ["metric", "day", "hour"], "left").join(yesterday, ["metric", "day", "hour"], "left")
                 .select("request_id", F.col("hour").alias("label"), F.coalesce("today", zero).alias("today"),
                         F.coalesce("yesterday", zero).alias("yesterday")))
    return total_rows.unionByName(hour_rows)


def hours_to_map(hourly: DataFrame, value: str) -> DataFrame:
    """Folds ``hour, <value>`` rows into one ``map<hour, value>`` row, hours in order."""
    return hourly.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", value)))).alias(value))


def realtime_hour_response(hourly: DataFrame) -> DataFrame:
    """The hourly endpoint's JSON body: ``{"today": {hour: value}, "yesterday": {...}}`` for 24 rows."""
    maps = hourly.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "today")))).alias("today"),
                      F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "yesterday")))).alias("yesterday"))
    return maps.select(F.to_json(F.struct("today", "yesterday")).alias("json"))


def realtime_total_response(totals: DataFrame) -> DataFrame:
    """The totals endpoint's JSON body: a list of ``{id, name, value}`` in position order."""
    rows = totals.agg(F.array_sort(F.collect_list(F.struct("position", "id", "name", "value"))).alias("r"))
    return rows.select(F.to_json(F.transform("r", lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"),
                                                                     x["value"].alias("value")))).alias("json"))
