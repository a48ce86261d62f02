"""The JSON documents that the dashboard receives, for a whole log of requests at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sales import SALE_COLUMNS
from .dashboard import daily_figures, hourly_figures, split_realtime_requests
from .search_reports import sale_reports_for_requests, split_sale_requests

#: Titles and names that the dashboard shows, with the figures they stand for.
TOTAL_NAMES = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}
SHARE_NAMES = {"性别占比": {"男": "share_m", "女": "share_f"},
               "用户年龄占比": {"20岁以下": "share_under_20", "20岁到30岁": "share_20_to_29", "30岁以上": "share_30_and_over"}}


def _total_responses(requests: DataFrame, figures: DataFrame) -> DataFrame:
    value = lambda k: F.col(k) if k == "order_amount" else F.coalesce(F.col(k), F.lit(0))
    items = [F.struct(F.lit(k).alias("id"), F.lit(name).alias("name"), value(k).cast("decimal(28,2)").alias("value")) for k, name in TOTAL_NAMES.items()]
    return requests.join(figures, "day", "left").select("request_id", F.to_json(F.array(*items)).alias("response"))


def _hour_responses(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Two maps from hour to value; an hour without data has no entry."""
    maps = hourly.groupBy("metric", "d").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "n")))).alias("hours"))
    on = lambda days, name: maps.select("metric", F.date_add("d", days).alias("day"), F.col("hours").alias(name))
    both = requests.join(on(0, "today"), ["metric", "day"], "left").join(on(1, "yesterday"), ["metric", "day"], "left")
    shown = [F.coalesce(c, F.create_map().cast("map<string,decimal(28,2)>")).alias(c) for c in ("today", "yesterday")]
    return both.select("request_id", F.to_json(F.struct(*shown)).alias("response"))


def _share_charts() -> Column:
    options = lambda names: F.array(*[F.struct(F.lit(n).alias("name"), F.col(c).alias("value")) for n, c in names.items()])
    return F.array(*[F.struct(F.lit(title).alias("title"), options(names).alias("options")) for title, names in SHARE_NAMES.items()])


def _sale_responses(requests: DataFrame, sales: DataFrame) -> DataFrame:
    reports = sale_reports_for_requests(requests, sales)
    days = split_sale_requests(requests)[0].select("request_id", F.col("day").alias("dt"))
    listed = reports.select("request_id", F.posexplode("page_ids").alias("place", "order_detail_id")).join(days, "request_id")
    pages = (listed.join(sales, ["dt", "order_detail_id"]).groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct("place", F.struct(*SALE_COLUMNS).alias("row")))).alias("page")))
    body = F.struct("total", _share_charts().alias("stat"), F.coalesce(F.col("page.row"), F.array()).alias("detail"))
    return reports.join(pages, "request_id", "left").select("request_id", F.to_json(body).alias("response"))


def dashboard_responses(requests: DataFrame, launches: DataFrame, orders: DataFrame, sales: DataFrame) -> DataFrame:
    """``request_id, response`` for every served request of all three endpoints; null values have no key."""
    served, _ = split_realtime_requests(requests)
    of = lambda endpoint: served.where(F.col("endpoint") == endpoint)
    return (_total_responses(of("realtime-total"), daily_figures(launches, orders))
            .unionByName(_hour_responses(of("realtime-hour"), hourly_figures(launches, orders)))
            .unionByName(_sale_responses(requests, sales)))
