"""Response documents compared with ones written out by hand for small made-up tables."""

import json
from datetime import date
from decimal import Decimal

from shoplens.operators import activity
from shoplens.plans import responses
from shoplens.sources import sinks, topics

from .helpers import launch, topic
from .test_search import SALE_SCHEMA

REQUESTS = "request_id long, endpoint string, metric string, req_date string, keyword string, start_page int, page_size int"


def _responses(spark, requests):
    launches = topics.launches(topic(spark, [
        (1, "2025-03-09 10:00:01", launch("a", "2025-03-09 10:00:00")),
        (2, "2025-03-10 11:00:01", launch("a", "2025-03-10 11:00:00")),
        (3, "2025-03-10 11:30:01", launch("b", "2025-03-10 11:30:00")),
    ]))
    orders = spark.createDataFrame([("1", date(2025, 3, 10), "08", Decimal("12.50")), ("2", date(2025, 3, 10), "09", None)],
                                   "id string, create_date date, create_hour string, total_amount decimal(18,2)")
    day = date(2025, 3, 10)
    sales = spark.createDataFrame([
        ("l1", "o1", "1001", "t", "u1", "s", "M", 25, "1", Decimal("3.00"), "red shoe", day),
        ("l2", "o1", "1001", "t", "u2", "s", None, 0, None, None, "Red hat", day),
        ("l3", "o1", "1001", "t", "u1", "s", "M", 25, "1", Decimal("3.00"), "blue hat", day)], SALE_SCHEMA)
    stored = [sinks.stored_by_day(df, column, "responses-test") for df, column in
              ((activity.first_launches(launches), "log_date"), (orders, "create_date"), (sales, "dt"))]
    out = responses.dashboard_responses(spark.createDataFrame(requests, REQUESTS), *stored).collect()
    assert len({r["request_id"] for r in out}) == len(out)
    return {r["request_id"]: json.loads(r["response"]) for r in out}


def test_totals_and_hours(spark):
    got = _responses(spark, [
        (1, "realtime-total", None, "2025-03-10", None, None, None), (2, "realtime-total", None, "2025-03-20", None, None, None),
        (3, "realtime-hour", "dau", "2025-03-10", None, None, None), (4, "realtime-hour", "order_amount", "2025-03-11", None, None, None),
        (5, "realtime-hour", "visits", "2025-03-10", None, None, None), (6, "realtime-total", None, "10.3.2025", None, None, None)])
    names = {"dau": "新增日活", "new_mid": "新增设备", "order_amount": "新增交易额"}
    assert got == {
        1: [{"id": k, "name": names[k], "value": v} for k, v in (("dau", 2), ("new_mid", 1), ("order_amount", 12.5))],
        2: [{"id": "dau", "name": names["dau"], "value": 0}, {"id": "new_mid", "name": names["new_mid"], "value": 0},
            {"id": "order_amount", "name": names["order_amount"]}],
        3: {"today": {"11": 2}, "yesterday": {"10": 1}},
        4: {"today": {}, "yesterday": {"08": 12.5}}}


def test_sale_report(spark):
    got = _responses(spark, [(1, "sale_detail", None, "2025-03-10", "RED", 2, 1), (2, "sale_detail", None, "2025-03-10", None, 1, 5),
                             (3, "sale_detail", None, "2025-03-10", "red", 0, 5)])
    assert sorted(got) == [1, 2]
    assert got[1]["total"] == 2
    shares = [(s["title"], [(o["name"], o["value"]) for o in s["options"]]) for s in got[1]["stat"]]
    assert shares == [("性别占比", [("男", 50.0), ("女", 0.0)]),
                      ("用户年龄占比", [("20岁以下", 50.0), ("20岁到30岁", 50.0), ("30岁以上", 0.0)])]
    assert got[1]["detail"] == [{"order_detail_id": "l2", "order_id": "o1", "order_status": "1001", "create_time": "t", "user_id": "u2",
                                 "sku_id": "s", "user_age": 0, "sku_name": "Red hat", "dt": "2025-03-10"}]
    assert got[2]["total"] == 0 and got[2]["detail"] == []
