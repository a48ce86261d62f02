from pyspark.sql import functions as F

from shoplens.operators import activity
from shoplens.sources import topics

from .conftest import rows
from .helpers import launch, topic


def _launches(spark, msgs):
    return topics.launches(topic(spark, msgs))


def test_earliest_launch_wins_regardless_of_arrival(spark):
    l = _launches(spark, [
        (1, "2025-03-10 10:05:01", launch("m", "2025-03-10 10:05:00", uid="late")),
        (2, "2025-03-10 10:10:00", launch("m", "2025-03-10 09:59:00", uid="early")),
        (3, "2025-03-10 23:59:59", launch("n", "2025-03-10 23:59:59")),
        (4, "2025-03-11 00:00:02", launch("n", "2025-03-11 00:00:01")),
        (5, "2025-03-10 12:00:00", launch("MID", "2025-03-10 12:00:00")),
    ])
    dau = activity.daily_active_devices(l)
    got = rows(dau, "log_date", "mid", "uid", "log_hour")
    assert [(str(d), m, u, h) for d, m, u, h in got] == [
        ("2025-03-10", "MID", "u1", "12"), ("2025-03-10", "m", "early", "09"),
        ("2025-03-10", "n", "u1", "23"), ("2025-03-11", "n", "u1", "00")]


def test_tie_on_ts_broken_by_seq(spark):
    l = _launches(spark, [(9, "2025-03-10 10:00:01", launch("m", "2025-03-10 10:00:00", uid="b")),
                          (3, "2025-03-10 10:00:02", launch("m", "2025-03-10 10:00:00", uid="a"))])
    assert rows(activity.daily_active_devices(l), "uid") == [("a",)]


def test_hourly_comparison_fills_24_hours(spark):
    l = _launches(spark, [(1, "2025-03-10 11:00:01", launch("m", "2025-03-10 11:00:00"))])
    out = activity.dau_hourly_comparison(l, "2025-03-10").collect()
    assert len(out) == 24 and sum(r["today"] for r in out) == 1 and out[11]["today"] == 1
    assert sum(r["yesterday"] for r in out) == 0


def test_first_arrival_and_dedup_counts(spark):
    # m's day arrives first in batch [0,5) with a later ts, then an earlier launch arrives in a later batch
    l = _launches(spark, [
        (1, "2025-03-10 10:00:01", launch("m", "2025-03-10 10:00:00", uid="first")),
        (2, "2025-03-10 10:00:02", launch("m", "2025-03-10 10:00:01", uid="second")),
        (3, "2025-03-10 10:00:07", launch("m", "2025-03-10 09:00:00", uid="earlier")),
        (4, "2025-03-10 10:00:08", launch("n", "2025-03-10 10:00:08")),
    ])
    inc = activity.dau_first_arrival_incremental(l)
    assert rows(inc, "mid", "uid") == [("m", "first"), ("n", "u1")]
    counts = rows(activity.dau_dedup_counts(l), "launches", "unseen", "new_pairs")
    assert counts == sorted([(2, 2, 1), (2, 1, 1)])


def test_new_devices_and_series(spark):
    l = _launches(spark, [(1, "2025-03-10 10:00:01", launch("a", "2025-03-10 10:00:00")),
                          (2, "2025-03-12 10:00:01", launch("a", "2025-03-12 10:00:00")),
                          (3, "2025-03-12 10:00:02", launch("b", "2025-03-12 10:00:01"))])
    series = [(str(d), a, p, n) for d, a, p, n in rows(activity.dau_daily_series(l))]
    assert series == [("2025-03-10", 1, 0, 1), ("2025-03-11", 0, 1, 0), ("2025-03-12", 2, 0, 1)]
    assert sum(r["new_devices"] for r in activity.new_devices_by_day(l).collect()) == 2


def test_dau_law_on_real_tables(spark, data_root):
    from shoplens import jobs
    folder = f"{data_root}/odd"
    dau = jobs.daily_active_devices(spark, folder)
    pairs = jobs.launches(spark, folder).select("log_date", "mid").distinct().count()
    assert dau.count() == pairs
    hourly = jobs.dau_hourly_all_days(spark, folder).groupBy("log_date").agg(F.sum("today").alias("s"))
    per_day = dau.groupBy("log_date").count()
    assert rows(hourly.join(per_day, "log_date").where("s != count")) == []


def test_hourly_map_and_json_responses(spark):
    import json

    from shoplens.plans import dashboard

    l = _launches(spark, [(1, "2025-03-10 11:00:01", launch("m", "2025-03-10 11:00:00"))])
    hourly = activity.dau_hourly_comparison(l, "2025-03-10")
    body = json.loads(dashboard.realtime_hour_response(hourly).first()["json"])
    assert list(body["today"]) == [f"{h:02d}" for h in range(24)] and body["today"]["11"] == 1
    assert dashboard.hours_to_map(hourly, "today").first()["today"]["11"] == 1
    totals = dashboard.realtime_total(l, spark.createDataFrame([], "create_date date, total_amount decimal(18,2)"), "2025-03-10")
    out = json.loads(dashboard.realtime_total_response(totals).first()["json"])
    assert [x["id"] for x in out] == ["dau", "new_mid", "order_amount"] and "value" not in out[2]


def test_approximate_counts_within_five_percent(spark, data_root):
    from shoplens import jobs

    folder = f"{data_root}/odd"
    l = jobs.launches(spark, folder)
    exact = {r[0]: r[1] for r in l.groupBy("log_date").agg(F.countDistinct("mid")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_dau_by_day(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    a = jobs.actions(spark, folder).where("evid = 'coupon'")
    exact = {(r[0], r[1]): r[2] for r in a.groupBy("log_date", "mid").agg(F.countDistinct("uid")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_coupon_accounts_per_device(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_totals_of_an_empty_day(spark):
    from shoplens.plans import dashboard

    l = _launches(spark, [(1, "2025-03-10 11:00:01", launch("m", "2025-03-10 11:00:00"))])
    orders = spark.createDataFrame([], "create_date date, total_amount decimal(18,2)")
    got = [(r["id"], r["value"]) for r in dashboard.realtime_total(l, orders, "2025-03-12").orderBy("position").collect()]
    assert [(i, None if v is None else int(v)) for i, v in got] == [("dau", 0), ("new_mid", 0), ("order_amount", None)]
