"""Figures after each load equal those of the batch jobs over what had arrived by then."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import activity, orders as order_ops, sales
from shoplens.plans import restated
from shoplens.sources import topics
from shoplens.sources.tables import read_table

from . import helpers


def _figures(startup_log, changes):
    """day -> (dau, orders, amount, sale lines), counted in Python from the tables of the batch jobs."""
    out = {}
    add = lambda day, place, n: out.setdefault(day, [0, 0, None, 0]).__setitem__(place, (out[day][place] or 0) + n)
    for r in activity.daily_active_devices(topics.launches(startup_log)).collect():
        add(r["log_date"], 0, 1)
    for r in order_ops.clean_orders(changes).collect():
        add(r["create_date"], 1, 1)
        if r["total_amount"] is not None:
            add(r["create_date"], 2, r["total_amount"])
    for r in sales.sale_detail_table(changes).collect():
        add(r["dt"], 3, 1)
    return {day: tuple(v) for day, v in out.items()}


def test_each_load_restates_days(spark, data_root, tmp_path):
    late = F.col("arrival") >= F.lit("2025-03-12").cast("timestamp")
    log, changes = (read_table(spark, f"{data_root}/odd", t).where(late) for t in ("startup_log", "db_changes"))
    out = restated.daily_figures_restated(log, changes, str(tmp_path / "stored"), compact_every=3).collect()
    assert len({(r["load_date"], r["day"]) for r in out}) == len(out)
    last = max(r["load_date"] for r in out)
    for load in (date(2025, 3, 14), last):
        known = {}
        for r in sorted(out, key=lambda r: r["load_date"]):
            if r["load_date"] <= load:
                known[r["day"]] = tuple(r)[2:]
        until = F.col("arrival") < F.lit(str(load + timedelta(days=1))).cast("timestamp")
        expected = _figures(log.where(until), changes.where(until))
        assert {d: v for d, v in known.items() if v != (0, 0, None, 0)} == expected


def test_revisions_of_a_day_that_loses_its_rows(spark):
    day, other = date(2025, 3, 1), date(2025, 3, 2)
    figures = spark.createDataFrame([(1, day, None, 1, None, None), (2, day, None, 1, None, None), (3, other, 2, None, None, None)],
                                    "batch_id int, day date, dau bigint, orders bigint, order_amount decimal(28,2), sale_lines bigint")
    got = sorted(tuple(r) for r in restated.revisions(figures, [1, 2, 3]).collect())
    loads = [date(1970, 1, 1) + timedelta(days=n) for n in (1, 3)]
    assert got == [(loads[0], day, 0, 1, None, 0), (loads[1], day, 0, 0, None, 0), (loads[1], other, 2, 0, None, 0)]


def test_one_reading_of_the_tables_serves_all_loads_since_they_were_compacted(spark, tmp_path, monkeypatch):
    """An order moves to another day and back, and its line follows it; the figures are read twice for three loads."""
    order = lambda day, amount: {"id": "o", "user_id": "u", "create_time": f"2025-03-0{day} 10:00:00", "total_amount": amount}
    feed = helpers.changes(spark, [
        (1, "2025-03-01T10:00:00", "order_info", "INSERT", [order(1, "5.00")]),
        (2, "2025-03-01T10:01:00", "order_detail", "INSERT", [{"id": "l", "order_id": "o", "order_price": "5.00"}]),
        (3, "2025-03-02T10:00:00", "order_info", "INSERT", [order(2, None)]),
        (4, "2025-03-03T10:00:00", "order_info", "INSERT", [order(1, "7.00")]),
        (5, "2025-03-03T10:01:00", "order_detail", "INSERT", [{"id": "l", "order_id": "o", "order_price": "7.00"}])])
    log = helpers.topic(spark, [(1, "2025-03-02T10:00:00", helpers.launch("m", "2025-03-01T09:00:00")), (2, "2025-03-03T10:00:00", helpers.launch("m", "2025-03-01T08:00:00"))])
    read, figures = [], restated.stored_figures
    monkeypatch.setattr(restated, "stored_figures", lambda spark, root, loads: read.append(len(loads)) or figures(spark, root, loads))
    out = restated.daily_figures_restated(log, feed, str(tmp_path / "stored"), compact_every=2).collect()
    first, second, third = (date(2025, 3, n) for n in (1, 2, 3))
    assert sorted(tuple(r) for r in out) == [(first, first, 0, 1, Decimal("5.00"), 1), (second, first, 1, 0, None, 0), (second, second, 0, 1, None, 0),
                                             (third, first, 1, 1, Decimal("7.00"), 1), (third, second, 0, 0, None, 0)]
    assert read == [2, 1]


def test_no_loads(spark, data_root, tmp_path):
    log, changes = (read_table(spark, f"{data_root}/odd", t).limit(0) for t in ("startup_log", "db_changes"))
    assert restated.daily_figures_restated(log, changes, str(tmp_path / "stored")).collect() == []
