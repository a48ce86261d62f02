"""Results do not depend on how the input is partitioned or ordered."""

import pytest

from shoplens.operators import activity, alerts, orders, sales
from shoplens.sources import topics

from .conftest import rows


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _layouts(df):
    return [df.coalesce(1), df.repartition(7), df.orderBy(df.columns[0], ascending=False).repartition(3)]


def test_dau_and_alerts_ignore_layout(spark, odd):
    startup = spark.read.parquet(f"{odd}/startup_log.parquet")
    events = spark.read.parquet(f"{odd}/event_log.parquet")
    dau = [rows(activity.daily_active_devices(topics.launches(s))) for s in _layouts(startup)]
    assert dau[0] == dau[1] == dau[2]
    firsts = [rows(activity.dau_first_arrival_incremental(topics.launches(s))) for s in _layouts(startup)]
    assert firsts[0] == firsts[1] == firsts[2]
    found = [rows(alerts.coupon_alerts(topics.actions(topics.one_per_value(e)), 300, 10)) for e in _layouts(events)]
    assert found[0] == found[1] == found[2]


def test_orders_and_sales_ignore_layout(spark, odd):
    feed = spark.read.parquet(f"{odd}/db_changes.parquet")
    cleaned = [rows(orders.clean_orders(f)) for f in _layouts(feed)]
    assert cleaned[0] == cleaned[1] == cleaned[2]
    sale = [rows(sales.sale_detail_table(f)) for f in _layouts(feed)]
    assert sale[0] == sale[1] == sale[2]
