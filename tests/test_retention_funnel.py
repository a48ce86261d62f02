"""Retention, visits, purchase funnel, ring orders and current tables on small made-up inputs."""

from shoplens.operators import funnel, retention, rings
from shoplens.publish import publish_shop_tables
from shoplens.sources import changes as change_src, topics

from .conftest import rows
from .helpers import action, changes, launch, topic, ts


def test_retention_counts_returns_after_a_gap(spark):
    raw = topic(spark, [(i, "2025-03-10 00:00:00", launch(mid, t)) for i, (mid, t) in enumerate([
        ("a", "2025-03-10 08:00:00"), ("a", "2025-03-10 09:00:00"), ("a", "2025-03-13 08:00:00"),
        ("b", "2025-03-10 23:59:59"), ("c", "2025-03-13 00:00:00")])])
    got = [r[1:] for r in rows(retention.device_retention(topics.launches(raw)))]
    assert got == [(0, 2, 2, 1.0), (3, 2, 1, 0.5), (0, 1, 1, 1.0)]


def test_a_pause_of_just_the_gap_stays_in_the_visit(spark):
    launched = topics.launches(topic(spark, [(1, "2025-03-10 08:00:00", launch("a", "2025-03-10 08:00:00"))]))
    acted = topics.actions(topic(spark, [
        (1, "2025-03-10 08:30:00", action("a", "2025-03-10 08:30:00", "clickItem", uid="u2")),
        (2, "2025-03-10 08:59:59", action("a", "2025-03-10 08:59:59", "addCart")),
        (3, "2025-03-10 09:30:00", action("a", "2025-03-10 09:30:00", "coupon", uid="u1"))]))
    got = rows(retention.app_visits(launched, acted), "launches", "events", "accounts", "clicks", "carts")
    assert got == [(0, 1, 1, 0, 0), (1, 2, 2, 1, 1)]


def test_funnel_needs_the_steps_in_order(spark):
    acted = topics.actions(topic(spark, [(i, "2025-03-10 08:00:00", action("m", f"2025-03-10 {t}", evid, uid=uid, itemid="7"))
                                         for i, (uid, t, evid) in enumerate([
        ("early", "08:00:00", "addCart"), ("early", "09:00:00", "clickItem"),
        ("buyer", "08:00:00", "clickItem"), ("buyer", "08:05:00", "addCart"),
        ("direct", "08:00:00", "clickItem"), ("direct", "12:00:00", "addCart")])]))
    sales = spark.createDataFrame([("buyer", "7", "2025-03-10 08:05:00"), ("direct", "7", "2025-03-10 08:00:00"),
                                   ("early", "7", "2025-03-10 08:59:59"), ("other", "7", "2025-03-10 08:00:00")],
                                  "user_id string, sku_id string, create_time string")
    assert rows(funnel.item_purchase_funnel(acted, sales)) == [("7", 3, 2, 2, 1)]


def test_ring_orders_count_each_order_and_alert_once(spark):
    alerts = spark.createDataFrame([("1", "m1", ["a", "b", "c"]), ("2", "m2", ["c", "d", "e"]), ("3", "m1", ["x", "y", "z"])],
                                   "alert_id string, mid string, uids array<string>")
    orders = spark.createDataFrame([("a", 1.5), ("a", None), ("e", 2.0), ("nobody", 9.0)], "user_id string, total_amount double")
    got = rows(rings.coupon_ring_orders(alerts, orders))
    assert [tuple(map(str, r)) for r in got] == [("a", "5", "2", "2", "2", "3", "3.50"), ("x", "3", "1", "1", "0", "0", "None")]


def test_last_run_change_decides_and_tables_are_stored_apart(spark, tmp_path):
    feed = changes(spark, [
        (5, "2025-03-10 08:00:00", "order_info", "INSERT", [{"id": "o1", "note": None}, {"id": "o2"}]),
        (4, "2025-03-10 09:00:00", "order_info", "UPDATE", [{"id": "o1", "note": "new"}]),
        (6, "2025-03-10 10:00:00", "order_info", "DELETE", [{"id": "o2"}]),
        (7, "2025-03-10 10:00:00", "cart_info", "UPDATE", [{"id": "o2", "note": None}, {"id": ""}, {"note": "no id"}])])
    got = rows(change_src.current_shop_tables(feed))
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [("cart_info", "o2", {"id": "o2", "note": None}, 7), ("order_info", "o1", {"id": "o1", "note": "new"}, 4)]
    assert got[1][4].replace(tzinfo=None) == ts("2025-03-10 09:00:00").replace(tzinfo=None)
    feed.write.parquet(f"{tmp_path}/in/db_changes.parquet")
    publish_shop_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/tables/table_name=cart_info").count() == 1
    assert rows(spark.read.parquet(f"{tmp_path}/out/rejects"), "seq", "row_index", "reason") == [(7, 1, "no_id"), (7, 2, "no_id")]
