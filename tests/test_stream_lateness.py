"""Streams lose nothing to wrong clocks, late records, replaced rows or the end of a feed."""

import itertools

from pyspark.sql import functions as F

from shoplens import publish
from shoplens.operators.ranking import with_positions
from shoplens.sources import sinks, topics
from shoplens.streaming import jobs as sj
from shoplens.streaming.sources import stream_table

from .conftest import rows
from .helpers import action, changes, launch, topic


def _feed(spark, tmp_path, name, batches, start):
    """Run a stream over batches that arrive one after another, restarting it for each."""
    inbox = tmp_path / f"inbox-{name}"
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(str(tmp_path / f"{name}-{i}"))
        file = next((tmp_path / f"{name}-{i}").glob("*.parquet"))
        inbox.mkdir(exist_ok=True)
        (inbox / f"{name}-{i:03d}.parquet").hardlink_to(file)
        sj._finish(start(stream_table(spark, str(inbox), name), str(tmp_path / f"checkpoint-{name}")))


def test_a_fast_clock_does_not_hide_other_devices(spark, tmp_path):
    first = topic(spark, [(1, "2025-03-10 08:00:00", launch("fast", "2025-03-12 08:00:00"))])
    second = topic(spark, [(2, "2025-03-10 08:00:05", launch("a", "2025-03-10 08:00:04")), (3, "2025-03-10 08:00:06", launch("b", "2025-03-10 08:00:05")),
                           (4, "2025-03-10 08:30:00", launch("late", "2025-03-10 08:00:05"))])
    table = str(tmp_path / "dau")
    _feed(spark, tmp_path, "startup_log", [first, second], lambda s, c: sj.start_daily_active_devices(s, table, c))
    assert [m for m, in rows(sj.read_daily_active_devices(spark, table), "mid")] == ["a", "b", "fast"]


def test_alerts_survive_a_fast_clock_and_the_end_of_the_feed(spark, tmp_path):
    seq = itertools.count(1)

    def coupons(minute):
        return [(next(seq), f"2025-03-10 08:{minute}:0{i + 1}", action("m", f"2025-03-10 08:{minute}:0{i}", "coupon", f"u{i}", f"i{i}")) for i in range(3)]

    ahead = [(next(seq), "2025-03-10 08:00:00", action("fast", "2025-03-10 08:40:00", "coupon", "x"))]
    table = str(tmp_path / "alerts")
    _feed(spark, tmp_path, "event_log", [topic(spark, ahead + coupons("01")), topic(spark, coupons("20"))],
          lambda s, c: sj.start_coupon_alerts(s, table, c, 5, 5))
    written = rows(sj.read_alerts(spark, table), "alert_id", "uids")
    assert len(written) == 1 and written[0][1] == ["u0", "u1", "u2"]
    assert sj.read_alerts_at_end(spark, table, 5, 5).count() == 2


def _burst(first_seq, arrived, happened, device):
    """Three accounts take coupons on a device within seconds."""
    return [(first_seq + i, f"2025-03-10 {arrived}:0{i + 1}", action(device, f"2025-03-10 {happened}:0{i}", "coupon", f"u{i}", f"i{i}")) for i in range(3)]


def _partitions(spark, ahead, behind):
    return topic(spark, ahead).unionByName(topic(spark, behind).withColumn("topic_partition", F.lit(1)))


def test_a_lagging_partition_loses_no_alert(spark, tmp_path):
    # partition 1 is read 20 minutes behind partition 0; the accounts of device "both" are spread over the two
    both = _burst(40, "08:25", "08:25", "both")
    batches = [_partitions(spark, _burst(1, "08:20", "08:20", "a"), _burst(10, "08:00", "08:00", "b")),
               _partitions(spark, both[:2], _burst(20, "08:05", "08:05", "c")),
               _partitions(spark, _burst(50, "08:50", "08:50", "d"), both[2:] + _burst(60, "08:30", "08:30", "e"))]
    table = str(tmp_path / "alerts")
    _feed(spark, tmp_path, "event_log", batches, lambda s, c: sj.start_coupon_alerts(s, table, c, 300, 10))
    written = {m for m, in rows(sj.read_alerts(spark, table), "mid")}
    assert written == {"a", "b", "c"} | {"both"} and {m for m, in rows(sj.read_alerts_at_end(spark, table), "mid")} == {"a", "b", "c", "both", "d", "e"}


def test_an_idle_partition_does_not_hold_up_alerts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sj, "IDLE_BATCHES", 2)
    batches = [_partitions(spark, _burst(1, "08:01", "08:01", "a"), [(9, "2025-03-10 08:00:00", action("x", "2025-03-10 08:00:00", "addCart"))]),
               topic(spark, _burst(10, "08:20", "08:20", "b")), topic(spark, _burst(20, "08:40", "08:40", "c"))]
    table = str(tmp_path / "alerts")
    _feed(spark, tmp_path, "event_log", batches[:2], lambda s, c: sj.start_coupon_alerts(s, table, c, 5, 5))
    assert rows(sj.read_alerts(spark, table), "mid") == []
    late = tmp_path / "later"
    late.mkdir()
    batches[2].coalesce(1).write.parquet(str(late / "part"))
    next((late / "part").glob("*.parquet")).rename(tmp_path / "inbox-event_log" / "event_log-009.parquet")
    sj._finish(sj.start_coupon_alerts(stream_table(spark, str(tmp_path / "inbox-event_log"), "event_log"), table, str(tmp_path / "checkpoint-event_log"), 5, 5))
    assert rows(sj.read_alerts(spark, table), "mid") == [("a",), ("b",)]


def test_window_evidence_is_replaced_as_a_window_fills(spark, tmp_path):
    batches = [topic(spark, [(i, f"2025-03-10 08:00:0{i}", action("m", f"2025-03-10 08:00:0{i}", "coupon", f"u{i}"))]) for i in range(1, 4)]
    table = str(tmp_path / "evidence")
    _feed(spark, tmp_path, "event_log", batches, lambda s, c: sj.start_coupon_window_evidence(s, table, c))
    assert rows(sj.read_coupon_window_evidence(spark, table), "mid", "coupon_accounts", "coupon_events", "clicks", "alert") == [("m", 3, 3, 0, True)]


ORDER = {"id": "o1", "create_time": "2025-03-10 08:00:00", "total_amount": "5", "user_id": "u1"}
LINE = {"id": "l1", "order_id": "o1", "sku_id": "s1", "sku_name": "Tea", "order_price": "5"}


def test_records_ninety_minutes_behind_are_routed_once(spark, tmp_path):
    late = (2, "2025-03-10 08:30:00", "order_detail", "INSERT", [LINE])
    feed = [changes(spark, [(1, "2025-03-10 10:00:00", "order_info", "INSERT", [ORDER])]), changes(spark, [late, late]), changes(spark, [late])]
    out = str(tmp_path / "routed")
    _feed(spark, tmp_path, "db_changes", feed, lambda s, c: sj.start_route_change_feed(s, out, c))
    assert rows(sinks.read_batches(spark, out), "seq") == [(1,), (2,)]


def test_sale_detail_without_users_with_late_partner_and_replaced_line(spark, tmp_path):
    feed = [changes(spark, [(1, "2025-03-10 08:00:00", "order_info", "INSERT", [ORDER])]),
            changes(spark, [(2, "2025-03-10 10:00:00", "order_info", "INSERT", [dict(ORDER, id="o2")])]),
            changes(spark, [(3, "2025-03-10 08:05:00", "order_detail", "INSERT", [LINE, dict(LINE, id="l2")])]),
            changes(spark, [(4, "2025-03-10 11:00:00", "order_detail", "INSERT", [dict(LINE, id="l2")])])]
    table = str(tmp_path / "sales")
    _feed(spark, tmp_path, "db_changes", feed, lambda s, c: sj.start_sale_detail(s, str(tmp_path / "no-users"), table, c))
    # l1 pairs though it came late; l2's newest image arrived hours after its order
    assert rows(sj.read_sale_detail(spark, table), "order_detail_id", "user_gender", "user_age") == [("l1", None, 0)]


def test_rerun_of_an_incremental_load_changes_nothing(spark, tmp_path):
    launches = topics.launches(topic(spark, [(i, "2025-03-10 08:00:00", launch(f"m{i}", "2025-03-10 08:00:00")) for i in range(3)]))
    table = str(tmp_path / "dau")
    publish.publish_new_launches(spark, launches.where("seq < 1"), table, 1)
    for _ in range(2):
        publish.publish_new_launches(spark, launches, table, 2)
        assert publish.read_daily_active_devices(spark, table).count() == 3


def test_positions_of_a_wide_table_are_complete(spark):
    wide = spark.range(300_000).select(F.xxhash64("id").alias("score"), *[F.concat(F.lit(f"{c}-"), F.col("id")).alias(f"c{c}") for c in range(6)])
    got = with_positions(wide, [F.desc("score")]).agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (300_000, 300_000, 1, 300_000)
