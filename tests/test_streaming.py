"""Streams over chunked copies of the odd tables equal their batch jobs, also across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import activity, alerts, orders
from shoplens.sources import changes as change_src, sinks, topics
from shoplens.streaming import jobs as sj
from shoplens.streaming.sources import stream_table

from .conftest import rows


def _chunk(spark, src_folder, name, dest, parts, order_col):
    """Writes the table as ``parts`` files in ``order_col`` order, named so file order is stream order."""
    df = spark.read.parquet(f"{src_folder}/{name}.parquet")
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        out = os.path.join(dest, f"staging-{name}-{i}")
        part.coalesce(1).write.mode("overwrite").parquet(out)
        paths.append(out)
    return paths


def _publish(paths, dest, name, upto):
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(dest, f"{name}-{i:03d}.parquet")
        if not os.path.exists(target):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(os.path.join(p, src), target)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _two_phase(spark, tmp_path, odd, name, start, order_col="seq", parts=4):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    staged = _chunk(spark, odd, name, str(tmp_path), parts, order_col)
    ckpt = str(tmp_path / "checkpoint")
    _publish(staged, str(inbox), name, parts // 2)
    sj._finish(start(stream_table(spark, str(inbox), name, max_files_per_trigger=1), ckpt))
    _publish(staged, str(inbox), name, parts)
    sj._finish(start(stream_table(spark, str(inbox), name, max_files_per_trigger=1), ckpt))


def test_stream_dau_equals_batch_after_restart(spark, tmp_path, odd):
    table, hourly = str(tmp_path / "dau"), str(tmp_path / "hourly")
    _two_phase(spark, tmp_path, odd, "startup_log", lambda s, c: sj.start_daily_active_devices(s, table, c, hourly))
    got = sj.read_daily_active_devices(spark, table)
    l = jobs.launches(spark, odd)
    timely = l.where(F.unix_micros("arrival") - F.col("ts") * 1000 <= 600 * 1_000_000)
    expected = activity.daily_active_devices(timely)
    assert rows(got) == rows(expected)
    hours = expected.groupBy("log_date", "log_hour").count()
    assert rows(sj.read_dau_hours(spark, hourly)) == rows(hours)


def _timely_distinct(actions):
    """Events at most 10 s late, then equal value text once (lowest seq), as the stream keeps them."""
    timely = actions.where(F.unix_micros("arrival") - F.col("ts") * 1000 <= 10 * 1_000_000)
    return topics.actions(topics.one_per_value(timely.select("seq", "arrival", "value")))


def test_stream_tumbling_alerts_equal_batch(spark, tmp_path, odd):
    table = str(tmp_path / "alerts")
    _two_phase(spark, tmp_path, odd, "event_log", lambda s, c: sj.start_coupon_alerts(s, table, c, 5, 5))
    got = sj.read_alerts_at_end(spark, table, 5, 5)
    a = topics.actions(spark.read.parquet(f"{odd}/event_log.parquet"))
    timely = _timely_distinct(a)
    expected = alerts.coupon_alerts(timely, 5, 5)
    assert rows(got) == rows(expected)


def test_stream_sliding_alerts_equal_batch(spark, tmp_path, odd):
    table = str(tmp_path / "alerts")
    _two_phase(spark, tmp_path, odd, "event_log", lambda s, c: sj.start_coupon_alerts(s, table, c, 300, 10))
    got = sj.read_alerts_at_end(spark, table, 300, 10)
    a = topics.actions(spark.read.parquet(f"{odd}/event_log.parquet"))
    timely = _timely_distinct(a)
    assert rows(got) == rows(alerts.coupon_alerts(timely, 300, 10))


def test_stream_orders_users_and_routing_equal_batch(spark, tmp_path, odd):
    orders_table, rejects, users_table, routed = (str(tmp_path / n) for n in ("orders", "rejects", "users", "routed"))

    totals = str(tmp_path / "totals")

    def start_all(s, c):
        q1 = sj.start_clean_orders(s, orders_table, rejects, c + "-orders", totals)
        sj._finish(q1)
        q2 = sj.start_latest_users(s, users_table, c + "-users")
        sj._finish(q2)
        return sj.start_route_change_feed(s, routed, c + "-routed")
    _two_phase(spark, tmp_path, odd, "db_changes", start_all)
    feed = jobs.changes(spark, odd)
    cleaned = orders.clean_orders(feed)
    assert rows(sj.read_clean_orders(spark, orders_table)) == rows(cleaned)
    per_hour = cleaned.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(28,2)").alias("order_amount"))
    assert rows(sj.read_order_hours(spark, totals)) == rows(per_hour)
    assert rows(sj.read_latest_users(spark, users_table)) == rows(jobs.latest_users(spark, odd))
    got = sinks.read_batches(spark, routed).select(*change_src.ROUTED_COLUMNS)
    assert got.count() == change_src.route_change_feed(feed).count()
    assert rows(got, "seq", "row_index") == rows(change_src.route_change_feed(feed), "seq", "row_index")


def test_stream_collector_equals_batch(spark, tmp_path, odd):
    out = str(tmp_path / "out")
    _two_phase(spark, tmp_path, odd, "log_posts", lambda s, c: sj.start_collect_app_logs(s, out, c), order_col="post_seq")
    got = sj.read_routed_posts(spark, out)
    assert rows(got) == rows(jobs.collect_app_logs(spark, odd))


def test_stream_sale_detail_uses_buyer_version_current_at_join(spark, odd):
    import duckdb

    from shoplens.operators.sales import DEFAULT_AS_OF

    con = duckdb.connect()
    con.execute(f"CREATE VIEW db_changes AS SELECT * FROM read_parquet('{odd}/db_changes.parquet')")
    sql = f"""
    WITH rec AS (
      SELECT seq, arrival, table_name, event_type, unnest(row_images) AS r, generate_subscripts(row_images, 1) - 1 AS pos
      FROM db_changes WHERE db_name = 'mall' AND entry_type = 'ROWDATA'
    ), o AS (
      SELECT r['id'] AS id, r['user_id'] AS user_id, arrival,
             row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, pos DESC) AS rn
      FROM rec WHERE table_name = 'order_info' AND event_type = 'INSERT' AND r['id'] <> ''
        AND regexp_full_match(r['create_time'], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        AND try_strptime(r['create_time'], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    ), l AS (
      SELECT r['id'] AS id, r['order_id'] AS order_id, arrival,
             row_number() OVER (PARTITION BY r['id'] ORDER BY seq DESC, pos DESC) AS rn
      FROM rec WHERE table_name = 'order_detail' AND event_type = 'INSERT' AND r['id'] <> '' AND r['order_id'] <> ''
    ), u AS (
      SELECT r['id'] AS id, r['gender'] AS gender, r['user_level'] AS level, seq, pos, arrival
      FROM rec WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') AND r['id'] IS NOT NULL
    )
    SELECT l.id, u.gender, u.level FROM l JOIN o ON o.rn = 1 AND o.id = l.order_id
      AND abs(epoch_us(l.arrival) - epoch_us(o.arrival)) <= 600000000
    LEFT JOIN u ON u.id = o.user_id AND u.arrival <= greatest(l.arrival, o.arrival)
    WHERE l.rn = 1
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY u.seq DESC NULLS LAST, u.pos DESC) = 1
    """
    expected = sorted(con.sql(sql).fetchall())
    got = rows(sj.stream_sale_detail(spark, odd, DEFAULT_AS_OF), "order_detail_id", "user_gender", "user_level")
    assert got == expected


def test_order_moving_day_leaves_old_day_totals(spark, tmp_path):
    from .helpers import changes

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    first = changes(spark, [(1, "2025-03-10 08:00:00", "order_info", "INSERT",
                             [{"id": "o1", "create_time": "2025-03-10 08:00:00", "total_amount": "5"},
                              {"id": "o2", "create_time": "2025-03-10 09:00:00", "total_amount": "7"}])])
    second = changes(spark, [(2, "2025-03-11 08:00:00", "order_info", "INSERT",
                              [{"id": "o1", "create_time": "2025-03-11 10:00:00", "total_amount": "6"}])])
    table, totals, ckpt = str(tmp_path / "orders"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    for i, batch in enumerate([first, second]):
        batch.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        src = [f for f in os.listdir(tmp_path / f"stage{i}") if f.endswith(".parquet")][0]
        os.link(tmp_path / f"stage{i}" / src, inbox / f"db_changes-{i:03d}.parquet")
        stream = stream_table(spark, str(inbox), "db_changes", max_files_per_trigger=1)
        sj._finish(sj.start_clean_orders(stream, table, str(tmp_path / "rejects"), ckpt, totals))
    got = [(str(d), h, n, str(a)) for d, h, n, a in rows(sj.read_order_hours(spark, totals))]
    assert got == [("2025-03-10", "09", 1, "7.00"), ("2025-03-11", "10", 1, "6.00")]
