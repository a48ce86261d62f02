"""Writes and reads back keyed tables and quarantines; replays and reruns are idempotent."""

import json
import os

from pyspark.sql import functions as F

from shoplens import jobs, publish
from shoplens.sources import sinks

from .conftest import rows


def test_keyed_tables_round_trip_and_replay(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    dau, orders, rejects, users, sales = (str(tmp_path / n) for n in ("dau", "orders", "rejects", "users", "sales"))
    for batch_id in (0, 0, 1):
        publish.publish_daily_active_devices(spark, folder, dau, batch_id)
        publish.publish_clean_orders(spark, folder, orders, rejects, batch_id)
        publish.publish_latest_users(spark, folder, users, batch_id)
        publish.publish_sale_detail(spark, folder, sales, batch_id)
    assert sorted(os.listdir(dau)) == ["batch_id=0", "batch_id=1"]
    assert any(p.startswith("log_date=") for p in os.listdir(f"{dau}/batch_id=0"))
    assert rows(publish.read_daily_active_devices(spark, dau)) == rows(jobs.daily_active_devices(spark, folder))
    assert rows(publish.read_clean_orders(spark, orders)) == rows(jobs.clean_orders(spark, folder))
    assert rows(publish.read_latest_users(spark, users)) == rows(jobs.latest_users(spark, folder))
    assert rows(publish.read_sale_detail(spark, sales)) == rows(jobs.sale_detail_table(spark, folder))
    assert spark.read.parquet(f"{rejects}/batch_id=0").count() > 0


def test_collector_outputs(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "collected")
    publish.publish_collected_logs(spark, folder, out)
    archived = spark.read.json(f"{out}/archive")
    assert archived.count() == spark.read.parquet(f"{folder}/log_posts.parquet").count()
    routed = spark.read.json(f"{out}/topics")
    assert set(r["topic"] for r in routed.select("topic").distinct().collect()) == {"startup", "event"}
    first = routed.where("topic = 'startup'").first()
    assert json.loads(first["value"])["type"] == "startup"
    total = routed.count() + spark.read.parquet(f"{out}/rejects").count()
    assert total == archived.count()


def test_typed_topics_and_routed_changes(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "typed")
    publish.publish_typed_topics(spark, folder, out)
    assert spark.read.parquet(f"{out}/startup_log").count() == jobs.typed_startups(spark, folder).count()
    assert spark.read.parquet(f"{out}/event_log_rejects").where("reason = 'not_json'").count() > 0
    routed = str(tmp_path / "routed")
    publish.publish_routed_changes(spark, folder, routed)
    assert sorted(p for p in os.listdir(routed) if p.startswith("topic=")) == [
        "topic=order", "topic=order_detail", "topic=user"]


def test_incremental_load_keeps_first_arrival(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    table = str(tmp_path / "dau_incremental")
    launches = jobs.launches(spark, folder)
    cut = launches.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    first = publish.publish_new_launches(spark, launches.where(F.col("seq") <= cut), table, 0)
    second = publish.publish_new_launches(spark, launches.where(F.col("seq") > cut), table, 1)
    assert first["before"] == first["after"] and second["after"] < second["before"]
    stored = publish.read_daily_active_devices(spark, table)
    assert stored.count() == launches.select("log_date", "mid").distinct().count()


def test_compaction_keeps_the_resolved_table(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    table = str(tmp_path / "orders")
    assert publish.compact_table(spark, table, "clean_orders") is None
    for batch_id in (0, 1):
        publish.publish_clean_orders(spark, folder, table, str(tmp_path / "rejects"), batch_id)
    expected = rows(publish.read_clean_orders(spark, table))
    assert expected == rows(jobs.clean_orders(spark, folder))
    assert publish.compact_table(spark, table, "clean_orders") == 1
    assert publish.compact_table(spark, table, "clean_orders") == 1
    stored = sinks.read_batches(spark, table)
    assert stored.count() == len(expected)
    assert rows(publish.read_clean_orders(spark, table)) == expected


def test_batches_after_a_snapshot_replace_its_rows(spark, tmp_path):
    table = str(tmp_path / "users")
    write = lambda batch_id, data: sinks.write_batch(spark.createDataFrame(data, "id string, seq long, name string"), table, batch_id)
    prefer = [F.desc("seq")]
    write(0, [("a", 1, "old"), ("b", 2, "kept")])
    write(1, [("a", 3, "new")])
    assert sinks.compact(spark, table, ["id"], prefer) == 1
    write(2, [("a", 4, "newest"), ("b", 1, "late"), ("c", 5, "added")])
    expected = [("a", 4, "newest"), ("b", 2, "kept"), ("c", 5, "added")]
    assert rows(sinks.read_keyed(spark, table, ["id"], prefer)) == expected
    os.mkdir(f"{table}/compacted=2")  # a snapshot that was cut off has no success mark
    assert rows(sinks.read_keyed(spark, table, ["id"], prefer)) == expected
    assert sinks.compact(spark, table, ["id"], prefer) == 2
    # Covered folders are not read: rows put there afterwards stay unseen.
    write(0, [("z", 9, "unseen")])
    assert rows(sinks.read_keyed(spark, table, ["id"], prefer)) == expected


def test_request_answers_and_rejects(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = str(tmp_path / "answers")
    publish.publish_request_answers(spark, folder, out)
    requests = spark.read.parquet(f"{folder}/dashboard_requests.parquet")
    sale_requests = requests.where("endpoint = 'sale_detail'").count()
    served = spark.read.parquet(f"{out}/sale_detail").count()
    rejected = spark.read.parquet(f"{out}/sale_detail_rejects").count()
    assert served + rejected == sale_requests
    reasons = {r["reason"] for r in spark.read.parquet(f"{out}/realtime_rejects").collect()}
    assert reasons <= {"bad_date", "unsupported_metric"} and reasons


def test_dau_quarantine(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    publish.publish_daily_active_devices(spark, folder, str(tmp_path / "dau"), 0, str(tmp_path / "rejects"))
    rej = spark.read.parquet(str(tmp_path / "rejects" / "batch_id=0"))
    assert rej.count() == rej.select("seq").distinct().count() > 0
