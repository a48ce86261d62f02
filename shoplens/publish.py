"""Publishing batch results: typed topics, keyed tables and quarantines written to storage.

Each ``publish_*`` function runs one job over a data folder and writes its
outputs below ``out``: the result table (partitioned by its day column
where it has one), and rejected input with a reason.  Keyed tables are
written as one batch folder per ``batch_id`` and read back newest-row-per-key
(``sources.sinks``); publishing the same ``batch_id`` again replaces that
batch, so a rerun after a failure is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import jobs
from .functions import payloads
from .operators import activity, orders as order_ops, sales, users
from .plans import dashboard, search_reports
from .sources import changes as change_src, collector, sinks, topics
from .sources.tables import read_table


#: Keyed tables: their key, the order in which rows of one key are preferred, and their partition columns.
KEYED_TABLES = {
    "daily_active_devices": (["log_date", "mid"], ["ts asc", "seq asc"], ["log_date"]),
    "clean_orders": (["id"], ["_seq desc"], ["create_date"]),
    "latest_users": (["id"], ["seq desc"], []),
    "sale_detail": (["order_detail_id"], [], ["dt"]),
    "alerts": (["alert_id"], ["ts desc"], []),
}


def _key_and_order(name: str) -> tuple[list[str], list[Column]]:
    keys, order, _ = KEYED_TABLES[name]
    return keys, [F.desc(c) if way == "desc" else F.asc(c) for c, way in map(str.split, order)]


def compact_table(spark: SparkSession, table: str, name: str) -> int | None:
    """Compacts the stored table of kind ``name`` (see ``KEYED_TABLES``); its reader then skips replaced rows."""
    return sinks.compact(spark, table, *_key_and_order(name), partition_by=KEYED_TABLES[name][2])


def publish_collected_logs(spark: SparkSession, folder: str, out: str) -> None:
    """Raw archive per receive date, routed topic envelopes per topic, rejected posts."""
    collector.run_collector(read_table(spark, folder, "log_posts"), out)


def publish_typed_topics(spark: SparkSession, folder: str, out: str) -> None:
    """Typed launches and actions partitioned by log_date, plus quarantined rejects with reasons."""
    for name, fields, build in (("startup_log", payloads.STARTUP_FIELDS, topics.typed_startups),
                                ("event_log", payloads.EVENT_FIELDS, topics.typed_events)):
        raw = read_table(spark, folder, name)
        sinks.overwrite_partitions(build(raw), f"{out}/{name}", ["log_date"])
        sinks.write_quarantine(topics.one_per_seq(topics.rejects(raw, fields)), f"{out}/{name}_rejects")


def publish_routed_changes(spark: SparkSession, folder: str, out: str) -> None:
    """Routed change rows as JSON objects of text values, one folder per topic."""
    change_src.write_topic_folders(change_src.route_change_feed(jobs.changes(spark, folder)), out)


def publish_shop_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Current rows of each shop table in its own folder below ``out``/tables; images without an id are quarantined."""
    feed = jobs.changes(spark, folder)
    change_src.current_shop_tables(feed).write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/tables")
    rejects = change_src.table_images(feed).where(F.col("reason").isNotNull()).select("seq", "row_index", "table_name", "reason")
    sinks.write_quarantine(rejects.dropDuplicates(["seq", "row_index"]), f"{out}/rejects")


def publish_daily_active_devices(spark: SparkSession, folder: str, table: str, batch_id: int,
                                 rejects: str | None = None) -> None:
    """Upserts first launches keyed by (log_date, mid), partitioned by log_date; quarantines unusable launches."""
    launches = jobs.launches(spark, folder)
    first = activity.first_launches(launches)
    sinks.write_batch(first, table, batch_id, partition_by=["log_date"])
    if rejects is not None:
        raw = read_table(spark, folder, "startup_log")
        sinks.write_batch(topics.one_per_seq(topics.rejects(raw, payloads.STARTUP_FIELDS)), rejects, batch_id)


def publish_new_launches(spark: SparkSession, launches: DataFrame, table: str, batch_id: int) -> dict[str, int]:
    """Incremental load: adds first launches of pairs the DAU table does not hold yet.

    The first load to bring a (log_date, mid) wins, as in an append-only
    pipeline.  Returns the launch counts before and after dropping seen
    pairs, gathered with ``observe`` during the write.
    """
    from pyspark.sql import Observation

    before, after = Observation("before"), Observation("after")
    counted = launches.observe(before, F.count(F.lit(1)).alias("launches"))
    existing = sinks.read_batches(spark, table)
    if existing is not None:  # a rerun replaces its own batch, so that is not "seen before"
        existing = existing.where(F.col(sinks.BATCH_COLUMN) != batch_id)
    fresh = counted if existing is None else activity.drop_seen_devices(counted, activity.seen_devices(existing))
    fresh = fresh.observe(after, F.count(F.lit(1)).alias("launches"))
    sinks.write_batch(activity.first_launches(fresh), table, batch_id, partition_by=["log_date"])
    return {"before": before.get["launches"], "after": after.get["launches"]}


def read_daily_active_devices(spark: SparkSession, table: str) -> DataFrame:
    rows = sinks.read_keyed(spark, table, *_key_and_order("daily_active_devices"))
    return rows.select(*activity.DAU_COLUMNS)


def publish_clean_orders(spark: SparkSession, folder: str, table: str, rejects: str, batch_id: int) -> None:
    """Upserts cleaned orders keyed by id, partitioned by create_date; quarantines rejected images."""
    feed = jobs.changes(spark, folder)
    sinks.write_batch(order_ops.resolved_orders(feed), table, batch_id, partition_by=["create_date"])
    sinks.write_batch(order_ops.order_rejects(feed), rejects, batch_id)


def read_clean_orders(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_keyed(spark, table, *_key_and_order("clean_orders")).select(*order_ops.ORDER_COLUMNS)


def publish_latest_users(spark: SparkSession, folder: str, table: str, batch_id: int) -> None:
    sinks.write_batch(users.latest_users(jobs.changes(spark, folder)), table, batch_id)


def read_latest_users(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_keyed(spark, table, *_key_and_order("latest_users")).select(*users.USER_COLUMNS)


def publish_sale_detail(spark: SparkSession, folder: str, table: str, batch_id: int, as_of: str = sales.DEFAULT_AS_OF,
                        plain_join: bool = False) -> None:
    """Upserts sale rows keyed by order_detail_id, partitioned by dt.

    ``plain_join`` backfills without the arrival window; it overwrites the
    affected dt partitions of a snapshot table instead of adding a batch.
    """
    feed = jobs.changes(spark, folder)
    if plain_join:
        sinks.overwrite_partitions(sales.sale_detail_plain_join(feed, as_of), table, ["dt"])
    else:
        sinks.write_batch(sales.sale_detail_table(feed, as_of), table, batch_id, partition_by=["dt"])


def read_sale_detail(spark: SparkSession, table: str) -> DataFrame:
    """Newest row per line id; rows carry no version, so the later batch wins."""
    return sinks.read_keyed(spark, table, *_key_and_order("sale_detail")).select(*sales.SALE_COLUMNS)


def publish_alerts(spark: SparkSession, folder: str, table: str, batch_id: int, sliding: bool = True) -> None:
    """Upserts coupon-abuse alerts keyed by alert_id (the latest window end wins)."""
    alerts = jobs.coupon_alerts_sliding(spark, folder) if sliding else jobs.coupon_alerts_tumbling(spark, folder)
    sinks.write_batch(alerts, table, batch_id)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_keyed(spark, table, *_key_and_order("alerts"))


def publish_request_answers(spark: SparkSession, folder: str, out: str) -> None:
    """Answers to the logged dashboard requests, with rejected requests and their reasons."""
    requests = read_table(spark, folder, "dashboard_requests")
    jobs.realtime_reports_for_requests(spark, folder).write.mode("overwrite").parquet(f"{out}/realtime")
    jobs.sale_reports_for_requests(spark, folder).write.mode("overwrite").parquet(f"{out}/sale_detail")
    jobs.dashboard_responses(spark, folder).write.mode("overwrite").parquet(f"{out}/responses")
    _, realtime_rejects = dashboard.split_realtime_requests(requests)
    _, sale_rejects = search_reports.split_sale_requests(requests)
    sinks.write_quarantine(realtime_rejects, f"{out}/realtime_rejects")
    sinks.write_quarantine(sale_rejects, f"{out}/sale_detail_rejects")
