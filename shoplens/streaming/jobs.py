"""Continuous versions of the ingestion, activity, order, alert and sale-detail jobs.

Outputs are keyed tables written batch by batch (``sources.sinks``): each
micro-batch overwrites its own ``batch_id`` folder, so a batch replayed after
a failure rewrites itself and a restart from the checkpoint neither loses
nor repeats rows.  Readers resolve every key to its preferred row.

Only sale detail keeps state in the stream, timed by the arrival of records (see
``order_lines``).  The other jobs keep none, so one device with a wrong clock cannot
make Spark drop the records of others.  What a micro-batch needs of earlier ones
(events of open windows, earlier figures of an order, records already routed) is
read from stored tables that are partitioned so that a batch reads only the hours,
days or ids it is about.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timeparts import bucket_start_millis, epoch_millis, utc_date_of_timestamp
from ..operators import activity, alerts as alert_ops, orders as order_ops, sales as sale_ops
from ..operators.as_of import join_as_of
from ..operators.users import USER_FIELDS
from ..session import new_work_dir
from ..sources import changes as change_src, collector, sinks, topics
from .order_lines import FEED_LAG_S, pair_order_lines, timed_state
from .sources import stream_table

DAU_LATENESS_S = 600
ALERT_LATENESS_S = 10
HOUR_MS = 3_600_000


# --- running ------------------------------------------------------------------

def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None] | None, checkpoint: str,
         available_now: bool = True, output_mode: str = "append", processing_time: str = "5 seconds") -> StreamingQuery:
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.foreachBatch(handler).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- collector ------------------------------------------------------------------

def start_collect_app_logs(posts: DataFrame, out_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Archive, stamp, route and quarantine posts; one folder set per micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = collector.stamp_posts(batch).persist()
        collector.archive_raw(batch, sinks.batch_path(f"{out_root}/archive", batch_id))
        collector.write_routed(stamped, sinks.batch_path(f"{out_root}/topics", batch_id))
        collector.write_rejects(stamped, sinks.batch_path(f"{out_root}/rejects", batch_id))
        stamped.unpersist()
    return _run(posts, handle, checkpoint, **kw)


def read_routed_posts(spark: SparkSession, out_root: str) -> DataFrame:
    schema = "seq bigint, arrival timestamp, value string, topic string, batch_id int"
    routed = spark.read.schema(schema).option("basePath", f"{out_root}/topics").json(f"{out_root}/topics/batch_id=*")
    return routed.select(F.col("seq").alias("post_seq"), "topic", epoch_millis("arrival").alias("ts"), "value")


def stream_collect_app_logs(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "collect-app-logs")
    _finish(start_collect_app_logs(stream_table(spark, folder, "log_posts"), f"{work}/out", f"{work}/checkpoint"))
    return read_routed_posts(spark, f"{work}/out")


# --- change feed routing -----------------------------------------------------------

def start_route_change_feed(changes: DataFrame, out_path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Route each record once, however late it comes.

    A replayed record has the ``seq`` and arrival of the first copy, so it is
    recognised in the stored list of routed records of its arrival day.
    """
    spark = changes.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = change_src.routed_rows(batch).withColumn("arrival_date", utc_date_of_timestamp("arrival")).persist()
        seen = sinks.read_batches(spark, f"{out_path}-seen", "seq bigint, arrival_date date, batch_id int")
        earlier = seen.where((F.col(sinks.BATCH_COLUMN) != batch_id) & F.col("arrival_date").isin(_touched_days(routed, "arrival_date")))
        fresh = routed.join(earlier, ["seq", "arrival_date"], "left_anti").persist()
        sinks.write_batch(fresh.select("seq", "arrival_date").distinct(), f"{out_path}-seen", batch_id, partition_by=["arrival_date"])
        sinks.write_batch(fresh.select(*change_src.ROUTED_COLUMNS), out_path, batch_id, partition_by=["topic"])
        fresh.unpersist()
        routed.unpersist()
    return _run(changes, handle, checkpoint, **kw)


def stream_route_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "route-change-feed")
    _finish(start_route_change_feed(stream_table(spark, folder, "db_changes"), f"{work}/routed", f"{work}/checkpoint"))
    return sinks.read_batches(spark, f"{work}/routed").select(*change_src.ROUTED_COLUMNS)


# --- daily active devices ------------------------------------------------------------

def timely(rows: DataFrame, lateness_s: int) -> DataFrame:
    """Rows that arrived at most ``lateness_s`` after their own ``ts``; no other row has a say in it."""
    return rows.where(F.unix_micros("arrival") - F.col("ts") * 1000 <= lateness_s * 1_000_000)


def _touched_days(batch: DataFrame, date_col: str) -> list:
    """The days a micro-batch touched; bounded by the days one batch spans."""
    return [r[0] for r in batch.select(date_col).distinct().collect() if r[0] is not None]


def refresh_dau_hours(spark: SparkSession, table: str, hourly: str, days: list, batch_id: int) -> None:
    """Recomputes the hourly first-launch counts of ``days`` from the DAU table (partition-pruned)."""
    if not days:
        return
    dau = read_daily_active_devices(spark, table).where(F.col("log_date").isin(days))
    counts = dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))
    markers = spark.createDataFrame([(d,) for d in days], "log_date date").select(
        "log_date", F.lit(None).cast("string").alias("log_hour"), F.lit(None).cast("bigint").alias("devices"))
    sinks.write_day_snapshots(counts.unionByName(markers), hourly, batch_id, "log_date")


def start_daily_active_devices(startup: DataFrame, table: str, checkpoint: str, hourly: str | None = None,
                               **kw) -> StreamingQuery:
    """Upserts each micro-batch's first launches, of which readers keep the earliest; with ``hourly``, also re-emits the hourly counts of touched days."""
    spark = startup.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = activity.first_launches(timely(topics.launches(batch), DAU_LATENESS_S)).persist()
        sinks.write_batch(batch, table, batch_id, partition_by=["log_date"])
        if hourly is not None:
            refresh_dau_hours(spark, table, hourly, _touched_days(batch, "log_date"), batch_id)
        batch.unpersist()
    return _run(startup, handle, checkpoint, **kw)


def read_daily_active_devices(spark: SparkSession, table: str) -> DataFrame:
    rows = sinks.read_keyed(spark, table, ["log_date", "mid"], [F.asc("ts"), F.asc("seq")])
    return rows.select(*activity.DAU_COLUMNS)


def read_dau_hours(spark: SparkSession, hourly: str) -> DataFrame:
    return sinks.read_day_snapshots(spark, hourly, "log_date", "log_hour").select("log_date", "log_hour", "devices")


def _dau_table(spark: SparkSession, folder: str, work: str) -> tuple[str, str]:
    table, hourly = f"{work}/dau", f"{work}/dau-hourly"
    _finish(start_daily_active_devices(stream_table(spark, folder, "startup_log"), table, f"{work}/checkpoint-dau", hourly))
    return table, hourly


def stream_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "daily-active-devices")
    return read_daily_active_devices(spark, _dau_table(spark, folder, work)[0])


def stream_dau_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly first-launch counts, re-emitted for every day a micro-batch corrects."""
    work = new_work_dir(spark, "dau-hourly-counts")
    return read_dau_hours(spark, _dau_table(spark, folder, work)[1])


# --- users and orders ------------------------------------------------------------------

USER_BUCKETS = 64
USER_STORE = "seq bigint, row_index int, arrival timestamp, id string, " + "".join(f"{f} string, " for f in USER_FIELDS) + "id_bucket int, batch_id int"


def user_bucket(user_id) -> F.Column:
    """Hash bucket of an id; lookup tables are partitioned by it so a micro-batch reads few buckets."""
    return F.pmod(F.xxhash64(F.col(user_id) if isinstance(user_id, str) else user_id), F.lit(USER_BUCKETS)).cast("int")


def buckets_of(df: DataFrame, id_col: str) -> list[int]:
    """The id buckets present in a micro-batch: at most ``USER_BUCKETS`` small integers."""
    return [r[0] for r in df.select(user_bucket(id_col).alias("b")).distinct().collect() if r[0] is not None]


def start_latest_users(changes: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per micro-batch, the newest version of each user in it; readers keep the highest seq overall."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = change_src.explode_images(batch.select("seq", "arrival", "row_images"))
        v = rows.select("seq", "row_index", "arrival", change_src.field("id").alias("id"),
                        *[change_src.field(f).alias(f) for f in USER_FIELDS]).where(F.col("id").isNotNull())
        sinks.write_batch(v.withColumn("id_bucket", user_bucket("id")), table, batch_id, partition_by=["id_bucket"], writers=1)
    users = change_src.shop_rows(changes).where((F.col("table_name") == "user_info") & F.col("event_type").isin("INSERT", "UPDATE"))
    return _run(users, handle, checkpoint, **kw)


def read_user_versions(spark: SparkSession, table: str) -> DataFrame:
    """All user versions with ``id_bucket``.

    A record replayed in a later micro-batch appears again; lookups take a
    maximum by (seq, row_index), which copies do not change.
    """
    return sinks.read_batches(spark, table, USER_STORE).drop(sinks.BATCH_COLUMN)


def read_latest_users(spark: SparkSession, table: str) -> DataFrame:
    rows = sinks.read_keyed(spark, table, ["id"], [F.desc("seq"), F.desc("row_index")], schema=USER_STORE)
    return rows.select("id", *USER_FIELDS, "seq")


def stream_latest_users(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "latest-users")
    table = f"{work}/users"
    _finish(start_latest_users(stream_table(spark, folder, "db_changes"), table, f"{work}/checkpoint"))
    return read_latest_users(spark, table)


def _order_changes(changes: DataFrame) -> DataFrame:
    return change_src.shop_rows(changes).where((F.col("table_name") == "order_info") & (F.col("event_type") == "INSERT"))


ORDER_FIGURES = "id string, _seq bigint, create_date date, create_hour string, total_amount decimal(18,2), id_bucket int, batch_id int"
ORDER_CHANGES = "create_hour string, orders bigint, amounts bigint, order_amount decimal(28,2), create_date date, batch_id int"


def write_order_changes(cleaned: DataFrame, figures: str, totals: str, batch_id: int) -> None:
    """Writes how a micro-batch changes the order count and amount of creation hours.

    An order adds its own figures and takes away those of its earlier version, which
    are looked up in ``figures``, a table by id bucket.  So only the hours that
    change are written, and neither the order table nor other days are read.
    """
    spark = cleaned.sparkSession
    new = cleaned.select("id", "_seq", "create_date", "create_hour", "total_amount", user_bucket("id").alias("id_bucket"))
    stored = sinks.read_batches(spark, figures, ORDER_FIGURES).where((F.col(sinks.BATCH_COLUMN) < batch_id) & F.col("id_bucket").isin(buckets_of(cleaned, "id")))
    values = F.struct("_seq", "create_date", "create_hour", "total_amount")
    old = stored.join(new.select("id", "id_bucket"), ["id", "id_bucket"], "left_semi").groupBy("id").agg(F.max(values).alias("_old"))
    changed = new.join(old, "id", "left").where(F.col("_old").isNull() | (F.col("_seq") > F.col("_old._seq")))
    signed = changed.select(F.explode(F.array(F.struct(F.lit(1).alias("by"), values.alias("v")), F.struct(F.lit(-1).alias("by"), F.col("_old").alias("v")))).alias("c")).where("c.v is not null")
    steps = signed.select("c.by", "c.v.*").groupBy("create_date", "create_hour").agg(
        F.sum("by").alias("orders"), F.sum(F.when(F.col("total_amount").isNotNull(), F.col("by")).otherwise(0)).alias("amounts"),
        F.coalesce(F.sum(F.col("by") * F.col("total_amount")), F.lit(0)).cast("decimal(28,2)").alias("order_amount"))
    sinks.write_batch(steps, totals, batch_id, partition_by=["create_date"])
    sinks.write_batch(new, figures, batch_id, partition_by=["id_bucket"], writers=1)


def start_clean_orders(changes: DataFrame, table: str, rejects: str, checkpoint: str, totals: str | None = None,
                       **kw) -> StreamingQuery:
    """Cleans each micro-batch's order inserts into the keyed order table and quarantines rejects.

    With ``totals``, also maintains the order count and amount per creation hour
    there, as changes that readers add up.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cleaned = order_ops.resolved_orders(batch).persist()
        sinks.write_batch(cleaned, table, batch_id, partition_by=["create_date"])
        sinks.write_batch(order_ops.order_rejects(batch), rejects, batch_id)
        if totals is not None:
            write_order_changes(cleaned, f"{table}-figures", totals, batch_id)
        cleaned.unpersist()
        batch.unpersist()
    return _run(_order_changes(changes), handle, checkpoint, **kw)


def read_clean_orders(spark: SparkSession, table: str, with_meta: bool = False) -> DataFrame:
    rows = sinks.read_keyed(spark, table, ["id"], [F.desc("_seq")])
    return rows if with_meta else rows.select(*order_ops.ORDER_COLUMNS)


def read_order_hours(spark: SparkSession, totals: str) -> DataFrame:
    """Order count and amount per creation hour; the amount is null where no order has one."""
    added = sinks.read_batches(spark, totals, ORDER_CHANGES).groupBy("create_date", "create_hour").agg(
        *[F.sum(c).alias(c) for c in ("orders", "amounts", "order_amount")])
    return added.where("orders > 0").select("create_date", "create_hour", "orders", F.when(F.col("amounts") > 0, F.col("order_amount")).cast("decimal(28,2)").alias("order_amount"))


def _orders_table(spark: SparkSession, folder: str, work: str) -> tuple[str, str]:
    table, totals = f"{work}/orders", f"{work}/order-hours"
    _finish(start_clean_orders(stream_table(spark, folder, "db_changes"), table, f"{work}/order-rejects",
                               f"{work}/checkpoint-orders", totals))
    return table, totals


def stream_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "clean-orders")
    return read_clean_orders(spark, _orders_table(spark, folder, work)[0])


def stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and amount per creation hour, kept current by adding what each micro-batch changes.

    Each id contributes only its current version, so replays and second
    inserts in later micro-batches are never counted twice.
    """
    work = new_work_dir(spark, "order-totals")
    return read_order_hours(spark, _orders_table(spark, folder, work)[1])


def stream_realtime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active devices and order amount from the two streams' per-day snapshots."""
    work = new_work_dir(spark, "realtime-totals")
    dau_hours = read_dau_hours(spark, _dau_table(spark, folder, work)[1])
    order_hours = read_order_hours(spark, _orders_table(spark, folder, work)[1])
    d = dau_hours.groupBy(F.col("log_date").alias("day")).agg(F.sum("devices").alias("dau"))
    o = order_hours.groupBy(F.col("create_date").alias("day")).agg(F.sum("order_amount").cast("decimal(28,2)").alias("order_amount"))
    return d.join(o, "day", "full_outer").select("day", F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"), "order_amount")


# --- coupon alerts -------------------------------------------------------------------

EVENT_STORE = "seq bigint, arrival timestamp, value string, mid string, uid string, evid string, itemid string, ts bigint, ts_hour bigint, batch_id int"
CLOCK = "topic_partition int, latest timestamp, heard int"
#: A partition without messages for so many micro-batches does not hold up the others.
IDLE_BATCHES = 12
ALERTS = "alert_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, ts bigint, batch_id int"
EVIDENCE = "mid string, window_start timestamp, coupon_accounts bigint, coupon_events bigint, clicks bigint, alert boolean, ts_hour bigint, batch_id int"


def _store_events(batch: DataFrame, store: str, batch_id: int) -> None:
    """Keep the usable, timely events of a micro-batch by the hour of their ``ts``."""
    kept = timely(topics.actions(batch), ALERT_LATENESS_S).select(
        "seq", "arrival", "value", "mid", "uid", "evid", "itemid", "ts", F.floor(F.col("ts") / HOUR_MS).alias("ts_hour"))
    sinks.write_batch(kept, store, batch_id, partition_by=["ts_hour"], writers=1)


def _stored_events(spark: SparkSession, store: str, since_ms: int | None, before_ms: int | None, upto_batch: int | None = None) -> DataFrame:
    """Stored events with ``ts`` in a range; only the hours of the range are read."""
    events = sinks.read_batches(spark, store, EVENT_STORE)
    if since_ms is not None:
        events = events.where((F.col("ts_hour") >= since_ms // HOUR_MS) & (F.col("ts") >= since_ms))
    if before_ms is not None:
        events = events.where((F.col("ts_hour") <= before_ms // HOUR_MS) & (F.col("ts") < before_ms))
    return events if upto_batch is None else events.where(F.col(sinks.BATCH_COLUMN) <= upto_batch)


def _read_clock(spark: SparkSession, clock: str, batch_id: int) -> DataFrame:
    """How far each topic partition had come after a micro-batch; empty before the first."""
    return (spark.read.schema(CLOCK).parquet(sinks.batch_path(clock, batch_id)) if batch_id >= 0 else spark.createDataFrame([], CLOCK))


def _advance_clock(batch: DataFrame, clock: str, batch_id: int) -> None:
    """Store the latest arrival of every partition, and the micro-batch that last heard of it.

    Each micro-batch writes all partitions anew, so the next one reads one small folder.
    """
    heard = batch.groupBy("topic_partition").agg(F.max("arrival").alias("latest")).withColumn("heard", F.lit(batch_id))
    both = _read_clock(batch.sparkSession, clock, batch_id - 1).unionByName(heard)
    now = both.groupBy("topic_partition").agg(F.max("latest").alias("latest"), F.max("heard").cast("int").alias("heard"))
    sinks.write_batch(now.coalesce(1), clock, batch_id)


def _closed_before(spark: SparkSession, clock: str, batch_id: int) -> int | None:
    """The minute (epoch ms) before which no window can change any more, by the slowest partition that is not idle."""
    active = _read_clock(spark, clock, batch_id).where(F.col("heard") > batch_id - IDLE_BATCHES)
    slowest = active.agg(epoch_millis(F.min("latest")).alias("ms")).first()["ms"]
    return None if slowest is None else (slowest - ALERT_LATENESS_S * 1000) // 60_000 * 60_000


def _alerts_between(events: DataFrame, since_ms: int | None, before_ms: int | None, window_s: int, slide_s: int) -> DataFrame:
    """Alerts of the windows that end in a range of whole minutes."""
    alerts = alert_ops.one_alert_per_minute(alert_ops.alert_ranges(events, window_s, slide_s), window_s, slide_s)
    if since_ms is not None:
        alerts = alerts.where(F.col("ts") >= since_ms)
    if before_ms is not None:
        alerts = alerts.where(F.col("ts") < before_ms)
    return alert_ops.gather_evidence(alerts, events, window_s, slide_s, "ts").select(*alert_ops.ALERT_COLUMNS)


def start_coupon_alerts(events: DataFrame, table: str, checkpoint: str, window_s: int = 300, slide_s: int = 10,
                        **kw) -> StreamingQuery:
    """Writes an alert once the arrival clock has passed its minute by the lateness limit, so it is never withdrawn.

    Events wait in ``<table>-events``.  Arrival never decreases along a topic
    partition, so once all partitions have passed a window, no event that would
    count for it can come any more.  A partition that has been idle and then
    brings older messages sets the clock back, and its minutes are worked out again.
    """
    spark = events.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _store_events(batch, f"{table}-events", batch_id)
        _advance_clock(batch, f"{table}-clock", batch_id)
        since, before = (_closed_before(spark, f"{table}-clock", b) for b in (batch_id - 1, batch_id))
        if before is not None and (since is None or before > since):
            first = None if since is None else since - window_s * 1000
            stored = _stored_events(spark, f"{table}-events", first, before, batch_id)
            sinks.write_batch(_alerts_between(stored, since, before, window_s, slide_s), table, batch_id)
        batch.unpersist()
    return _run(events, handle, checkpoint, **kw)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts written so far: those of closed windows."""
    return sinks.read_keyed(spark, table, ["alert_id"], [F.desc("ts")], schema=ALERTS).select(*alert_ops.ALERT_COLUMNS)


def read_alerts_at_end(spark: SparkSession, table: str, window_s: int = 300, slide_s: int = 10) -> DataFrame:
    """All alerts of a topic that has ended: the written ones and those of windows still open."""
    last = sinks.last_batch(spark, f"{table}-clock")
    since = None if last is None else _closed_before(spark, f"{table}-clock", last)
    first = None if since is None else since - window_s * 1000
    rest = _alerts_between(_stored_events(spark, f"{table}-events", first, None), since, None, window_s, slide_s)
    return read_alerts(spark, table).unionByName(rest)


def _stream_alerts(spark: SparkSession, folder: str, window_s: int, slide_s: int, label: str) -> DataFrame:
    work = new_work_dir(spark, label)
    table = f"{work}/alerts"
    _finish(start_coupon_alerts(stream_table(spark, folder, "event_log"), table, f"{work}/checkpoint", window_s, slide_s))
    return read_alerts_at_end(spark, table, window_s, slide_s)


def start_coupon_window_evidence(events: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keeps the coupon and click evidence of every 5-second window current.

    Each micro-batch works out anew the windows that its events fall in, from
    the stored events of those hours; the newest row of a window counts.
    """
    spark = events.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_events(batch, f"{table}-events", batch_id)
        stored = sinks.read_batches(spark, f"{table}-events", EVENT_STORE).where(F.col(sinks.BATCH_COLUMN) <= batch_id)
        own = stored.where(F.col(sinks.BATCH_COLUMN) == batch_id).select("ts_hour", "mid", bucket_start_millis("ts", 5000).alias("start")).distinct()
        hours = [r[0] for r in own.select("ts_hour").distinct().collect()]  # as many as one micro-batch spans
        touched = (stored.where(F.col("ts_hour").isin(hours)).withColumn("start", bucket_start_millis("ts", 5000))
                   .join(own, ["ts_hour", "mid", "start"], "left_semi").dropDuplicates(["value"]))
        found = alert_ops.coupon_window_evidence(touched).withColumn("ts_hour", F.floor(epoch_millis("window_start") / HOUR_MS))
        sinks.write_batch(found, table, batch_id, partition_by=["ts_hour"], writers=1)
    return _run(events, handle, checkpoint, **kw)


def read_coupon_window_evidence(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_keyed(spark, table, ["mid", "window_start"], [], schema=EVIDENCE).drop("ts_hour")


def stream_coupon_window_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon and click evidence per device and 5-second window, maintained from the event topic."""
    work = new_work_dir(spark, "window-evidence")
    _finish(start_coupon_window_evidence(stream_table(spark, folder, "event_log"), f"{work}/evidence", f"{work}/checkpoint"))
    return read_coupon_window_evidence(spark, f"{work}/evidence")


def stream_coupon_alerts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_alerts(spark, folder, 300, 10, "alerts-sliding")


def stream_coupon_alerts_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_alerts(spark, folder, 5, 5, "alerts-tumbling")


# --- sale detail ---------------------------------------------------------------------

SALE_STORE = ("order_detail_id string, order_id string, order_status string, create_time string, user_id string, sku_id string, "
              "user_gender string, user_age int, user_level string, sku_price decimal(18,2), sku_name string, dt date, "
              "l_seq bigint, l_pos int, o_seq bigint, o_pos int, joined boolean, batch_id int")
ORDER_VERSIONS = "order_id string, o_seq bigint, o_pos int, batch_id int"


def enrich_as_of(pairs: DataFrame, versions: DataFrame, as_of: str) -> DataFrame:
    """Buyer profile from the newest user version that arrived by the later of the two arrivals."""
    known = versions.select(F.col("id").alias("user_id"), F.unix_micros("arrival").alias("at"), "seq", "row_index", *USER_FIELDS)
    sales = join_as_of(pairs.withColumn("at", F.greatest("o_at", "l_at")), known, "user_id", "at", ["seq", "row_index"], "buyer", day=86_400_000_000)
    age = F.when(F.col("buyer").isNull(), F.lit(0)).otherwise(sale_ops.age_years(F.col("buyer.birthday"), F.to_date(F.lit(as_of))))
    return sales.select("*", F.col("buyer.gender").alias("user_gender"), F.col("buyer.user_level").alias("user_level"), age.cast("int").alias("user_age"))


def start_sale_detail(changes: DataFrame, users_table: str, table: str, checkpoint: str,
                      as_of: str = sale_ops.DEFAULT_AS_OF, lag_s: int = FEED_LAG_S, **kw) -> StreamingQuery:
    """Upserts enriched sale rows by line id; the user-version table is re-read in every micro-batch.

    Orders and lines wait for each other in the stream's own state, until 600 s of
    arrival have passed (``lag_s`` later, as parts of the feed may be behind).
    """
    spark = changes.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sinks.write_batch(batch.where("order_detail_id is null").select("order_id", "o_seq", "o_pos"), f"{table}-orders", batch_id)
        lines = batch.where("order_detail_id is not null")
        # Read only the version partitions of this batch's buyers.
        versions = read_user_versions(spark, users_table).where(F.col("id_bucket").isin(buckets_of(lines, "user_id")))
        out = enrich_as_of(lines, versions, as_of).select(
            "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "user_gender", "user_age", "user_level",
            order_ops.parse_amount("order_price").alias("sku_price"), "sku_name", F.to_date(F.substring("create_time", 1, 10)).alias("dt"),
            "l_seq", "l_pos", "o_seq", "o_pos", F.col("o_at").isNotNull().alias("joined"))
        sinks.write_batch(out, table, batch_id, partition_by=["dt"])
        batch.unpersist()
    with timed_state(spark):
        return _run(pair_order_lines(changes, sale_ops.JOIN_TOLERANCE_S, lag_s), handle, checkpoint, **kw)


def read_sale_detail(spark: SparkSession, table: str) -> DataFrame:
    """One row per line whose newest image joined the newest image of its order; replaced images give no row."""
    newest = [F.desc("l_seq"), F.desc("l_pos"), F.desc_nulls_last("o_seq"), F.desc_nulls_last("o_pos")]
    rows = sinks.read_keyed(spark, table, ["order_detail_id"], newest, schema=SALE_STORE).where("joined")
    orders = sinks.read_batches(spark, f"{table}-orders", ORDER_VERSIONS).groupBy("order_id").agg(F.max(F.struct("o_seq", "o_pos")).alias("_n"))
    current = orders.select("order_id", "_n.o_seq", "_n.o_pos")
    return rows.join(current, ["order_id", "o_seq", "o_pos"], "left_semi").select(*sale_ops.SALE_COLUMNS)


def stream_sale_detail(spark: SparkSession, folder: str, as_of: str = sale_ops.DEFAULT_AS_OF) -> DataFrame:
    """User versions are streamed first so every sale sees the versions that had arrived by its time."""
    work = new_work_dir(spark, "sale-detail")
    users_table = f"{work}/user-versions"
    _finish(start_latest_users(stream_table(spark, folder, "db_changes"), users_table, f"{work}/checkpoint-users"))
    table = f"{work}/sale-detail"
    _finish(start_sale_detail(stream_table(spark, folder, "db_changes"), users_table, table, f"{work}/checkpoint-sales", as_of))
    return read_sale_detail(spark, table)
