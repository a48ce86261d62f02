"""Coupon-abuse alerts: 3+ accounts take coupons on one device in a window with no item click.

An action lies in a whole range of windows, named by their starts.  The ranges of
one account are merged, each merged range adds one account at its beginning and
takes it away at its end, and a running sum over a device's time line then gives the
number of accounts in every window.  Clicks are summed in the same way.  So the cost
follows the number of ranges, not the number of windows that overlap.
Accounts, items and the ordered event list are gathered afterwards, only for the
windows that become alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparts import MS_PER_DAY, bucket_start_millis, epoch_millis, millis_to_timestamp, utc_date_of_millis

COUPON = "coupon"
CLICK = "clickItem"
ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]


def alert_key(mid, ts_ms) -> F.Column:
    """Device id, '_', epoch minute of the alert time."""
    return F.concat(F.col(mid) if isinstance(mid, str) else mid, F.lit("_"),
                    F.floor((F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms) / 60000).cast("string"))


def _with_time(events: DataFrame, time_col: str) -> DataFrame:
    if time_col == "ts":
        return events.withColumn("_t", F.col("ts"))
    return events.withColumn("_t", epoch_millis(time_col))


def alert_ranges(events: DataFrame, window_s: int = 300, slide_s: int = 10, time_col: str = "ts", min_accounts: int = 3) -> DataFrame:
    """Runs of alerting windows of a device: their first start ``low`` and the start after their last, ``high``, in ms.

    Windows are [s, s + window) for every ``s`` a multiple of ``slide`` since the
    epoch, over ``time_col`` (``ts`` in ms, or a timestamp column such as arrival).
    Ranges are cut at midnight, so a busy device is spread over its days.
    """
    if window_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    pane_ms, day = slide_s * 1000, F.col("day")
    day_ms = max(1, MS_PER_DAY // pane_ms) * pane_ms
    click = F.col("evid") == CLICK
    actions = _with_time(events, time_col).where(click | (F.col("evid") == COUPON) & F.col("uid").isNotNull())
    panes = actions.select("mid", F.when(~click, F.col("uid")).alias("uid"), bucket_start_millis("_t", pane_ms).alias("pane")).distinct()
    first, beyond = F.col("pane") - window_s * 1000 + pane_ms, F.col("pane") + pane_ms
    days = F.array_distinct(F.transform(F.array(first, beyond - 1), lambda t: F.floor(t / day_ms)))
    ranges = panes.select("mid", "uid", first.alias("first"), beyond.alias("beyond"), F.explode(F.sequence(F.array_min(days), F.array_max(days))).alias("day")).select(
        "mid", "uid", "day", F.greatest("first", day * day_ms).alias("low"), F.least("beyond", (day + 1) * day_ms).alias("high"))

    own = Window.partitionBy("mid", "day", "uid").orderBy("low", "high")
    opens = F.coalesce(F.lag("high").over(own) < F.col("low"), F.lit(True))
    closes = F.coalesce(F.lead("low").over(own) > F.col("high"), F.lit(True))
    steps = ranges.select("mid", "day", F.col("uid").isNull().alias("click"), F.when(opens, F.col("low")).alias("up"), F.when(closes, F.col("high")).alias("down"))
    steps = steps.select("mid", "day", "click", F.explode(F.array(F.struct(F.col("up").alias("at"), F.lit(1).alias("by")), F.struct(F.col("down").alias("at"), F.lit(-1).alias("by")))).alias("s"))
    changed = steps.where("s.at is not null").groupBy("mid", "day", F.col("s.at").alias("low")).agg(
        F.sum(F.when(~F.col("click"), F.col("s.by")).otherwise(0)).alias("accounts"), F.sum(F.when(F.col("click"), F.col("s.by")).otherwise(0)).alias("clicks"))
    line = Window.partitionBy("mid", "day").orderBy("low")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = changed.select("mid", "low", F.lead("low").over(line).alias("high"), F.sum("accounts").over(so_far).alias("accounts"), F.sum("clicks").over(so_far).alias("clicks"))
    return counted.where((F.col("accounts") >= min_accounts) & (F.col("clicks") == 0)).select("mid", "low", "high")


def window_alerts(events: DataFrame, window_s: int = 300, slide_s: int = 10, time_col: str = "ts", min_accounts: int = 3) -> DataFrame:
    """Every alerting window: ``mid, window_start_ms``."""
    ranges = alert_ranges(events, window_s, slide_s, time_col, min_accounts)
    step = slide_s * 1000
    return ranges.select("mid", F.explode(F.sequence("low", F.col("high") - step, F.lit(step))).alias("window_start_ms"))


def one_alert_per_minute(ranges: DataFrame, window_s: int, slide_s: int) -> DataFrame:
    """At most one alert per device and minute of its end time (``ts``): the latest window of the minute."""
    step, minute = slide_s * 1000, F.col("minute")
    first, last = F.col("low") + window_s * 1000, F.col("high") - step + window_s * 1000
    minutes = ranges.select("mid", first.alias("first"), last.alias("last"), F.explode(F.sequence(F.floor(first / 60_000), F.floor(last / 60_000))).alias("minute"))
    ends = minutes.withColumn("ts", F.least("last", F.floor(((minute + 1) * 60_000 - 1) / step) * step))
    ends = ends.where((F.col("ts") >= F.col("first")) & (F.col("ts") >= minute * 60_000))
    best = ends.groupBy("mid", "minute").agg(F.max("ts").alias("ts"))
    return best.select(alert_key("mid", "ts").alias("alert_id"), "mid", "ts", (F.col("ts") - window_s * 1000).alias("window_start_ms"))


def gather_evidence(alerts: DataFrame, events: DataFrame, window_s: int, slide_s: int, time_col: str, counted_once: bool = False) -> DataFrame:
    """Adds ``uids`` and ``item_ids`` (sorted distinct coupon accounts and items) and ``events`` (evids by ts, seq) per alert.

    Each alert window is expanded into its panes and equi-joined to the events
    of those panes, so only events inside alerting windows are collected.  An alert
    always has events, so it travels with them and is worked out once.  The join is
    a merge join: Spark takes the expanded panes for as small as the alerts, and
    a broadcast would bring them all to the driver.
    """
    pane_ms, k = slide_s * 1000, window_s // slide_s
    alert_panes = alerts.select("alert_id", "mid", F.col("ts").alias("alert_ts"), F.explode(
        F.sequence(F.col("window_start_ms"), F.col("window_start_ms") + (k - 1) * pane_ms, F.lit(pane_ms))).alias("pane"))
    t = _with_time(events, time_col).withColumn("pane", bucket_start_millis("_t", pane_ms))
    fields = ["ts", "evid", "uid", "itemid"]
    inside = alert_panes.hint("merge").join(t.select("mid", "pane", "seq", *fields, *([] if counted_once else ["value"])), ["mid", "pane"])
    alert = ["alert_id", "mid", "alert_ts"]
    if not counted_once:  # equal message text counts once, as its lowest seq; copies share every decoded field
        inside = inside.groupBy(*alert, "value").agg(F.min("seq").alias("seq"), *[F.first(c).alias(c) for c in fields])
    of_coupons = lambda c: F.array_sort(F.collect_set(F.when(F.col("evid") == COUPON, F.col(c))))
    ev = inside.groupBy(*alert).agg(
        of_coupons("uid").alias("uids"), of_coupons("itemid").alias("item_ids"),
        F.array_sort(F.collect_list(F.when(F.col("evid").isNotNull(), F.struct("ts", "seq", "evid")))).alias("_ev"))
    return ev.select("alert_id", "mid", "uids", "item_ids", F.transform("_ev", lambda e: e["evid"]).alias("events"), F.col("alert_ts").alias("ts"))


def coupon_alerts(events: DataFrame, window_s: int = 300, slide_s: int = 10, time_col: str = "ts", counted_once: bool = False) -> DataFrame:
    """Alerts ``alert_id, mid, uids, item_ids, events, ts`` with ts the window end in epoch ms.

    ``events`` are usable actions with their ``value`` text.  Over ``ts`` they
    may still hold replayed copies and resends: the window rule counts
    distinct accounts, items and click windows, and the event list of an
    alert counts each message text once.  Over ``arrival`` pass events
    already counted once per text (``sources.topics.one_per_value``), because
    a resend can arrive in a later batch than its first copy.  With
    ``counted_once`` every message text is there once, and ``value`` is not needed.
    """
    alerts = one_alert_per_minute(alert_ranges(events, window_s, slide_s, time_col), window_s, slide_s)
    return gather_evidence(alerts, events, window_s, slide_s, time_col, counted_once).select(*ALERT_COLUMNS)


def coupon_window_evidence(events: DataFrame, window_s: int = 5) -> DataFrame:
    """Per (mid, tumbling window) holding a coupon: accounts, coupon events, clicks and the verdict."""
    w = events.withColumn("window_start_ms", bucket_start_millis("ts", window_s * 1000))
    is_coupon = F.col("evid") == COUPON
    agg = (w.groupBy("mid", "window_start_ms")
           .agg(F.count_distinct(F.when(is_coupon, F.col("uid"))).alias("coupon_accounts"),
                F.count_if(is_coupon).alias("coupon_events"),
                F.count_if(F.col("evid") == CLICK).alias("clicks")))
    return (agg.where(F.col("coupon_events") > 0)
            .select("mid", millis_to_timestamp("window_start_ms").alias("window_start"),
                    F.col("coupon_accounts").cast("bigint"), F.col("coupon_events").cast("bigint"),
                    F.col("clicks").cast("bigint"),
                    ((F.col("coupon_accounts") >= 3) & (F.col("clicks") == 0)).alias("alert")))


def _per_account(alerts: DataFrame, *keys) -> DataFrame:
    """A row for each account of an alert (one without accounts keeps a row); ``pos`` is 0 or null once per alert."""
    return alerts.select(*keys, F.posexplode_outer("uids").alias("pos", "uid"))


def _alert_count() -> F.Column:
    return F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("alerts")


def alerts_daily_summary(alerts: DataFrame) -> DataFrame:
    """Alerts, devices and accounts per day, in one pass over the alerts."""
    return _per_account(alerts, utc_date_of_millis("ts").alias("alert_date"), "mid").groupBy("alert_date").agg(
        _alert_count(), F.count_distinct("mid").alias("devices"), F.count_distinct("uid").alias("accounts"))


def top_alert_devices(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with the most alerts, in one pass over the alerts."""
    counts = _per_account(alerts, "mid").groupBy("mid").agg(_alert_count(), F.count_distinct("uid").alias("accounts"))
    top = counts.orderBy(F.desc("alerts"), F.asc("mid")).limit(n)
    w = Window.orderBy(F.desc("alerts"), F.asc("mid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "mid", "alerts", "accounts")


def device_account_sharing(events: DataFrame) -> DataFrame:
    """Events are summed up per account first, so no event is held once for each distinct count."""
    by_account = events.groupBy("log_date", "mid", "uid").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("evid") == COUPON).alias("coupons"), F.count_if(F.col("evid") == CLICK).alias("clicks"))
    return (by_account.groupBy("log_date", "mid")
            .agg(F.count("uid").alias("accounts"), F.count_if(F.col("uid").isNotNull() & (F.col("coupons") > 0)).alias("coupon_accounts"),
                 F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))
            .select("log_date", "mid", *[F.col(c).cast("bigint") for c in ("accounts", "coupon_accounts", "events", "clicks")]))


def approx_coupon_accounts_per_device(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    coupons = events.where(F.col("evid") == COUPON)
    return (coupons.groupBy("log_date", "mid")
            .agg(F.approx_count_distinct("uid", rsd).cast("double").alias("approx_accounts")))
