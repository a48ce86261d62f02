"""Batch jobs: each reads the raw tables of a data folder and returns its result DataFrame.

Every function takes ``(spark, folder)`` plus optional parameters with the
dashboard's defaults, so the same jobs run on any folder holding
``startup_log``, ``event_log``, ``db_changes``, ``log_posts`` and
``dashboard_requests`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import (activity, alerts as alert_ops, buyers, funnel, orders as order_ops, quality, reach, recommendations, retention, rings, sale_index, sales, status_times,
                        users)
from .plans import dashboard, erasure, responses, restated, search_reports
from .session import new_work_dir, path_exists, shared_root
from .sources import changes as change_src, collector, sinks, topics
from .sources.tables import read_table, table_version

DEFAULT_DAY = "2025-03-10"
DEFAULT_KEYWORD = "red"
AS_OF = sales.DEFAULT_AS_OF


# --- inputs -----------------------------------------------------------------

def launches(spark: SparkSession, folder: str) -> DataFrame:
    """Usable startup messages as typed launches (replayed copies kept)."""
    return topics.launches(read_table(spark, folder, "startup_log"))


def actions(spark: SparkSession, folder: str) -> DataFrame:
    """Usable event messages as typed user actions (replayed copies kept)."""
    return topics.actions(read_table(spark, folder, "event_log"))


def distinct_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Usable actions, equal value text counted once as its lowest seq."""
    return topics.actions(topics.one_per_value(read_table(spark, folder, "event_log")))


def stored_actions(spark: SparkSession, folder: str) -> DataFrame:
    """What alerts need of the distinct actions, written below the shared work folder: the log is decoded once for all that read it."""
    needed = distinct_actions(spark, folder).select("seq", "arrival", "mid", "uid", "evid", "itemid", "ts")
    return sinks.stored(needed, "distinct-actions")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw change feed of the shop database."""
    return read_table(spark, folder, "db_changes")


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders: one row per order id."""
    return order_ops.clean_orders(changes(spark, folder))


def sale_rows(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The sale-detail table: lines joined to orders within 600 s of arrival and to the buyer."""
    return sales.sale_detail_table(changes(spark, folder), as_of)


_indexes: dict[tuple, str] = {}


def sale_search(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD) -> sale_index.SaleSearch:
    """A search of the sales of ``day`` for ``keyword``.

    The first search of a folder stores the index of its sales below the shared work
    folder; later ones read it until the change feed has new files.
    """
    version = (shared_root(spark), table_version(spark, folder, "db_changes"))
    if version not in _indexes or not path_exists(spark, _indexes[version]):
        path = new_work_dir(spark, "sale-index")
        sale_index.write_sale_index(sale_rows(spark, folder), path)
        _indexes[version] = path
    return sale_index.SaleSearch(spark, _indexes[version], day, keyword)


# --- ingestion ----------------------------------------------------------------

def collect_app_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts stamped with their receive time and routed to the startup or event topic."""
    return collector.collect_app_logs(read_table(spark, folder, "log_posts"))


def typed_startups(spark: SparkSession, folder: str) -> DataFrame:
    """Typed app launches with UTC day and hour, one row per message."""
    return topics.typed_startups(read_table(spark, folder, "startup_log"))


def typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user actions with UTC day and hour, one row per message."""
    return topics.typed_events(read_table(spark, folder, "event_log"))


def route_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One record per changed row for the order, order-line and user topics."""
    return change_src.route_change_feed(changes(spark, folder))


def current_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of every shop table, rebuilt from inserts, updates and deletes."""
    return change_src.current_shop_tables(changes(spark, folder))


# --- activity -----------------------------------------------------------------

def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's first launch of each UTC day (smallest ts, then seq)."""
    return activity.daily_active_devices(launches(spark, folder))


def dau_first_arrival_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """First launches as an incremental load keeps them: the first 5-second arrival batch to bring a day wins."""
    return activity.dau_first_arrival_incremental(launches(spark, folder))


def dau_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5-second arrival batch: launches, launches of unseen (day, device) pairs, new pairs."""
    return activity.dau_dedup_counts(launches(spark, folder))


def new_devices_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose earliest active day is each date."""
    return activity.new_devices_by_day(launches(spark, folder))


def dau_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Active devices per day, the previous day's figure and new devices, for every day in range."""
    return activity.dau_daily_series(launches(spark, folder))


def dau_hourly_comparison(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """First launches per hour of ``day`` against the day before, all 24 hours."""
    return activity.dau_hourly_comparison(launches(spark, folder), day)


def dau_hourly_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly first-launch comparison for every day in range."""
    return activity.dau_hourly_all_days(launches(spark, folder))


def dau_by_area_os(spark: SparkSession, folder: str) -> DataFrame:
    """Active devices per day, region and operating system of the first launch."""
    return activity.dau_by_area_os(launches(spark, folder))


def dau_by_version_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Active devices per day, app version and channel of the first launch."""
    return activity.dau_by_version_channel(launches(spark, folder))


def approx_dau_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct active devices per day."""
    return activity.approx_dau_by_day(launches(spark, folder))


def approx_hourly_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of devices seen per hour across launches and actions."""
    return activity.approx_hourly_active_devices(launches(spark, folder), actions(spark, folder))


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the devices first seen on each day that are active again on each later day."""
    return retention.device_retention(launches(spark, folder))


def app_visits(spark: SparkSession, folder: str, gap_minutes: int = retention.VISIT_GAP_MINUTES) -> DataFrame:
    """Each device's launches and actions grouped into visits without a longer pause."""
    opened = topics.launches(topics.one_per_value(read_table(spark, folder, "startup_log")))
    return retention.app_visits(opened, distinct_actions(spark, folder), gap_minutes)


def active_devices_week_month(spark: SparkSession, folder: str) -> DataFrame:
    """Devices active in the week and the month up to each day, estimated from sketches stored per day."""
    table = new_work_dir(spark, "device-sketches")
    reach.add_device_sketches(launches(spark, folder), table, 0)
    return reach.active_devices_week_month(spark, table)


# --- alerts -------------------------------------------------------------------

def coupon_alerts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon-abuse alerts over 300 s windows sliding by 10 s, one per device and minute."""
    return alert_ops.coupon_alerts(stored_actions(spark, folder), 300, 10, counted_once=True)


def coupon_alerts_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon-abuse alerts over 5 s tumbling windows."""
    return alert_ops.coupon_alerts(stored_actions(spark, folder), 5, 5, counted_once=True)


def coupon_alerts_by_arrival_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon-abuse alerts over 5 s batches of arrival time."""
    return alert_ops.coupon_alerts(stored_actions(spark, folder), 5, 5, time_col="arrival", counted_once=True)


def coupon_window_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and 5 s window with a coupon: accounts, coupon events, clicks, verdict."""
    return alert_ops.coupon_window_evidence(distinct_actions(spark, folder), 5)


def alerts_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: sliding-window alerts, alerted devices, implicated accounts."""
    return alert_ops.alerts_daily_summary(coupon_alerts_sliding(spark, folder))


def top_alert_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten devices with the most alerts, with their distinct accounts."""
    return alert_ops.top_alert_devices(coupon_alerts_sliding(spark, folder))


def coupon_account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts grouped into rings connected through shared alerts."""
    return rings.coupon_account_rings(coupon_alerts_sliding(spark, folder))


def coupon_ring_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each ring of coupon-abusing accounts has ordered, to choose which to block first."""
    return rings.coupon_ring_orders(coupon_alerts_sliding(spark, folder), orders(spark, folder))


def approx_coupon_accounts_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of coupon-taking accounts per device and day."""
    return alert_ops.approx_coupon_accounts_per_device(actions(spark, folder))


def device_account_sharing(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: accounts, coupon accounts, events and clicks."""
    return alert_ops.device_account_sharing(distinct_actions(spark, folder))


# --- data quality ---------------------------------------------------------------

def log_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable log messages per topic, arrival day and reason."""
    return quality.log_reject_summary(read_table(spark, folder, "startup_log"), read_table(spark, folder, "event_log"))


def change_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Routed change rows with an unusable key, time, amount, price or birthday, per reason."""
    return quality.change_reject_summary(changes(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late log messages arrive, per topic and day, to choose lateness limits."""
    return quality.late_arrival_profile(launches(spark, folder), actions(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed rows and resent messages per source and arrival day."""
    return quality.duplicate_message_report(read_table(spark, folder, "startup_log"), read_table(spark, folder, "event_log"),
                                            changes(spark, folder))


# --- orders and users -----------------------------------------------------------

def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders: phone masked, amount as decimal, creation day and hour, newest image per id."""
    return orders(spark, folder)


def latest_users(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every registered user."""
    return users.latest_users(changes(spark, folder))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every user with its validity interval."""
    return users.user_history(changes(spark, folder))


def deleted_user_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erases deleted users from stored launches, actions, orders, sales and profiles; reports how many rows named them."""
    stored = erasure.PersonalTables(spark, {
        "launches": typed_startups(spark, folder), "active_devices": daily_active_devices(spark, folder), "events": typed_events(spark, folder),
        "orders": orders(spark, folder), "sales": sale_rows(spark, folder), "users": latest_users(spark, folder)})
    return stored.erase(users.deleted_users(changes(spark, folder)))


def order_amount_hourly_comparison(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Order amount per hour of ``day`` against the day before, all 24 hours."""
    return order_ops.order_amount_hourly_comparison(orders(spark, folder), day)


def order_amount_hourly_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly order-amount comparison for every day in range."""
    return order_ops.order_amount_hourly_all_days(orders(spark, folder))


def order_amount_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amount per day with the previous day's amount."""
    return order_ops.order_amount_daily_series(orders(spark, folder))


def order_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amount per creation day and order status, since the headline amount ignores status."""
    return order_ops.order_status_daily(orders(spark, folder))


def order_status_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each status before the next one, to find where they stall."""
    return status_times.order_status_times(changes(spark, folder))


def orders_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders credited to the channel through which their buyer last opened the app."""
    return buyers.orders_by_channel(orders(spark, folder), launches(spark, folder))


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they order."""
    return buyers.buyer_value_scores(orders(spark, folder))


def sales_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by day, province, gender and age band in every combination, with subtotals."""
    return buyers.sales_drilldown(orders(spark, folder), users.latest_users(changes(spark, folder)))


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders for which no order line was ever inserted."""
    return sales.orders_without_lines(changes(spark, folder))


def realtime_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The dashboard's headline figures for ``day``: active devices, new devices, order amount."""
    return dashboard.realtime_total(launches(spark, folder), orders(spark, folder), day)


def realtime_reports_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to every logged headline-total and hourly-series request."""
    return dashboard.realtime_reports_for_requests(read_table(spark, folder, "dashboard_requests"),
                                                   launches(spark, folder), orders(spark, folder))


# --- sale detail and search -----------------------------------------------------

def sale_detail_table(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The searchable sale-detail table (600 s arrival window, buyer profile as of ``as_of``)."""
    return sale_rows(spark, folder, as_of)


def sale_detail_plain_join(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Sale detail for backfills: lines joined to their order whatever the arrival gap."""
    return sales.sale_detail_plain_join(changes(spark, folder), as_of)


def item_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: accounts that viewed it, put it in the cart afterwards, and ordered it."""
    return funnel.item_purchase_funnel(actions(spark, folder), sale_detail_plain_join(spark, folder))


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items for each account that accounts with similar taste view, cart, favour and buy."""
    return recommendations.item_recommendations(recommendations.item_interests(actions(spark, folder), sale_detail_plain_join(spark, folder)))


def pair_orders_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per 5 s arrival batch: order-line pairs, orders without lines, lines without orders."""
    return sales.pair_orders_per_batch(changes(spark, folder))


def unjoined_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with no sale-detail row, and why."""
    return sales.unjoined_order_lines(changes(spark, folder))


def sale_search_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Number of keyword hits of ``day``."""
    return sale_search(spark, folder, day, keyword).total()


def sale_gender_share(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Male and female shares of the keyword hits."""
    return sale_search(spark, folder, day, keyword).gender_share()


def sale_age_band_share(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Shares of the keyword hits under 20, in their twenties and 30 or older."""
    return sale_search(spark, folder, day, keyword).age_band_share()


def sale_search_page(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD,
                     page: int = 1, size: int = 10) -> DataFrame:
    """One page of keyword hits ordered by line id."""
    return sale_search(spark, folder, day, keyword).page(page, size)


def sales_by_gender_top(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Hit counts of the two commonest buyer genders."""
    return sale_search(spark, folder, day, keyword).top_genders()


def sales_by_age_top(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Hit counts of the 120 commonest buyer ages."""
    return sale_search(spark, folder, day, keyword).top_ages()


def rank_sale_hits(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    """Keyword hits ranked by BM25 relevance of the product name."""
    return sale_search(spark, folder, day, keyword).ranked()


def sale_reports_for_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to every logged search request: total, shares and page ids."""
    return search_reports.sale_reports_for_requests(read_table(spark, folder, "dashboard_requests"), sale_rows(spark, folder))


def dashboard_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON document for every logged dashboard request, answered from tables stored by day."""
    return responses.dashboard_responses(
        read_table(spark, folder, "dashboard_requests"),
        sinks.stored_by_day(activity.first_launches(launches(spark, folder)), "log_date", "active-devices"),
        sinks.stored_by_day(orders(spark, folder), "create_date", "orders"),
        sinks.stored_by_day(sale_rows(spark, folder), "dt", "sales"))


def daily_figures_restated(spark: SparkSession, folder: str) -> DataFrame:
    """How the load of each arrival day revises the dashboard figures of earlier days."""
    return restated.daily_figures_restated(read_table(spark, folder, "startup_log"), changes(spark, folder),
                                           new_work_dir(spark, "daily-loads"))
