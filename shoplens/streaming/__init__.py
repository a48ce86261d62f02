"""Structured Streaming jobs: the same operators, run continuously with checkpoints.

Each ``start_*`` function takes a streaming DataFrame of a raw topic and
starts a query that maintains an output table; each ``stream_*`` function
runs such a query over a data folder until the input is consumed
(``availableNow``) and returns the resulting table.
"""

from .jobs import (
    stream_clean_orders,
    stream_collect_app_logs,
    stream_coupon_alerts_sliding,
    stream_coupon_alerts_tumbling,
    stream_coupon_window_evidence,
    stream_daily_active_devices,
    stream_dau_hourly_counts,
    stream_latest_users,
    stream_order_totals,
    stream_realtime_totals,
    stream_route_change_feed,
    stream_sale_detail,
)

__all__ = [
    "stream_clean_orders", "stream_collect_app_logs", "stream_coupon_alerts_sliding", "stream_coupon_alerts_tumbling",
    "stream_coupon_window_evidence",
    "stream_daily_active_devices", "stream_dau_hourly_counts", "stream_latest_users", "stream_order_totals",
    "stream_realtime_totals", "stream_route_change_feed", "stream_sale_detail",
]
