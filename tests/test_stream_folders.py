"""Streams read tables that are stored as folders of part files, as Spark writes them."""

import pytest

from shoplens import jobs, streaming

from .conftest import rows
from .helpers import action, changes, launch, topic

#: Each stream and the batch job with the same result when nothing arrives late.
SAME_AS_BATCH = [
    ("stream_clean_orders", "clean_orders"),
    ("stream_collect_app_logs", "collect_app_logs"),
    ("stream_coupon_alerts_tumbling", "coupon_alerts_tumbling"),
    ("stream_coupon_alerts_sliding", "coupon_alerts_sliding"),
    ("stream_coupon_window_evidence", "coupon_window_evidence"),
    ("stream_daily_active_devices", "daily_active_devices"),
    ("stream_latest_users", "latest_users"),
    ("stream_route_change_feed", "route_change_feed"),
    ("stream_sale_detail", "sale_detail_table"),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A made-up shop: three accounts take coupons on one device, and one of them orders."""
    folder = str(tmp_path_factory.mktemp("shop"))
    start = "2025-03-10 08:00:0"
    coupons = [(i, f"{start}{i}", action("m1", f"{start}{i}", "coupon", f"u{i}", i)) for i in (1, 2, 3)]
    opened = [(i, f"{start}{i}", launch(f"m{i}", f"{start}{i}")) for i in (1, 2)]
    feed = [(1, f"{start}1", "user_info", "INSERT", [{"id": "u1", "gender": "F", "user_level": "1", "birthday": "1990-01-01"}]),
            (2, f"{start}2", "order_info", "INSERT", [{"id": "o1", "user_id": "u1", "order_status": "1", "create_time": f"{start}2", "total_amount": "5"}]),
            (3, f"{start}3", "order_detail", "INSERT", [{"id": "d1", "order_id": "o1", "sku_id": "1", "sku_name": "red cup", "order_price": "5"}])]
    posts = topic(spark, opened).selectExpr("seq as post_seq", "arrival as received_at", "value as body")
    for name, table in (("event_log", topic(spark, coupons)), ("startup_log", topic(spark, opened)), ("db_changes", changes(spark, feed)), ("log_posts", posts)):
        table.repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream, batch", SAME_AS_BATCH)
def test_stream_over_part_files_equals_batch(spark, shop, stream, batch):
    expected = getattr(jobs, batch)(spark, shop)
    got = getattr(streaming, stream)(spark, shop).select(*expected.columns)
    assert rows(got) and rows(got) == rows(expected)


def test_a_batch_writes_few_files_into_each_folder(spark, tmp_path):
    from shoplens.sources import sinks

    many = spark.range(0, 400, numPartitions=40).selectExpr("id", "id % 2 as half")
    sinks.write_batch(many, str(tmp_path), 0, partition_by=["half"])
    assert len(list(tmp_path.glob("batch_id=0/half=1/*.parquet"))) <= sinks.FOLDER_WRITERS
    assert sinks.read_batches(spark, str(tmp_path)).count() == 400


#: Streams of figures that no batch job gives in the same form.
FIGURES = [
    ("stream_dau_hourly_counts", [("2025-03-10", "08", "2")]),
    ("stream_order_totals", [("2025-03-10", "08", "1", "5.00")]),
    ("stream_realtime_totals", [("2025-03-10", "2", "5.00")]),
]


@pytest.mark.parametrize("stream, expected", FIGURES)
def test_figures_over_part_files(spark, shop, stream, expected):
    assert [tuple(map(str, r)) for r in rows(getattr(streaming, stream)(spark, shop))] == expected
