"""Plan checks: no Python UDFs or cartesian products, filters reach the scan, top-k stays bounded."""

import re

import pytest

from shoplens import jobs
from shoplens.plans import search_reports

BATCH_JOBS = ["daily_active_devices", "dau_hourly_comparison", "coupon_alerts_sliding", "sale_detail_table",
              "sale_search_page", "realtime_reports_for_requests", "sale_reports_for_requests", "dau_dedup_counts",
              "device_account_sharing", "clean_orders", "orders_without_lines", "log_reject_summary"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.orders_without_lines(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema" in plan and "executed_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = _plan(jobs.daily_active_devices(spark, f"{data_root}/sf0.001"))
    assert "topic_partition" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_change_filters_pushed_to_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.clean_orders(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("EqualTo(db_name,mall)", "EqualTo(entry_type,ROWDATA)", "EqualTo(table_name,order_info)"):
        assert f in pushed, pushed


def test_page_is_a_bounded_top_k(spark, data_root):
    plan = _plan(jobs.sale_search_page(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def _operators(df):
    """The plan's operators in order, with their depth."""
    return re.findall(r"^([ :+*-]*\w+)", _plan(df), re.M)


def test_request_pages_are_cut_in_parts_before_the_shuffle(spark, data_root):
    """A popular search is ranked in parts first, and a deep page of one request changes no plan."""
    sales = jobs.sale_rows(spark, f"{data_root}/sf0.001")
    schema = "request_id long, endpoint string, req_date string, keyword string, start_page int, page_size int"
    near = [(1, "sale_detail", "2025-03-10", "red", 1, 5)]
    deep = near + [(2, "sale_detail", "2025-03-10", "red", 60, 60)]
    few, many = (search_reports.sale_reports_for_requests(spark.createDataFrame(r, schema), sales) for r in (near, deep))
    assert _operators(few) == _operators(many)
    windows = [line for line in _plan(many).splitlines() if "Window [row_number()" in line]
    assert len(windows) == 2 and "[search" in windows[0] and "part#" not in windows[0] and "part#" in windows[1], windows
    assert few.first() == many.where("request_id = 1").first()
