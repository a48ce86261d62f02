from shoplens.operators import orders, sales, users

from .conftest import rows
from .helpers import changes


# made-up orders for the tests; the phone number is invented
def _order(oid, created="2025-03-10 08:30:00", user="u1", amount="10.00", tel="13812341393"):
    return {"id": oid, "user_id": user, "create_time": created, "total_amount": amount, "consignee_tel": tel,
            "order_status": "1001"}


def test_clean_orders_keeps_highest_seq_and_rejects_bad_rows(spark):
    feed = changes(spark, [
        (1, "2025-03-10 08:30:01", "order_info", "INSERT", [_order("o1", amount=" 12.50 "), _order("o2", tel=None)]),
        (5, "2025-03-10 08:31:00", "order_info", "INSERT", [_order("o1", amount="N/A"), _order("o1", amount="99")]),
        (6, "2025-03-10 08:32:00", "order_info", "INSERT", [_order("", amount="1"), _order("o3", created="2025/03/10 08:00:00"),
                                                             _order("o4", created="2025-03-10")]),
        (7, "2025-03-10 08:33:00", "order_info", "UPDATE", [_order("o2", amount="1000")]),
    ])
    got = {r["id"]: r for r in orders.clean_orders(feed).collect()}
    assert sorted(got) == ["o1", "o2"]
    assert str(got["o1"]["total_amount"]) == "99.00" and got["o2"]["consignee_tel"] is None
    assert got["o1"]["consignee_tel"] == "138****1393" and got["o1"]["create_hour"] == "08"
    assert rows(orders.order_rejects(feed), "id", "reason") == [("", "no_id"), ("o3", "bad_create_time"),
                                                               ("o4", "bad_create_time")]


def test_join_window_is_inclusive_at_600_seconds(spark):
    recs = [(1, "2025-03-10 08:30:00", "order_info", "INSERT", [_order("o1")]),
            (2, "2025-03-10 08:30:00", "user_info", "INSERT", [{"id": "u1", "gender": "F", "user_level": "3",
                                                                "birthday": "2000-01-01"}])]
    for i, offset in enumerate([-601, -600, 0, 600, 601]):
        secs = 30 * 60 + offset
        arrival = f"2025-03-10 08:{secs // 60:02d}:{secs % 60:02d}"
        recs.append((10 + i, arrival, "order_detail", "INSERT",
                     [{"id": f"l{i}", "order_id": "o1", "sku_name": "red shoe", "order_price": "5"}]))
    feed = changes(spark, recs)
    sale = sales.sale_detail_table(feed, as_of="2019-12-28")
    assert rows(sale, "order_detail_id", "user_gender", "user_age") == [("l1", "F", 20), ("l2", "F", 20), ("l3", "F", 20)]
    unjoined = rows(sales.unjoined_order_lines(feed), "order_detail_id", "reason", "gap_seconds")
    assert unjoined == [("l0", "outside_window", -601.0), ("l4", "outside_window", 601.0)]
    assert sales.sale_detail_plain_join(feed).count() == 5


def test_unknown_buyer_and_orphans(spark):
    feed = changes(spark, [
        (1, "2025-03-10 08:30:00", "order_info", "INSERT", [_order("o1", user="ghost"), _order("o2")]),
        (2, "2025-03-10 08:30:05", "order_detail", "INSERT", [{"id": "l1", "order_id": "o1", "order_price": "x"},
                                                               {"id": "l2", "order_id": "nope"}]),
    ])
    sale = sales.sale_detail_table(feed).collect()
    assert [(r["order_detail_id"], r["user_gender"], r["user_level"], r["user_age"], r["sku_price"]) for r in sale] == [
        ("l1", None, None, 0, None)]
    assert rows(sales.orders_without_lines(feed), "id") == [("o2",)]
    assert rows(sales.unjoined_order_lines(feed), "order_detail_id", "reason") == [("l2", "no_order")]


def test_latest_users_and_history(spark):
    feed = changes(spark, [
        (2, "2025-03-10 09:00:00", "user_info", "UPDATE", [{"id": "u1", "user_level": "2"}]),
        (1, "2025-03-10 08:00:00", "user_info", "INSERT", [{"id": "u1", "user_level": "1"}]),
        (3, "2025-03-10 10:00:00", "user_info", "DELETE", [{"id": "u1", "user_level": "2"}]),
        (4, "2025-03-10 11:00:00", "user_info", "INSERT", [{"id": "u2", "user_level": "1"}, {"id": "u2", "user_level": "9"}]),
    ])
    assert rows(users.latest_users(feed), "id", "user_level", "seq") == [("u1", "2", 2), ("u2", "9", 4)]
    hist = rows(users.user_history(feed), "id", "version", "event_type")
    assert hist == [("u1", 1, "INSERT"), ("u1", 2, "UPDATE"), ("u1", 3, "DELETE"), ("u2", 1, "INSERT"), ("u2", 2, "INSERT")]


def test_pairs_per_batch(spark):
    feed = changes(spark, [
        (1, "2025-03-10 08:30:01", "order_info", "INSERT", [_order("o1"), _order("o2")]),
        (2, "2025-03-10 08:30:02", "order_detail", "INSERT", [{"id": "l1", "order_id": "o1"}, {"id": "l2", "order_id": "o1"}]),
        (3, "2025-03-10 08:30:06", "order_detail", "INSERT", [{"id": "l3", "order_id": "o2"}]),
    ])
    got = rows(sales.pair_orders_per_batch(feed), "matched_pairs", "order_only", "line_only")
    assert got == [(0, 0, 1), (2, 1, 0)]
