import random

from shoplens import jobs
from shoplens.operators import alerts, rings
from shoplens.sources import topics

from .conftest import rows
from .helpers import action, changes, ms, topic


def _events(spark, acts):
    msgs = [(i + 1, t, action(mid, t, evid, uid, item)) for i, (mid, t, evid, uid, item) in enumerate(acts)]
    return topics.actions(topics.one_per_value(topic(spark, msgs)))


def test_rule_on_tumbling_windows(spark):
    ev = _events(spark, [
        ("d1", "2025-03-10 10:00:00", "coupon", "a", 1), ("d1", "2025-03-10 10:00:01", "coupon", "b", 2),
        ("d1", "2025-03-10 10:00:02", "coupon", "c", 2),
        ("d2", "2025-03-10 10:00:00", "coupon", "a", 1), ("d2", "2025-03-10 10:00:01", "coupon", "a", 1),
        ("d2", "2025-03-10 10:00:02", "coupon", "b", 1),
        ("d3", "2025-03-10 10:00:00", "coupon", "a", 1), ("d3", "2025-03-10 10:00:01", "coupon", "b", 1),
        ("d3", "2025-03-10 10:00:02", "coupon", None, 1),
        ("d4", "2025-03-10 10:00:00", "coupon", "a", 1), ("d4", "2025-03-10 10:00:01", "coupon", "b", 1),
        ("d4", "2025-03-10 10:00:02", "coupon", "c", 1), ("d4", "2025-03-10 10:00:03", "clickItem", "z", 9),
    ])
    got = alerts.coupon_alerts(ev, 5, 5).collect()
    assert [(r["mid"], r["uids"], r["item_ids"], r["events"], r["ts"]) for r in got] == [
        ("d1", ["a", "b", "c"], ["1", "2"], ["coupon", "coupon", "coupon"], ms("2025-03-10 10:00:05"))]
    assert got[0]["alert_id"] == "d1_" + str(ms("2025-03-10 10:00:05") // 60000)


def test_sliding_example_one_alert_per_minute(spark):
    ev = _events(spark, [("d1", "2025-03-10 10:00:00", "coupon", "a", 1), ("d1", "2025-03-10 10:01:00", "coupon", "b", 1),
                         ("d1", "2025-03-10 10:02:00", "coupon", "c", 1)])
    assert alerts.coupon_alerts(ev, 5, 5).count() == 0
    windows = alerts.window_alerts(ev, 300, 10)
    assert windows.count() == 18
    assert alerts.coupon_alerts(ev, 300, 10).count() == 4


def brute_force_alerts(acts, window_s, slide_s):
    """Direct per-window evaluation over every window start, for comparison."""
    out = {}
    times = [ms(t) for _, t, _, _, _ in acts]
    w, s = window_s * 1000, slide_s * 1000
    starts = range((min(times) - w) // s * s, max(times) + s, s)
    for mid in {a[0] for a in acts}:
        mine = sorted([(ms(t), i + 1, evid, uid, item) for i, (m, t, evid, uid, item) in enumerate(acts) if m == mid])
        for st in starts:
            inside = [e for e in mine if st <= e[0] < st + w]
            uids = sorted({e[3] for e in inside if e[2] == "coupon" and e[3] is not None})
            if len(uids) >= 3 and not any(e[2] == "clickItem" for e in inside):
                end = st + w
                key = f"{mid}_{end // 60000}"
                items = sorted({str(e[4]) for e in inside if e[2] == "coupon" and e[4] is not None})
                cand = (end, uids, items, [e[2] for e in inside])
                if key not in out or out[key][0] < end:
                    out[key] = cand
    return sorted((k, v[1], v[2], v[3], v[0]) for k, v in out.items())


def test_sliding_alerts_match_brute_force(spark):
    rnd = random.Random(7)
    acts = []
    for _ in range(300):
        mid = rnd.choice(["k1", "k2", "k3"])
        sec = rnd.randrange(0, 1800)
        t = f"2025-03-10 10:{sec // 60:02d}:{sec % 60:02d}"
        evid = rnd.choices(["coupon", "addCart", "clickItem"], [12, 4, 1])[0]
        acts.append((mid, t, evid, rnd.choice(["a", "b", "c", "d", "e", None]), rnd.randrange(5)))
    acts = list(dict.fromkeys(acts))  # equal messages count once, as the pipeline does
    ev = _events(spark, acts)
    for window_s, slide_s in [(300, 10), (5, 5), (60, 20)]:
        got = rows(alerts.coupon_alerts(ev, window_s, slide_s), "alert_id", "uids", "item_ids", "events", "ts")
        got = [(a, list(u), list(i), list(e), t) for a, u, i, e, t in got]
        assert got == brute_force_alerts(acts, window_s, slide_s), (window_s, slide_s)


def test_rings_match_union_find(spark):
    rnd = random.Random(3)
    groups = [[f"u{rnd.randrange(60):02d}" for _ in range(3)] for _ in range(40)]
    df = spark.createDataFrame([(f"a{i}", sorted(set(g))) for i, g in enumerate(groups)], "alert_id string, uids array<string>")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for g in groups:
        for u in g[1:]:
            ra, rb = find(g[0]), find(u)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {u for g in groups for u in g}
    comp = {}
    for u in members:
        comp.setdefault(find(u), []).append(u)
    expected = sorted((u, min(comp[find(u)]), len(comp[find(u)])) for u in members)
    assert rows(rings.coupon_account_rings(df)) == expected


def test_copies_and_resends_do_not_change_alerts(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/event_log.parquet")
    every = topics.actions(raw)
    once = topics.actions(topics.one_per_value(raw))
    for window_s, slide_s in [(300, 10), (5, 5)]:
        assert rows(alerts.coupon_alerts(every, window_s, slide_s)) == rows(alerts.coupon_alerts(once, window_s, slide_s))


def test_figures_of_alerts_bring_no_alert_windows_to_the_driver(spark, tmp_path):
    # the last window of each minute from 08:00 to 08:05 gives an alert
    taken = _events(spark, [("m1", f"2025-03-10 08:00:0{i}", "coupon", f"u{i}", 1) for i in range(3)])
    taken.write.parquet(str(tmp_path / "actions"))
    found = alerts.coupon_alerts(spark.read.parquet(str(tmp_path / "actions")))
    daily, top = alerts.alerts_daily_summary(found), alerts.top_alert_devices(found)
    assert [tuple(r)[1:] for r in daily.collect()] == [(6, 1, 3)]
    assert [tuple(r) for r in top.collect()] == [(1, "m1", 6, 3)]
    for df in (daily, top):
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_device_sharing_counts_accounts_without_copying_events(spark):
    found = alerts.device_account_sharing(_events(spark, [
        ("d1", "2025-03-10 10:00:00", "coupon", "a", 1), ("d1", "2025-03-10 10:00:01", "coupon", "a", 2), ("d1", "2025-03-10 10:00:02", "coupon", None, 2),
        ("d1", "2025-03-10 10:00:03", "clickItem", "b", 1), ("d2", "2025-03-10 10:00:00", "clickItem", None, 1)]))
    assert rows(found, "mid", "accounts", "coupon_accounts", "events", "clicks") == [("d1", 2, 1, 4, 1), ("d2", 0, 0, 1, 1)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_alerts_are_worked_out_once(spark, tmp_path):
    taken = _events(spark, [("m1", f"2025-03-10 08:00:0{i}", "coupon", f"u{i}", i) for i in range(3)])
    taken.drop("value").write.parquet(str(tmp_path / "actions"))
    found = alerts.coupon_alerts(spark.read.parquet(str(tmp_path / "actions")), 5, 5, counted_once=True)
    assert rows(found, "mid", "uids", "item_ids", "events") == [("m1", ["u0", "u1", "u2"], ["0", "1", "2"], ["coupon"] * 3)]
    # read once for the rule and once for the evidence
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


def test_ring_orders_decode_the_event_log_once(spark, tmp_path):
    start = "2025-03-10 08:00:0"
    topic(spark, [(i, f"{start}{i}", action("m1", f"{start}{i}", "coupon", f"u{i}", i)) for i in (1, 2, 3)]).write.parquet(str(tmp_path / "event_log.parquet"))
    order = {"id": "o1", "user_id": "u1", "order_status": "1", "create_time": f"{start}2", "total_amount": "5"}
    changes(spark, [(1, f"{start}2", "order_info", "INSERT", [order])]).write.parquet(str(tmp_path / "db_changes.parquet"))
    assert "from_json" not in jobs.coupon_alerts_sliding(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    found = jobs.coupon_ring_orders(spark, str(tmp_path))
    assert rows(found, "ring_id", "accounts", "devices", "buyers", "orders") == [("u1", 3, 1, 1, 1)]
