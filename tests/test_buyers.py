"""Buyer, channel, status and reach figures against direct computation in Python."""

import math
import random

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators import buyers, reach, status_times

from .conftest import rows
from .helpers import changes, launch, ms, topic


def test_orders_are_credited_to_the_last_launch_before_them(spark, data_root):
    folder = f"{data_root}/odd"
    opened = {}
    for r in jobs.typed_startups(spark, folder).where("uid is not null").collect():
        opened.setdefault(r.uid, []).append((r.ts, r.seq, r.ch))
    want = {}
    for o in jobs.clean_orders(spark, folder).collect():
        found = max((x for x in opened.get(o.user_id, []) if x[0] <= ms(o.create_time)), default=None)
        cell = want.setdefault((o.create_date, found and found[2]), [0, 0, set(), None])
        cell[0] += 1
        cell[1] += found is not None
        cell[2] |= {o.user_id} - {None}
        if o.total_amount is not None:
            cell[3] = (cell[3] or 0) + o.total_amount
    got = {(r.create_date, r.ch): [r.orders, r.credited, r.buyers, r.order_amount] for r in jobs.orders_by_channel(spark, folder).collect()}
    assert got == {k: [a, b, len(c), d] for k, (a, b, c, d) in want.items()}


def test_buyer_scores_follow_the_buyers_below(spark, data_root):
    got = jobs.buyer_value_scores(spark, f"{data_root}/odd").collect()
    for measure, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("order_amount", "amount_score")):
        values = [r[measure] for r in got]
        assert [r[score] for r in got] == [1 + 5 * sum(v < x for v in values) // len(values) for x in values]
    none = spark.createDataFrame([], "user_id string, create_date date, total_amount decimal(18,2)")
    assert buyers.buyer_value_scores(none).count() == 0


def test_status_times_equal_direct_computation(spark):
    r = random.Random(2)
    feed, seen = [], {}
    for seq in range(1, 400):
        order, status, at = f"o{r.randrange(40)}", r.choice(["1001", "1002", "1003", None]), f"2025-03-{r.randrange(10, 16)} {r.randrange(24):02d}:{r.randrange(60):02d}:00"
        feed.append((seq, at, "order_info", r.choice(["INSERT", "UPDATE"]), [{"id": order, "order_status": status}]))
        if status:
            seen.setdefault(order, []).append((ms(at), seq, status))
    want = {}
    for versions in seen.values():
        stays = [v for i, v in enumerate(sorted(versions)) if i == 0 or sorted(versions)[i - 1][2] != v[2]]
        for a, b in zip(stays, [*stays[1:], None]):
            want.setdefault((a[2], b and b[2]), []).append(b and (b[0] - a[0]) / 3_600_000)
    quantile = lambda x, q: None if x[0] is None else sorted(x)[math.ceil(len(x) * q / 100) - 1]
    table = changes(spark, feed + feed[:50] + [(1000, "2025-03-10 00:00:00", "order_info", "DELETE", [{"id": "o1", "order_status": "9"}])])
    assert {(a, b): (n, m, p) for a, b, n, m, p in status_times.order_status_times(table).collect()} == {k: (len(v), quantile(v, 50), quantile(v, 90)) for k, v in want.items()}


def test_devices_of_weeks_and_months_with_late_loads(spark, tmp_path):
    r = random.Random(1)
    active = [(d, f"m{r.randrange(3000)}") for d in [1, 2, 3, 9, 10, 31, 32, 45] for _ in range(1500)]
    table = str(tmp_path / "sketches")
    rows_of = spark.createDataFrame(active, "d int, mid string").select("mid", F.date_add(F.to_date(F.lit("2025-01-01")), F.col("d")).alias("log_date"), F.monotonically_increasing_id().alias("i"))
    for load in (0, 1, 2, 1):  # the days are spread over three loads, one of which is repeated
        reach.add_device_sketches(rows_of.where(F.col("i") % 3 == load), table, load)
    got = {r.log_date.timetuple().tm_yday - 1: (r.week_devices, r.month_devices) for r in reach.active_devices_week_month(spark, table).collect()}
    count = lambda first, last: len({m for d, m in active if first <= d <= last})
    assert set(got) == {d for d, _ in active}
    for d, (week, month) in got.items():
        assert abs(week / count(d - 6, d) - 1) < 0.05 and abs(month / count(d - 29, d) - 1) < 0.05
    assert abs(reach.active_devices_between(spark, table, "2025-01-03", "2025-01-11") / count(2, 10) - 1) < 0.05
