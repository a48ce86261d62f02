"""As-of join against a direct search, and the state of the order-line stream."""

import random

from pyspark.sql import functions as F

from shoplens.operators.as_of import join_as_of
from shoplens.streaming import jobs as sj
from shoplens.streaming.sources import stream_table

from .conftest import rows
from .helpers import changes


def test_as_of_join_equals_direct_search(spark):
    r = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b", None]
    events = [(i, r.choice(keys), r.choice([None, *range(0, 60)])) for i in range(200)]
    versions = [(r.choice(keys), r.randrange(60), r.randrange(5), f"v{i}") for i in range(80)]
    got = join_as_of(spark.createDataFrame(events, "id int, k string, t long"), spark.createDataFrame(versions, "k string, t long, rank int, name string"),
                     "k", "t", ["rank", "name"], day=7)
    want = {}
    for i, k, t in events:
        known = [(rank, name) for key, at, rank, name in versions if k is not None and t is not None and key == k and at <= t]
        want[i] = max(known, default=None)
    assert {x.id: tuple(x.found) if x.found else None for x in got.collect()} == want


def test_as_of_join_without_versions(spark):
    events = spark.createDataFrame([(1, "a", 5)], "id int, k string, t long")
    none = spark.createDataFrame([], "k string, t long, rank int")
    assert rows(join_as_of(events, none, "k", "t", ["rank"]).select("id", F.col("found").isNull())) == [(1, True)]


def test_orders_leave_the_state_once_their_lines_cannot_come(spark, tmp_path):
    order = lambda i: {"id": f"o{i}", "create_time": "2025-03-10 08:00:00", "total_amount": "5", "user_id": "u1"}
    line = lambda i: {"id": f"l{i}", "order_id": f"o{i}", "sku_id": "s1", "sku_name": "Tea", "order_price": "5"}
    feed = [changes(spark, [(1, "2025-03-10 08:00:00", "order_info", "INSERT", [order(i) for i in range(20)])]),
            changes(spark, [(2, "2025-03-10 08:10:00", "order_detail", "INSERT", [line(i) for i in range(3)])]),
            changes(spark, [(3, "2025-03-10 09:00:00", "order_info", "INSERT", [order(99)])])]
    inbox, table, held = tmp_path / "inbox", str(tmp_path / "sales"), []
    inbox.mkdir()
    for i, batch in enumerate(feed):
        batch.coalesce(1).write.parquet(str(tmp_path / f"part-{i}"))
        next((tmp_path / f"part-{i}").glob("*.parquet")).rename(inbox / f"db_changes-{i}.parquet")
        query = sj.start_sale_detail(stream_table(spark, str(inbox), "db_changes"), str(tmp_path / "no-users"), table, str(tmp_path / "checkpoint"), lag_s=60)
        sj._finish(query)
        held.append(query.lastProgress["stateOperators"][0]["customMetrics"].get("numValueStateVars", 0) and query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert held[0] >= 20 and held[1] > held[0] and held[2] < 5
    assert [i for i, in rows(sj.read_sale_detail(spark, table), "order_detail_id")] == ["l0", "l1", "l2"]
