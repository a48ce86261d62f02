"""Erased users are named nowhere any more, and nothing else changes."""

from collections import Counter

from shoplens import jobs
from shoplens.operators import users
from shoplens.plans.erasure import REPORTED, TABLES, PersonalTables

from .conftest import rows
from .helpers import changes


def test_the_change_that_ran_last_decides_who_is_deleted(spark):
    feed = changes(spark, [
        (1, "2025-03-01T00:00:00", "user_info", "INSERT", [{"id": "1"}, {"id": "2"}, {"id": "3"}]),
        (2, "2025-03-02T00:00:00", "user_info", "DELETE", [{"id": "1"}, {"id": "2"}, {"id": None}]),
        (3, "2025-03-03T00:00:00", "user_info", "INSERT", [{"id": "2"}]),
        (4, "2025-03-04T00:00:00", "order_info", "DELETE", [{"id": "3"}])])
    assert rows(users.deleted_users(feed)) == [("1",)]


def test_tables_keep_all_but_the_names(spark, data_root):
    folder = f"{data_root}/odd"
    stored = PersonalTables(spark, {
        "launches": jobs.typed_startups(spark, folder), "active_devices": jobs.daily_active_devices(spark, folder),
        "events": jobs.typed_events(spark, folder), "orders": jobs.clean_orders(spark, folder),
        "sales": jobs.sale_detail_table(spark, folder), "users": jobs.latest_users(spark, folder)})
    before = {name: stored.read(name).collect() for name in TABLES}
    named = Counter(r["user_id"] for r in before["orders"] if r["user_id"])
    gone = {r.id for r in users.deleted_users(jobs.changes(spark, folder)).collect()} | {u for u, _ in named.most_common(3)} | {"unknown"}
    leaving = spark.createDataFrame([(u,) for u in gone], "id string")

    def expected(name):
        where = TABLES[name]
        if name == "users":
            return [tuple(r) for r in before[name] if r["id"] not in gone]
        hidden = {where.user, *where.details}
        return [tuple(None if c in hidden and r[where.user] in gone else r[c] for c in r.__fields__) for r in before[name]]

    assert stored.erase(leaving.limit(0)).count() == 0
    report = {r["id"]: tuple(r[t] for t in REPORTED) for r in stored.erase(leaving).collect()}
    assert report == {u: tuple(sum(r[TABLES[t].user] == u for r in before[t]) for t in REPORTED) for u in gone}
    again = stored.erase(leaving).collect()
    assert len(again) == len(gone) and all(r[t] == 0 for r in again for t in REPORTED)
    for name in TABLES:
        assert Counter(repr(tuple(r)) for r in stored.read(name).collect()) == Counter(map(repr, expected(name)))
