"""Suggestions follow taste, are new to the account, and are complete."""

import random

from shoplens import jobs
from shoplens.operators import recommendations


def _suggested(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.uid, r["rank"])):
        out.setdefault(r.uid, []).append(r)
    return out


def _check(found, interests, most=10):
    catalogue = {i for items in interests.values() for i in items}
    assert set(found) == {u for u, items in interests.items() if catalogue - items}
    for uid, rows in found.items():
        items = [r.itemid for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(set(items)) == len(items) == min(most, len(catalogue - interests[uid]))
        assert not set(items) & interests[uid]
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)


def test_suggestions_stay_within_groups_of_taste(spark):
    rng = random.Random(3)
    interests = {f"u{g}-{a}": {f"i{g}-{i}" for i in rng.sample(range(50), 20)} for g in range(5) for a in range(100)}
    data = [(u, i, 1) for u, items in interests.items() for i in items]
    found = _suggested(recommendations.item_recommendations(spark.createDataFrame(data, "uid string, itemid string, ways int")))
    _check(found, interests)
    own = [r.itemid[1] == u[1] for u, rows in found.items() for r in rows]
    assert sum(own) >= 0.95 * len(own)


def test_accounts_that_know_nearly_everything(spark):
    interests = {"all": {"a", "b", "c"}, "most": {"a", "b"}, "": {"c"}}
    data = [(u, i, 1) for u, items in interests.items() for i in items]
    _check(_suggested(recommendations.item_recommendations(spark.createDataFrame(data, "uid string, itemid string, ways int"))), interests)
    assert recommendations.item_recommendations(spark.createDataFrame([], "uid string, itemid string, ways int")).count() == 0


def test_interests_come_from_actions_and_purchases(spark, data_root):
    folder = f"{data_root}/odd"
    want = {}
    for r in jobs.typed_events(spark, folder).collect():
        if r.uid is not None and r.itemid is not None and r.evid in ("clickItem", "addCart", "addFavor"):
            want.setdefault((r.uid, r.itemid), set()).add(r.evid)
    for r in jobs.sale_detail_plain_join(spark, folder).collect():
        if r.user_id is not None and r.sku_id is not None:
            want.setdefault((r.user_id, r.sku_id), set()).add("order")
    got = recommendations.item_interests(jobs.actions(spark, folder), jobs.sale_detail_plain_join(spark, folder)).collect()
    assert {(r.uid, r.itemid): r.ways for r in got} == {k: len(v) for k, v in want.items()}


def test_ways_of_interest_are_counted_without_sets(spark, data_root):
    folder = f"{data_root}/odd"
    interests = recommendations.item_interests(jobs.actions(spark, folder), jobs.sale_detail_plain_join(spark, folder))
    plan = interests._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan
