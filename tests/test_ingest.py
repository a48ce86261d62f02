import json

from shoplens.functions import payloads
from shoplens.sources import changes as change_src, collector, topics

from .conftest import rows
from .helpers import changes, launch, ms, topic, ts


def test_usable_startup_messages_and_reasons(spark):
    # made-up messages for the test, several deliberately malformed
    raw = topic(spark, [
        (1, "2025-03-10 00:00:01", " " + json.dumps(launch("mid_1", "2025-03-10 00:00:00")) + "\n"),
        (2, "2025-03-10 00:00:02", "{}"),
        (3, "2025-03-10 00:00:03", '{"mid": 5, "ts": 1}'),
        (4, "2025-03-10 00:00:04", '{"mid": "m", "ts": "1741564800000"}'),
        (5, "2025-03-10 00:00:05", '{"mid": "m", "ts": 1.0}'),
        (6, "2025-03-10 00:00:06", '{"mid": "m", "ts": 1} trailing'),
        (7, "2025-03-10 00:00:07", '{"mid": "m", "ts": 17'),
        (8, "2025-03-10 00:00:08", '{"mid": "", "ts": 1}'),
        (9, "2025-03-10 00:00:09", '[{"mid": "m", "ts": 1}]'),
        (10, "2025-03-10 00:00:10", "{'mid': 'm', 'ts': 1}"),
        (11, "2025-03-10 00:00:11", '{"mid": "m", "ts": 1, "x": NaN}'),
        (1, "2025-03-10 00:00:01", " " + json.dumps(launch("mid_1", "2025-03-10 00:00:00")) + "\n"),
    ])
    typed = topics.typed_startups(raw)
    assert rows(typed, "seq", "mid", "log_type", "log_hour") == [(1, "mid_1", "startup", "00")]
    rej = topics.rejects(raw, ["uid"])
    assert rows(rej, "seq", "reason") == [(2, "no_mid"), (3, "no_mid"), (4, "no_ts"), (5, "no_ts"), (6, "not_json"),
                                          (7, "not_json"), (8, "no_mid"), (9, "not_json"), (10, "not_json"),
                                          (11, "not_json")]


def test_event_fields_are_text_as_sent(spark):
    # a made-up event with padded, numeric and nested values
    raw = topic(spark, [(1, "2025-03-10 00:00:01",
                         '{"mid":"m","uid":"  7","itemid":7,"pgid":{"a":1},"evid":"Coupon","ts":1741564800000}')])
    r = topics.typed_events(raw).first()
    assert (r["uid"], r["itemid"], r["pgid"], r["evid"], r["npgid"]) == ("  7", "7", '{"a":1}', "Coupon", None)
    assert str(r["log_date"]) == "2025-03-10"


def test_collector_stamps_and_routes(spark):
    # made-up posts for the test
    posts = spark.createDataFrame([
        (1, ts("2025-03-10 00:00:01"), '{"type":"startup","ts":5,"mid":"a"}'),
        (2, ts("2025-03-10 00:00:02"), '{"type":"Startup","mid":"a"}'),
        (3, ts("2025-03-10 00:00:03"), '{"type":" startup","uid":"1","uid":null,"n":{"x":[1,2]}}'),
        (4, ts("2025-03-10 00:00:04"), '{"mid":"a"}'),
        (5, ts("2025-03-10 00:00:05"), 'logString={"type":"startup"}'),
        (6, ts("2025-03-10 00:00:06"), ''),
        (7, ts("2025-03-10 00:00:07"), '{"type":null}'),
    ], "post_seq bigint, received_at timestamp, body string")
    out = {r["post_seq"]: r for r in collector.collect_app_logs(posts).collect()}
    assert sorted(out) == [1, 2, 3, 4, 7]
    assert [out[i]["topic"] for i in (1, 2, 3, 4, 7)] == ["startup", "event", "event", "event", "event"]
    assert json.loads(out[1]["value"]) == {"type": "startup", "ts": ms("2025-03-10 00:00:01"), "mid": "a"}
    assert json.loads(out[3]["value"]) == {"type": " startup", "uid": None, "n": {"x": [1, 2]}, "ts": ms("2025-03-10 00:00:03")}
    assert rows(collector.rejected_posts(posts), "post_seq") == [(5,), (6,)]


def test_route_change_feed(spark):
    feed = changes(spark, [
        (1, "2025-03-10 00:00:01", "order_info", "INSERT", [{"id": "o1"}]),
        (2, "2025-03-10 00:00:02", "order_info", "UPDATE", [{"id": "o1"}]),
        (3, "2025-03-10 00:00:03", "order_detail", "INSERT", [{"id": "l1"}, {"id": "l2", "x": None}, {"id": "l3"}]),
        (4, "2025-03-10 00:00:04", "user_info", "UPDATE", [{"id": "u1"}]),
        (5, "2025-03-10 00:00:05", "user_info", "DELETE", [{"id": "u1"}]),
        (6, "2025-03-10 00:00:06", "payment_info", "INSERT", [{"id": "p1"}]),
        (7, "2025-03-10 00:00:07", "order_info", "INSERT", [{"id": "o2"}], "mall_audit"),
        (8, "2025-03-10 00:00:08", None, None, [], "mall", "TRANSACTIONEND"),
        (1, "2025-03-10 00:00:01", "order_info", "INSERT", [{"id": "o1"}]),
        (9, "2025-03-10 00:00:09", "order_info", "INSERT", []),
    ])
    routed = change_src.route_change_feed(feed)
    assert rows(routed, "seq", "row_index", "topic") == [(1, 0, "order"), (3, 0, "order_detail"), (3, 1, "order_detail"),
                                                        (3, 2, "order_detail"), (4, 0, "user")]
    rec = routed.where("seq = 3 and row_index = 1").first()["record"]
    assert rec == {"id": "l2", "x": None}


def test_two_objects_in_one_message_and_times_beyond_the_calendar_are_rejected(spark):
    raw = topic(spark, [(1, "2025-03-10 08:00:00", launch("m", "2025-03-10 08:00:00")),
                        (2, "2025-03-10 08:00:00", '{"mid": "m", "ts": 1} {"b": 2}'), (3, "2025-03-10 08:00:00", '{"mid": "m", "ts": 1}}'),
                        (4, "2025-03-10 08:00:00", '{"mid": "m", "ts": 1},{"b": 2}'), (5, "2025-03-10 08:00:00", '{"mid": "m", "ts": 1741600000000000000}')])
    assert rows(topics.typed_startups(raw), "seq") == [(1,)]
    assert rows(topics.rejects(raw, payloads.STARTUP_FIELDS), "seq", "reason") == [(2, "not_json"), (3, "not_json"), (4, "not_json"), (5, "bad_ts")]
