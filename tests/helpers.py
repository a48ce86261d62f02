"""Builders of small raw tables for tests."""

import datetime as dt
import json

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def ms(s: str) -> int:
    return int(ts(s).timestamp() * 1000)


TOPIC_SCHEMA = "seq bigint, topic_partition int, arrival timestamp, value string"
CHANGE_SCHEMA = ("seq bigint, arrival timestamp, executed_at timestamp, db_name string, table_name string, "
                 "entry_type string, event_type string, row_images array<map<string,string>>")


def topic(spark, messages):
    """messages: (seq, arrival iso, value text or dict)."""
    data = [(seq, 0, ts(arr), v if isinstance(v, str) else json.dumps(v)) for seq, arr, v in messages]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def launch(mid, t, uid="u1", **extra):
    d = {"mid": mid, "uid": uid, "appid": "app", "area": "north", "os": "ios", "ch": "store",
         "type": "startup", "vs": "1.0", "ts": ms(t) if isinstance(t, str) else t}
    d.update(extra)
    return d


def action(mid, t, evid, uid=None, itemid=None):
    d = {"mid": mid, "evid": evid, "type": "event", "ts": ms(t)}
    if uid is not None:
        d["uid"] = uid
    if itemid is not None:
        d["itemid"] = itemid
    return d


def changes(spark, records):
    """records: (seq, arrival iso, table, event_type, [row dicts]) or with db/entry overrides."""
    data = []
    for rec in records:
        seq, arr, table, event, images = rec[:5]
        db = rec[5] if len(rec) > 5 else "mall"
        entry = rec[6] if len(rec) > 6 else "ROWDATA"
        data.append((seq, ts(arr), ts(arr), db, table, entry, event, images))
    return spark.createDataFrame(data, CHANGE_SCHEMA)
