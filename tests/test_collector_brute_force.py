"""The collector agrees with a plain-Python reading of every post of the odd tables."""

import datetime
import json

from shoplens import jobs


def _python_collect(posts):
    out = {}
    for seq, received_at, body in posts:
        try:
            obj = json.loads(body)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict):
            continue
        stamp = int(received_at.replace(tzinfo=datetime.timezone.utc).timestamp() * 1_000_000) // 1000
        obj["ts"] = stamp
        topic = "startup" if obj.get("type") == "startup" else "event"
        out[seq] = (topic, stamp, obj)
    return out


def test_collect_app_logs_matches_python(spark, data_root):
    folder = f"{data_root}/odd"
    posts = spark.read.parquet(f"{folder}/log_posts.parquet").collect()
    expected = _python_collect([(r["post_seq"], r["received_at"], r["body"]) for r in posts])
    got = {r["post_seq"]: (r["topic"], r["ts"], json.loads(r["value"])) for r in jobs.collect_app_logs(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert got == expected
