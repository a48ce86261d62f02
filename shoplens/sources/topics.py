"""Decoding the startup and event topics into typed launches and actions.

A message is usable when its value, ignoring surrounding white space, is one
JSON object whose ``mid`` is a non-empty JSON string and whose ``ts`` is a
JSON integer (epoch milliseconds).  Everything else is a reject with a
reason.  Rows with the same ``seq`` are replays of one message; functions
that count messages remove them, functions whose result does not depend on
copies (minimum per key, distinct counts) skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payloads
from ..functions.timeparts import utc_date_of_millis, utc_hour_of_millis

LAUNCH_COLUMNS = ["seq", "arrival", "mid", "uid", "appid", "area", "os", "ch", "log_type", "vs",
                  "ts", "log_date", "log_hour"]
ACTION_COLUMNS = ["seq", "arrival", "mid", "uid", "appid", "area", "os", "ch", "event_type", "evid",
                  "pgid", "npgid", "itemid", "ts", "log_date", "log_hour"]


def decode_messages(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Raw topic rows plus ``_p`` (decoded payload) and ``reason`` (null when usable).

    The payload is produced by exploding a one-element array: the generator
    output is a plain column, so the optimizer cannot copy ``from_json`` into
    every later predicate and the text is parsed once per message.
    """
    parsed = raw.select("seq", "arrival", "value", F.explode(F.array(payloads.decode("value", fields))).alias("_p"))
    return parsed.withColumn("reason", payloads.reject_reason("value", F.col("_p")))


def _typed(decoded: DataFrame, fields: list[str], type_alias: str) -> DataFrame:
    p = F.col("_p")
    ts = payloads.ts_millis(p)
    cols = [F.col("seq"), F.col("arrival"), F.col("value"), payloads.mid_text(p).alias("mid")]
    for f in fields:
        cols.append(p[f].alias(type_alias if f == "type" else f))
    cols += [ts.alias("ts"), utc_date_of_millis(ts).alias("log_date"), utc_hour_of_millis(ts).alias("log_hour")]
    return decoded.where(F.col("reason").isNull()).select(*cols)


def launches(startup_raw: DataFrame) -> DataFrame:
    """Usable startup messages as typed launches (copies of one seq not removed; ``value`` kept)."""
    decoded = decode_messages(startup_raw, payloads.STARTUP_FIELDS)
    return _typed(decoded, payloads.STARTUP_FIELDS, "log_type")


def actions(event_raw: DataFrame) -> DataFrame:
    """Usable event messages as typed user actions (copies not removed; ``value`` kept)."""
    decoded = decode_messages(event_raw, payloads.EVENT_FIELDS)
    return _typed(decoded, payloads.EVENT_FIELDS, "event_type")


def rejects(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Unusable messages with ``seq``, ``arrival``, ``value`` and ``reason``."""
    return decode_messages(raw, fields).where(F.col("reason").isNotNull()).select("seq", "arrival", "value", "reason")


def one_per_seq(df: DataFrame) -> DataFrame:
    """Drop replayed copies: rows with equal ``seq`` are the same message."""
    return df.dropDuplicates(["seq"])


def one_per_value(raw: DataFrame) -> DataFrame:
    """Raw messages with equal value text counted once, as the lowest ``seq`` (with its arrival).

    Runs on the raw topic before decoding, so resends and replays are
    dropped before any JSON is parsed; ``min``/``min_by`` over fixed-width
    columns aggregate in hash maps, partially before the shuffle.
    """
    return raw.groupBy("value").agg(F.min("seq").alias("seq"), F.min_by("arrival", "seq").alias("arrival"))


def typed_startups(startup_raw: DataFrame) -> DataFrame:
    return one_per_seq(launches(startup_raw)).select(*LAUNCH_COLUMNS)


def typed_events(event_raw: DataFrame) -> DataFrame:
    return one_per_seq(actions(event_raw)).select(*ACTION_COLUMNS)
