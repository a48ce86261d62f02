"""Data-quality reports over the raw topics and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payloads
from ..functions.text import WHITESPACE, is_date_text, is_datetime_text
from ..functions.timeparts import utc_date_of_timestamp
from ..sources.changes import field, routed_rows
from ..sources.topics import decode_messages


def log_reject_summary(startup_raw: DataFrame, event_raw: DataFrame) -> DataFrame:
    """Unusable messages per source, UTC arrival date and reason; each seq counted once."""
    parts = []
    for name, raw, fields in (("startup_log", startup_raw, payloads.STARTUP_FIELDS),
                              ("event_log", event_raw, payloads.EVENT_FIELDS)):
        rej = decode_messages(raw.dropDuplicates(["seq"]), fields).where(F.col("reason").isNotNull())
        parts.append(rej.select(F.lit(name).alias("source"), utc_date_of_timestamp("arrival").alias("arrival_date"), "reason"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("source", "arrival_date", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rejects"))


def _not_number(text: str) -> F.Column:
    c = field(text)
    trimmed = F.btrim(c, F.lit(WHITESPACE))
    return c.isNotNull() & F.coalesce(trimmed.try_cast("decimal(38,10)").isNull(), F.lit(True))


def _empty(text: str) -> F.Column:
    c = field(text)
    return c.isNull() | (c == "")


def change_reject_summary(changes: DataFrame) -> DataFrame:
    """Routed change rows with unusable key, time, amount, price or birthday, per topic and reason."""
    rows = routed_rows(changes, dedupe=True)
    checks = {
        "order": [("no_id", _empty("id")), ("bad_create_time", ~is_datetime_text(field("create_time"))),
                  ("bad_amount", _not_number("total_amount"))],
        "order_detail": [("no_id", _empty("id")), ("no_order_id", _empty("order_id")), ("bad_price", _not_number("order_price"))],
        "user": [("no_id", _empty("id")), ("bad_birthday", field("birthday").isNotNull() & ~is_date_text(field("birthday")))],
    }
    reasons = []
    for topic, tests in checks.items():
        for reason, cond in tests:
            reasons.append(F.when((F.col("topic") == topic) & cond, F.lit(reason)))
    flagged = rows.select("topic", F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason"))
    return flagged.groupBy("topic", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def late_arrival_profile(launches: DataFrame, actions: DataFrame) -> DataFrame:
    """Lateness (arrival minus ts) per source and UTC log_date of usable messages, each seq once."""
    parts = []
    for name, df in (("startup_log", launches), ("event_log", actions)):
        d = df.select("seq", "arrival", "ts", "log_date").dropDuplicates(["seq"])
        parts.append(d.select(F.lit(name).alias("source"), "log_date",
                              ((F.unix_micros("arrival") - F.col("ts") * 1000) / 1e6).alias("lateness"),
                              utc_date_of_timestamp("arrival").alias("arrival_date")))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("source", "log_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(F.col("lateness") > 10).cast("bigint").alias("over_10s"),
        F.count_if(F.col("lateness") > 600).cast("bigint").alias("over_10min"),
        F.count_if(F.col("arrival_date") > F.col("log_date")).cast("bigint").alias("arrived_next_day"),
        F.max("lateness").cast("double").alias("max_lateness_seconds"))


def _log_duplicates(raw: DataFrame, name: str) -> DataFrame:
    per_seq = raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.first("arrival").alias("arrival"),
                                     F.first("value").alias("value"))
    first_of_value = per_seq.groupBy("value").agg(F.min("seq").alias("first_seq"))
    marked = per_seq.join(first_of_value, "value")
    return marked.groupBy(utc_date_of_timestamp("arrival").alias("arrival_date")).agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("replayed"),
        F.count_if(F.col("seq") > F.col("first_seq")).alias("resent")).select(F.lit(name).alias("source"), "*")


def duplicate_message_report(startup_raw: DataFrame, event_raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows, replayed copies and resent messages per source and UTC arrival date."""
    s = _log_duplicates(startup_raw, "startup_log")
    e = _log_duplicates(event_raw, "event_log")
    per_seq = changes.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.first("arrival").alias("arrival"))
    c = per_seq.groupBy(utc_date_of_timestamp("arrival").alias("arrival_date")).agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("replayed"), F.lit(0).alias("resent")
    ).select(F.lit("db_changes").alias("source"), "*")
    out = s.unionByName(e).unionByName(c)
    return out.select("source", "arrival_date", *[F.col(x).cast("bigint") for x in ("rows", "replayed", "resent")])
