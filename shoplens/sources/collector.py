"""The app-log collector: stamp each post with its receive time and route it to a topic.

A post is accepted when its body, ignoring surrounding white space, is one
JSON object.  The stamped value is the body's object with ``ts`` set to the
receive time in epoch milliseconds (replacing any client value); a key that
the body repeats keeps its last occurrence.  ``type`` exactly equal to the
JSON string ``startup`` routes to the startup topic, everything else to the
event topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payloads import between_brackets, is_one_object
from ..functions.timeparts import epoch_millis, utc_date_of_timestamp

ROUTED_COLUMNS = ["post_seq", "topic", "ts", "value"]


def enable_last_key_wins(spark: SparkSession) -> None:
    """Let repeated JSON keys parse, keeping the last occurrence, as the collector does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def stamp_posts(posts: DataFrame) -> DataFrame:
    """Posts with ``ok``, ``topic``, ``ts`` and stamped ``value`` (null for rejects)."""
    enable_last_key_wins(posts.sparkSession)
    both = F.try_parse_json(between_brackets(F.col("body")))
    v = F.when(F.size(F.try_variant_get(both, "$", "array<variant>")) == 2, F.try_variant_get(both, "$[0]", "variant"))
    ok = is_one_object("body") & v.isNotNull()
    ts = epoch_millis("received_at")
    obj = F.try_variant_get(v, "$", "map<string,variant>")
    stamped = F.map_concat(
        F.map_filter(obj, lambda k, _: k != "ts"),
        F.create_map(F.lit("ts"), ts.cast("variant")),
    )
    type_v = F.variant_get(v, "$.type", "variant")
    is_startup = F.coalesce(
        (F.schema_of_variant(type_v) == "STRING") & (F.variant_get(type_v, "$", "string") == "startup"),
        F.lit(False),
    )
    return posts.select(
        "post_seq", "received_at", "body",
        ok.alias("ok"),
        F.when(is_startup, F.lit("startup")).otherwise(F.lit("event")).alias("topic"),
        ts.alias("ts"),
        F.to_json(stamped).alias("value"),
    )


def collect_app_logs(posts: DataFrame) -> DataFrame:
    """Accepted posts as ``post_seq, topic, ts, value``."""
    return stamp_posts(posts).where("ok").select(*ROUTED_COLUMNS)


def rejected_posts(posts: DataFrame) -> DataFrame:
    return stamp_posts(posts).where(~F.col("ok")).select("post_seq", "received_at", "body")


def archive_raw(posts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Every raw body, before stamping, as JSON lines in one file set per UTC receive date."""
    (posts.select("post_seq", "received_at", "body", utc_date_of_timestamp("received_at").alias("receive_date"))
     .write.mode(mode).partitionBy("receive_date").json(path))


def write_routed(stamped: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Accepted posts as topic envelopes (``seq``, ``arrival``, ``value``), one folder per topic."""
    (stamped.where("ok")
     .select("topic", F.col("post_seq").alias("seq"), F.col("received_at").alias("arrival"), "value")
     .write.mode(mode).partitionBy("topic").json(path))


def write_rejects(stamped: DataFrame, path: str, mode: str = "overwrite") -> None:
    stamped.where(~F.col("ok")).select("post_seq", "received_at", "body").write.mode(mode).parquet(path)


def run_collector(posts: DataFrame, out_root: str) -> None:
    """Archive, route and quarantine one set of posts under ``out_root``."""
    stamped = stamp_posts(posts)
    archive_raw(posts, f"{out_root}/archive")
    write_routed(stamped, f"{out_root}/topics")
    write_rejects(stamped, f"{out_root}/rejects")
