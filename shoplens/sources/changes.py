"""Routing the shop database's change feed into per-topic row records.

Only three kinds of change leave the database: order inserts, order-line
inserts and user inserts or updates of the ``mall`` database.  Each row
image of a kept record becomes one record, in its position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTED_COLUMNS = ["seq", "row_index", "topic", "event_type", "arrival", "record"]
SHOP_DATABASE = "mall"


def topic_of(table_name: Column, event_type: Column) -> Column:
    """Topic of a change record, null when the record is not published."""
    return (
        F.when((table_name == "order_info") & (event_type == "INSERT"), F.lit("order"))
        .when((table_name == "order_detail") & (event_type == "INSERT"), F.lit("order_detail"))
        .when((table_name == "user_info") & event_type.isin("INSERT", "UPDATE"), F.lit("user"))
    )


def shop_rows(changes: DataFrame) -> DataFrame:
    """Row-data records of the shop database only (markers and other databases dropped)."""
    return changes.where((F.col("db_name") == SHOP_DATABASE) & (F.col("entry_type") == "ROWDATA"))


def explode_images(records: DataFrame) -> DataFrame:
    """One row per row image with its 0-based ``row_index`` as ``record``."""
    others = [c for c in records.columns if c != "row_images"]
    return records.select(*others, F.posexplode("row_images").alias("row_index", "record"))


def routed_rows(changes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Published change rows: ``seq, row_index, topic, event_type, arrival, record``.

    ``dedupe`` removes replayed records (equal ``seq``).  Consumers that keep
    the highest ``seq`` per key are indifferent to copies and pass False to
    skip that shuffle.
    """
    kept = shop_rows(changes).withColumn("topic", topic_of(F.col("table_name"), F.col("event_type")))
    kept = kept.where(F.col("topic").isNotNull()).select("seq", "topic", "event_type", "arrival", "row_images")
    if dedupe:
        kept = kept.dropDuplicates(["seq"])
    return explode_images(kept).select(*ROUTED_COLUMNS)


TOPIC_SOURCES = {"order": ("order_info", ["INSERT"]), "order_detail": ("order_detail", ["INSERT"]),
                 "user": ("user_info", ["INSERT", "UPDATE"])}


def topic_rows(changes: DataFrame, topic: str, dedupe: bool = False) -> DataFrame:
    """Routed rows of one topic; its table and event filters are stated plainly so they reach the scan."""
    table, events = TOPIC_SOURCES[topic]
    narrowed = changes.where((F.col("table_name") == table) & F.col("event_type").isin(*events))
    return routed_rows(narrowed, dedupe=dedupe).where(F.col("topic") == topic)


def field(name: str) -> Column:
    """Text of one column of a row image; null when absent."""
    return F.try_element_at(F.col("record"), F.lit(name))


def route_change_feed(changes: DataFrame) -> DataFrame:
    return routed_rows(changes, dedupe=True)


def table_images(changes: DataFrame) -> DataFrame:
    """Every row image of the shop's tables with its ``id``; ``reason`` is set where that is missing."""
    rows = shop_rows(changes).where(F.col("table_name").isNotNull() & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    images = explode_images(rows.select("seq", "executed_at", "table_name", "event_type", "row_images")).withColumn("id", field("id"))
    return images.withColumn("reason", F.when(F.coalesce(F.col("id"), F.lit("")) == "", F.lit("no_id")))


def current_shop_tables(changes: DataFrame) -> DataFrame:
    """The current row of every id of every shop table: the change that ran last decides, a delete removes the row."""
    ran = F.struct("executed_at", "seq", "row_index")
    last = F.max_by(F.struct("event_type", "record", "seq", "executed_at"), ran).alias("_last")
    rows = table_images(changes).where(F.col("reason").isNull()).groupBy("table_name", "id").agg(last)
    return rows.where(F.col("_last.event_type") != "DELETE").select("table_name", "id", "_last.record", "_last.seq", "_last.executed_at")


def write_topic_folders(routed: DataFrame, path: str) -> None:
    """Each topic's records as JSON objects of text values, with arrival and seq, one folder per topic."""
    out = routed.select("topic", "seq", "arrival", "row_index", F.to_json("record").alias("value"))
    out.write.mode("overwrite").partitionBy("topic").json(path)
