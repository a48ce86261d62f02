"""The user dimension: newest version per user, and the full version history.

Versions come from user inserts and updates of the shop database; a delete
does not remove a user from the latest table, so sales keep their buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.changes import explode_images, field, shop_rows, table_images, topic_rows

USER_FIELDS = ["login_name", "user_level", "birthday", "gender"]
USER_COLUMNS = ["id", *USER_FIELDS, "seq"]


def user_images(changes: DataFrame) -> DataFrame:
    """User insert/update images with an id: ``seq, row_index, arrival, id`` and profile fields."""
    rows = topic_rows(changes, "user")
    return (rows.select("seq", "row_index", "arrival", field("id").alias("id"), *[field(f).alias(f) for f in USER_FIELDS])
            .where(F.col("id").isNotNull()))


def latest_users(changes: DataFrame) -> DataFrame:
    """One row per user id: the version with the highest seq, the last image within a record."""
    best = F.max(F.struct("seq", "row_index", *USER_FIELDS)).alias("_b")
    return user_images(changes).groupBy("id").agg(best).select("id", *[f"_b.{f}" for f in USER_FIELDS], "_b.seq")


def deleted_users(changes: DataFrame) -> DataFrame:
    """``id`` of every user whose change that ran last is a delete."""
    images = table_images(changes.where(F.col("table_name") == "user_info")).where(F.col("reason").isNull())
    last = F.max_by("event_type", F.struct("executed_at", "seq", "row_index")).alias("last")
    return images.groupBy("id").agg(last).where(F.col("last") == "DELETE").select("id")


def user_history(changes: DataFrame) -> DataFrame:
    """Every version of every user with ``valid_from``/``valid_to`` from the record arrivals."""
    recs = shop_rows(changes).where((F.col("table_name") == "user_info") & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    rows = explode_images(recs.select("seq", "event_type", "arrival", "row_images"))
    versions = (rows.select("seq", "row_index", "event_type", "arrival", field("id").alias("id"),
                            *[field(f).alias(f) for f in USER_FIELDS])
                .where(F.col("id").isNotNull()).dropDuplicates(["seq", "row_index"]))
    w = Window.partitionBy("id").orderBy("seq", "row_index")
    return versions.select(
        "id", F.row_number().over(w).cast("int").alias("version"), "seq", "event_type", *USER_FIELDS,
        F.col("arrival").alias("valid_from"), F.lead("arrival").over(w).alias("valid_to"))
