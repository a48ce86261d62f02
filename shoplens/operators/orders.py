"""Cleaned orders from order-insert row images, and the order amount figures.

Per order id the image with the highest ``seq`` wins, then the highest
position in its record.  The choice is a grouped maximum over a struct led
by ``(seq, row_index)``: replayed records do not change it, so routing runs
without a de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_datetime_text, mask_phone, parse_amount
from ..sources.changes import field, topic_rows
from .activity import date_spine, hourly_comparison

ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]

NO_ID, BAD_CREATE_TIME = "no_id", "bad_create_time"


def order_images(changes: DataFrame) -> DataFrame:
    """Order-insert images with ``seq, row_index, arrival``, text fields and ``reason`` (null when usable)."""
    rows = topic_rows(changes, "order")
    img = rows.select("seq", "row_index", "arrival", *[field(f).alias(f) for f in ORDER_FIELDS])
    reason = (F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit(NO_ID))
              .when(~is_datetime_text("create_time"), F.lit(BAD_CREATE_TIME)))
    return img.withColumn("reason", reason)


def clean_order_columns(won: DataFrame) -> DataFrame:
    """Cleans winning order images (``id``, text fields, ``seq``, ``arrival``) into order rows."""
    ct = F.col("create_time")
    cols = []
    for f in ORDER_FIELDS:
        if f == "consignee_tel":
            cols.append(mask_phone(f).alias(f))
        elif f == "total_amount":
            cols.append(parse_amount(f).alias(f))
        else:
            cols.append(F.col(f))
    cols += [F.to_date(F.substring(ct, 1, 10)).alias("create_date"), F.substring(ct, 12, 2).alias("create_hour"),
             F.col("seq").alias("_seq"), F.col("arrival").alias("_arrival")]
    return won.select(*cols)


def resolved_orders(changes: DataFrame) -> DataFrame:
    """One cleaned row per order id plus ``_seq`` and ``_arrival`` of the winning image."""
    ok = order_images(changes).where(F.col("reason").isNull())
    others = [f for f in ORDER_FIELDS if f != "id"]
    best = F.max(F.struct("seq", "row_index", "arrival", *others)).alias("_b")
    return clean_order_columns(ok.groupBy("id").agg(best).select("id", "_b.*"))


def clean_orders(changes: DataFrame) -> DataFrame:
    return resolved_orders(changes).select(*ORDER_COLUMNS)


def order_rejects(changes: DataFrame) -> DataFrame:
    return order_images(changes).where(F.col("reason").isNotNull()).select("seq", "row_index", "id", "reason")


def amount_hour_sums(orders: DataFrame) -> DataFrame:
    """``create_date, hour, n``: summed amount per creation hour (null amounts ignored)."""
    return (orders.where(F.col("total_amount").isNotNull())
            .groupBy("create_date", F.col("create_hour").alias("hour"))
            .agg(F.sum("total_amount").alias("n")))


def order_amount_hourly_comparison(orders: DataFrame, day: str) -> DataFrame:
    return hourly_comparison(amount_hour_sums(orders), "create_date", day, "decimal(28,2)")


def order_amount_hourly_all_days(orders: DataFrame) -> DataFrame:
    sums = amount_hour_sums(orders)
    spine = date_spine(orders, "create_date", "create_date")
    grid = spine.select("create_date", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)),
                                                             lambda h: F.lpad(h.cast("string"), 2, "0"))).alias("hour"))
    zero = F.lit(0).cast("decimal(28,2)")
    today = sums.select("create_date", "hour", F.col("n").alias("today"))
    yesterday = sums.select(F.date_add("create_date", 1).alias("create_date"), "hour", F.col("n").alias("yesterday"))
    return (grid.join(today, ["create_date", "hour"], "left").join(yesterday, ["create_date", "hour"], "left")
            .select("create_date", "hour",
                    F.coalesce(F.col("today").cast("decimal(28,2)"), zero).alias("today"),
                    F.coalesce(F.col("yesterday").cast("decimal(28,2)"), zero).alias("yesterday")))


def order_amount_by_day(orders: DataFrame) -> DataFrame:
    """``create_date, orders, order_amount`` (null when no order of the day has an amount)."""
    return orders.groupBy("create_date").agg(F.count(F.lit(1)).alias("orders"),
                                             F.sum("total_amount").cast("decimal(28,2)").alias("order_amount"))


def order_amount_daily_series(orders: DataFrame) -> DataFrame:
    per_day = order_amount_by_day(orders)
    spine = date_spine(per_day, "create_date", "create_date")
    prev = per_day.select(F.date_add("create_date", 1).alias("create_date"), F.col("order_amount").alias("previous_amount"))
    return (spine.join(per_day, "create_date", "left").join(prev, "create_date", "left")
            .select("create_date", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "order_amount", "previous_amount"))


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Orders and amount per creation day and order status (null amounts ignored; null when none)."""
    return orders.groupBy("create_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(28,2)").alias("order_amount"))
