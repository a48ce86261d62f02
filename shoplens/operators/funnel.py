"""From looking at an item to buying it, per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def millis_of_text(text: str) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    part = lambda start: F.substring(text, start, 2).cast("bigint")
    days = F.unix_date(F.substring(text, 1, 10).cast("date")).cast("bigint")
    return (((days * 24 + part(12)) * 60 + part(15)) * 60 + part(18)) * 1000


def item_purchase_funnel(actions: DataFrame, sales: DataFrame) -> DataFrame:
    """Accounts that viewed, then carted, then ordered each item.

    Each step is one row per account and item: the first view, the first cart
    from that view on, and the last purchase.  An order counts after a view
    or cart exactly when the last one does.
    """
    key = ["uid", "itemid"]
    of = lambda evid: actions.where((F.col("evid") == evid) & F.col("uid").isNotNull() & F.col("itemid").isNotNull()).select(*key, "ts")
    views = of("clickItem").groupBy(*key).agg(F.min("ts").alias("viewed"))
    carts = (of("addCart").distinct().join(views, key).where(F.col("ts") >= F.col("viewed"))
             .groupBy(*key).agg(F.min("ts").alias("carted")))
    orders = (sales.select(F.col("user_id").alias("uid"), F.col("sku_id").alias("itemid"), millis_of_text("create_time").alias("ts"))
              .groupBy(*key).agg(F.max("ts").alias("ordered")))
    return views.join(carts, key, "left").join(orders, key, "left").groupBy("itemid").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carted"),
        F.count_if(F.col("ordered") >= F.col("viewed")).alias("ordered"),
        F.count_if(F.col("ordered") >= F.col("carted")).alias("ordered_from_cart"))
