"""Sale detail: order lines joined to their order within 600 s of arrival and to the buyer.

Lines and orders are each resolved to one row per id (highest seq, then
last in record) and joined on the order id; the arrival tolerance is a
filter on top of that equi-join, so Spark plans a sort-merge (or, when AQE
measures one side small enough, a broadcast) join with no range join.
The buyer is a left lookup into the latest user table; an unknown buyer
keeps the row with null gender and level and age 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import date_of_text, is_datetime_text, parse_amount
from ..functions.timeparts import epoch_millis, millis_to_timestamp, bucket_start_millis, seconds_between
from ..sources.changes import field, topic_rows, routed_rows
from .orders import ORDER_FIELDS, clean_order_columns, resolved_orders
from .users import USER_FIELDS

SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "user_gender",
                "user_age", "user_level", "sku_price", "sku_name", "dt"]
DEFAULT_AS_OF = "2025-03-17"
JOIN_TOLERANCE_S = 600


def line_images(changes: DataFrame, dedupe: bool = False) -> DataFrame:
    rows = topic_rows(changes, "order_detail", dedupe=dedupe)
    return (rows.select("seq", "row_index", "arrival", field("id").alias("id"), field("order_id").alias("order_id"),
                        field("sku_id").alias("sku_id"), field("sku_name").alias("sku_name"),
                        field("order_price").alias("order_price"))
            .where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("order_id").isNotNull() & (F.col("order_id") != "")))


def latest_lines(changes: DataFrame) -> DataFrame:
    """One row per line id: highest seq, then last in its record, with that record's arrival."""
    best = F.max(F.struct("seq", "row_index", "arrival", "order_id", "sku_id", "sku_name", "order_price")).alias("_b")
    return line_images(changes).groupBy("id").agg(best).select(F.col("id").alias("order_detail_id"), "_b.*")


def join_order_lines(orders: DataFrame, lines: DataFrame, tolerance_s: int | None = JOIN_TOLERANCE_S) -> DataFrame:
    """Lines with their order's columns; within ``tolerance_s`` of arrival (inclusive), or any gap when None."""
    o = orders.select(F.col("id").alias("order_id"), "order_status", "create_time", "user_id",
                      F.col("create_date").alias("dt"), F.col("_arrival").alias("order_arrival"))
    joined = lines.join(o, "order_id")
    if tolerance_s is not None:
        gap = F.abs(F.unix_micros("arrival") - F.unix_micros("order_arrival"))
        joined = joined.where(gap <= tolerance_s * 1_000_000)
    return joined


def age_years(birthday, as_of) -> F.Column:
    """Whole 365-day periods from birthday to as_of (0 in the year before it); null when birthday is not a valid date."""
    b = date_of_text(birthday)
    return (F.datediff(as_of, b) / 365).cast("int")


def enrich_buyers(sales: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF, unknown_age: int | None = 0) -> DataFrame:
    """Left lookup of gender, level and age; an unknown buyer gets null gender/level and ``unknown_age``."""
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                     F.col("user_level"), "birthday", F.lit(True).alias("_known"))
    out = sales.join(u, "user_id", "left")
    age = F.when(F.col("_known"), age_years("birthday", F.to_date(F.lit(as_of)))).otherwise(F.lit(unknown_age).cast("int"))
    return out.withColumn("user_age", age)


def project_sale_detail(df: DataFrame) -> DataFrame:
    return df.select("order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "user_gender",
                     "user_age", "user_level", parse_amount("order_price").alias("sku_price"), "sku_name", "dt")


def resolved_change_rows(changes: DataFrame) -> DataFrame:
    """Newest usable row image per (topic, id) for orders, order lines and users, in one aggregation.

    Usable means: orders with a non-empty id and a valid create_time, lines
    with non-empty id and order_id, users with an id.  The winner is the
    highest (seq, row_index).  Sale detail derives all three inputs from this
    one result, so the change feed is scanned and shuffled once.
    """
    rows = routed_rows(changes, dedupe=False)
    topic, rid = F.col("topic"), field("id")
    non_empty = rid.isNotNull() & (rid != "")
    usable = (F.when(topic == "order", non_empty & is_datetime_text(field("create_time")))
              .when(topic == "order_detail", non_empty & field("order_id").isNotNull() & (field("order_id") != ""))
              .otherwise(rid.isNotNull()))
    best = F.max_by(F.struct("seq", "row_index", "arrival", "record"), F.struct("seq", "row_index")).alias("_b")
    return rows.where(usable).groupBy("topic", rid.alias("id")).agg(best).select("topic", "id", "_b.*")


def _fields(resolved: DataFrame, topic: str, names: list[str]) -> DataFrame:
    return resolved.where(F.col("_topic") == topic).select("id", "seq", "row_index", "arrival", *[field(n).alias(n) for n in names])


def sale_detail(changes: DataFrame, as_of: str = DEFAULT_AS_OF, tolerance_s: int | None = JOIN_TOLERANCE_S) -> DataFrame:
    # The topic is re-emitted by a generator so each side's topic filter stays
    # above it: the three sides then share one aggregation and its shuffle.
    resolved = resolved_change_rows(changes).select("*", F.explode(F.array("topic")).alias("_topic"))
    orders = clean_order_columns(_fields(resolved, "order", [f for f in ORDER_FIELDS if f != "id"]))
    lines = _fields(resolved, "order_detail", ["order_id", "sku_id", "sku_name", "order_price"]).withColumnRenamed(
        "id", "order_detail_id")
    users = _fields(resolved, "user", USER_FIELDS)
    joined = join_order_lines(orders, lines, tolerance_s)
    return project_sale_detail(enrich_buyers(joined, users, as_of))


def sale_detail_table(changes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return sale_detail(changes, as_of, JOIN_TOLERANCE_S)


def sale_detail_plain_join(changes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return sale_detail(changes, as_of, None)


def unjoined_order_lines(changes: DataFrame, tolerance_s: int = JOIN_TOLERANCE_S) -> DataFrame:
    """Lines without a sale-detail row: 'no_order' or 'outside_window' with the arrival gap."""
    lines = latest_lines(changes)
    orders = resolved_orders(changes).select(F.col("id").alias("order_id"), F.col("_arrival").alias("order_arrival"))
    j = lines.join(orders, "order_id", "left")
    gap = seconds_between("arrival", "order_arrival")
    j = j.withColumn("gap_seconds", gap)
    missing = j.where(F.col("order_arrival").isNull() | (F.abs(F.col("gap_seconds")) > tolerance_s))
    return missing.select("order_detail_id", "order_id",
                          F.when(F.col("order_arrival").isNull(), F.lit("no_order")).otherwise(F.lit("outside_window")).alias("reason"),
                          F.col("gap_seconds").cast("double"))


def orders_without_lines(changes: DataFrame) -> DataFrame:
    """Cleaned orders whose id is the order_id of no order-line insert anywhere in the feed."""
    lines = topic_rows(changes, "order_detail").select(field("order_id").alias("id")).where(F.col("id").isNotNull())
    orders = resolved_orders(changes)
    return orders.join(lines, "id", "left_anti").select("id", "user_id", "create_date", "total_amount")


def pair_orders_per_batch(changes: DataFrame, batch_s: int = 5) -> DataFrame:
    """Per arrival batch: order-line pairs, orders without a line and lines without an order in the batch."""
    ms = batch_s * 1000
    rows = routed_rows(changes, dedupe=True)
    o = (rows.where(F.col("topic") == "order").select(F.col("arrival"), field("id").alias("k"))
         .where(F.col("k").isNotNull() & (F.col("k") != ""))
         .select(bucket_start_millis(epoch_millis("arrival"), ms).alias("b"), "k", F.lit(1).alias("o")))
    l = (rows.where(F.col("topic") == "order_detail")
         .select("arrival", field("id").alias("lid"), field("order_id").alias("k"))
         .where(F.col("lid").isNotNull() & (F.col("lid") != "") & F.col("k").isNotNull() & (F.col("k") != ""))
         .select(bucket_start_millis(epoch_millis("arrival"), ms).alias("b"), "k", F.lit(1).alias("l")))
    j = o.join(l, ["b", "k"], "full_outer")
    return (j.groupBy("b").agg(F.count_if(F.col("o").isNotNull() & F.col("l").isNotNull()).alias("matched_pairs"),
                               F.count_if(F.col("l").isNull()).alias("order_only"),
                               F.count_if(F.col("o").isNull()).alias("line_only"))
            .select(millis_to_timestamp("b").alias("batch_start"), *[F.col(c).cast("bigint") for c in ("matched_pairs", "order_only", "line_only")]))
