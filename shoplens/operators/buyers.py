"""Orders by what is known about their buyers: channel, value and group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparts import MS_PER_DAY
from ..sources import sinks
from .as_of import join_as_of
from .ranking import with_running_total
from .sales import DEFAULT_AS_OF, enrich_buyers
from .search import age_band

DIMENSIONS = ["create_date", "province_id", "user_gender", "age_band"]
AMOUNT = "decimal(28,2)"


def credited_orders(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Orders with ``launch``, their buyer's last app launch at or before the order, or null."""
    clock = [F.substring("create_time", at, 2).cast("int") * ms for at, ms in ((12, 3_600_000), (15, 60_000), (18, 1000))]
    placed = orders.select("id", "user_id", "create_date", "total_amount", (F.unix_date("create_date").cast("long") * MS_PER_DAY + clock[0] + clock[1] + clock[2]).alias("at"))
    opened = launches.where("uid is not null").select(F.col("uid").alias("user_id"), F.col("ts").alias("at"), "ts", "seq", "ch")
    return join_as_of(placed, opened, "user_id", "at", ["ts", "seq"], "launch")


def orders_by_channel(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Orders, buyers and amount per day and channel of the credited launch; the credited orders are stored by day first."""
    credited = sinks.stored_by_day(credited_orders(orders, launches), "create_date", "credited-orders")
    return credited.groupBy("create_date", F.col("launch.ch").alias("ch")).agg(
        F.count("*").alias("orders"), F.count("launch").alias("credited"), F.count_distinct("user_id").alias("buyers"), F.sum("total_amount").cast(AMOUNT).alias("order_amount"))


def buyer_value_scores(orders: DataFrame) -> DataFrame:
    """Buyers rated from 1 to 5 by their last order, number of orders and amount.

    A score is 1 plus the full fifths of all buyers with a strictly lower value.
    The four values at which it rises are looked up once for each measure.
    """
    buyers = orders.where(F.coalesce(F.col("user_id") != "", F.lit(False))).groupBy("user_id").agg(
        F.max("create_date").alias("last_order"), F.count("*").alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"))
    scores = []
    for measure, name in (("last_order", "recency_score"), ("orders", "frequency_score"), ("order_amount", "amount_score")):
        values = with_running_total(buyers.groupBy(measure).agg(F.count("*").alias("n")), measure, "n")
        total = values.agg(F.max("total")).first()[0] or 0
        lower = F.col("total") - F.col("n")
        steps = values.agg(*[F.min(F.when(5 * lower >= fifth * total, F.col(measure))).alias(f"s{fifth}") for fifth in range(1, 5)]).first()
        score = F.lit(1)
        for step in steps:
            if step is not None:
                score = score + (F.col(measure) >= F.lit(step)).cast("int")
        scores.append(score.alias(name))
    return buyers.select("*", *scores)


def sales_drilldown(orders: DataFrame, users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders, buyers and amount for every combination of day, province, gender and age band, with all subtotals.

    Orders are first added up per buyer, so the sixteen-fold expansion works on fewer rows.
    """
    known = enrich_buyers(orders.select("user_id", "create_date", "province_id", "total_amount"), users, as_of).withColumn("age_band", age_band(F.col("user_age")))
    per_buyer = known.groupBy(*DIMENSIONS, "user_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    cube = per_buyer.cube(*DIMENSIONS).agg(F.grouping_id().alias("left_out"), F.sum("n").alias("orders"), F.count_distinct("user_id").alias("buyers"),
                                           F.sum("amount").cast(AMOUNT).alias("order_amount"))
    names = [F.when(F.col("left_out").bitwiseAND(F.lit(8 >> i)) == 0, F.lit(d)) for i, d in enumerate(DIMENSIONS)]
    return cube.select(F.concat_ws(",", *names).alias("dimensions"), *DIMENSIONS, "orders", "buyers", "order_amount")
