"""Daily loads into stored tables, and how each load revises the dashboard figures of earlier days.

One load takes the launches and database changes of one UTC arrival day.  It
adds them as a batch to stored tables of active devices, orders, order lines and
sale details.  A stored row counts from the load that brought it to the load that
replaced it, so one reading of the tables gives the figures after each of the loads
since they were last compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import activity, orders as order_ops, sales
from ..session import path_exists
from ..sources import sinks, topics

DAY_SECONDS = 86_400
FIGURES = ["dau", "orders", "order_amount", "sale_lines"]
SCHEMA = "load_date date, day date, dau bigint, orders bigint, order_amount decimal(28,2), sale_lines bigint"
#: Stored tables: key, column that decides between rows of one key, whether its largest value wins, partition column.
TABLES = {"devices": (["log_date", "mid"], "ts", False, ["log_date"]),
          "orders": (["id"], "_seq", True, ["create_date"]),
          "lines": (["order_detail_id"], "seq", True, []),
          "sales": (["order_detail_id", "seq", "_seq"], "order_id", True, ["dt"])}
SCHEMAS = {"devices": "log_date date, mid string, ts bigint, batch_id int",
           "orders": "id string, order_status string, create_time string, user_id string, total_amount decimal(18,2), "
                     "create_date date, _seq bigint, _arrival timestamp, batch_id int",
           "lines": "order_detail_id string, order_id string, sku_id string, sku_name string, order_price string, seq bigint, arrival timestamp, batch_id int",
           "sales": "order_detail_id string, order_id string, order_status string, create_time string, user_id string, sku_id string, "
                    "sku_name string, sku_price decimal(18,2), seq bigint, _seq bigint, dt date, batch_id int"}


def _key_and_order(name: str) -> tuple:
    keys, column, largest, _ = TABLES[name]
    return keys, [F.desc(column) if largest else F.asc(column)]


def arrival_days(*tables: DataFrame) -> list[int]:
    """Days since 1970-01-01 on which rows arrived, in order; rows without an arrival time belong to no load."""
    days = set()
    for table in tables:
        day = F.floor(F.unix_seconds("arrival") / DAY_SECONDS).cast("int").alias("day")
        days |= {r["day"] for r in table.select(day).distinct().collect()}
    return sorted(days - {None})


def load_day(startup_log: DataFrame, changes: DataFrame, root: str, day: int) -> None:
    """Upserts what arrived on ``day`` into the stored tables below ``root``; loading a day again replaces its batch."""
    start, end = (F.timestamp_seconds(F.lit(d * DAY_SECONDS)) for d in (day, day + 1))
    arrived = lambda df: df.where((F.col("arrival") >= start) & (F.col("arrival") < end))
    fed = arrived(changes)
    rows = {"devices": activity.first_launches(topics.launches(arrived(startup_log))),
            "orders": order_ops.resolved_orders(fed),
            "lines": sales.latest_lines(fed).drop("row_index")}
    for name, df in rows.items():
        sinks.write_batch(df, f"{root}/{name}", day, partition_by=TABLES[name][3])
    sinks.write_batch(joined_sales(changes.sparkSession, root, day), f"{root}/sales", day, partition_by=TABLES["sales"][3])


def joined_sales(spark: SparkSession, root: str, day: int) -> DataFrame:
    """Sales whose order or line arrived on ``day``; the other came then or in the last minutes of the day before.

    Each sale keeps the ``seq`` of its line and order (``_seq``), which tell readers
    whether either has been replaced since.
    """
    def recent(name: str, arrival: str) -> DataFrame:
        start = F.timestamp_seconds(F.lit(day * DAY_SECONDS - sales.JOIN_TOLERANCE_S))
        folders = [p for p in (sinks.batch_path(f"{root}/{name}", d) for d in (day - 1, day)) if path_exists(spark, p)]
        rows = spark.read.schema(SCHEMAS[name]).option("basePath", f"{root}/{name}").parquet(*folders)
        return rows.where(F.col(arrival) >= start)

    orders, lines = recent("orders", "_arrival"), recent("lines", "arrival").withColumnRenamed("batch_id", "_line_day")
    seqs = orders.select(F.col("id").alias("order_id"), F.col("_arrival").alias("order_arrival"), "_seq", F.col("batch_id").alias("_order_day")).distinct()
    pairs = sales.join_order_lines(orders, lines).join(seqs, ["order_id", "order_arrival"])
    return pairs.where((F.col("_line_day") == day) | (F.col("_order_day") == day)).select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name", sales.parse_amount("order_price").alias("sku_price"), "seq", "_seq", "dt")


def row_lives(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of a stored table that were ever the preferred one of their key, from load ``since`` until before load ``until`` (null: still)."""
    keys, column, largest, _ = TABLES[name]
    by_load = Window.partitionBy(*keys).orderBy(sinks.BATCH_COLUMN)
    earlier = by_load.rowsBetween(Window.unboundedPreceding, -1)
    best = (F.max if largest else F.min)(column).over(earlier)
    wins = F.col(column) >= best if largest else F.col(column) <= best  # the later load wins ties
    rows = sinks.read_batches(spark, f"{root}/{name}", SCHEMAS[name]).withColumn("_wins", F.coalesce(wins, best.isNull()))
    return rows.where("_wins").withColumn("until", F.lead(sinks.BATCH_COLUMN).over(by_load)).withColumnRenamed(sinks.BATCH_COLUMN, "since").drop("_wins")


def sale_lives(spark: SparkSession, root: str, orders: DataFrame) -> DataFrame:
    """Stored sale details with the loads in which their line and order were the newest of their ids."""
    life = F.struct("since", "until")
    sold, lines = row_lives(spark, root, "sales"), row_lives(spark, root, "lines")
    joined = (sold.select("order_detail_id", "order_id", "seq", "_seq", "dt", life.alias("_sale"))
              .join(lines.select("order_detail_id", "seq", life.alias("_line")), ["order_detail_id", "seq"])
              .join(orders.select(F.col("id").alias("order_id"), "_seq", life.alias("_order")), ["order_id", "_seq"]))
    parts = ("_sale", "_line", "_order")
    common = joined.select("dt", F.greatest(*[f"{p}.since" for p in parts]).alias("since"), F.least(*[f"{p}.until" for p in parts]).alias("until"))
    return common.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def compact_tables(spark: SparkSession, root: str) -> None:
    for name, (*_, partition_by) in TABLES.items():
        sinks.compact(spark, f"{root}/{name}", *_key_and_order(name), partition_by=partition_by)


def stored_figures(spark: SparkSession, root: str, loads: list[int]) -> DataFrame:
    """``load``, ``day`` and the day's figures after each of ``loads`` from the stored tables, for every day that has had any row.

    ``loads`` are the last ones, and the tables have not been compacted since the first of them.
    """
    none = F.lit(0).cast("decimal(18,2)")
    orders = row_lives(spark, root, "orders")
    amount = F.col("total_amount")
    counted = (row_lives(spark, root, "devices").select(F.col("log_date").alias("day"), "since", "until", F.lit("dau").alias("figure"), none.alias("amount"), F.lit(0).alias("paid"))
               .unionByName(orders.select(F.col("create_date").alias("day"), "since", "until", F.lit("orders").alias("figure"), F.coalesce(amount, none).alias("amount"), amount.isNotNull().cast("int").alias("paid")))
               .unionByName(sale_lives(spark, root, orders).select(F.col("dt").alias("day"), "since", "until", F.lit("sale_lines").alias("figure"), none.alias("amount"), F.lit(0).alias("paid"))))
    ends = F.array(F.struct(F.greatest("since", F.lit(loads[0])).alias("load"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("load"), F.lit(-1).alias("sign")))
    changes = counted.where(F.col("until").isNull() | (F.col("until") > loads[0])).select("day", "figure", "amount", "paid", F.inline(ends)).where("load is not null")
    counts = [F.sum(F.when(F.col("figure") == f, F.col("sign"))).alias(f) for f in ("dau", "orders", "sale_lines")]
    sums = changes.groupBy("day", "load").agg(*counts, F.sum(F.col("amount") * F.col("sign")).cast("decimal(28,2)").alias("amount"), F.sum(F.col("paid") * F.col("sign")).alias("paid"))
    grid = sums.select("day").distinct().withColumn("load", F.explode(F.lit(loads)))
    so_far = lambda c: F.sum(c).over(Window.partitionBy("day").orderBy("load"))
    return (grid.join(sums, ["day", "load"], "left")
            .select("load", "day", so_far("dau").alias("dau"), so_far("orders").alias("orders"),
                    F.when(so_far("paid") > 0, so_far("amount")).cast("decimal(28,2)").alias("order_amount"), so_far("sale_lines").alias("sale_lines")))


def revisions(figures: DataFrame, loads: list[int]) -> DataFrame:
    """The (load, day) pairs whose figures differ from those after the load before.

    ``figures`` holds each load's figures under its ``batch_id``; a day that a
    load leaves without rows counts as 0 with no amount.
    """
    grid = figures.select("day").distinct().withColumn("batch_id", F.explode(F.lit(loads)))
    full = grid.join(figures, ["batch_id", "day"], "left").select(
        "batch_id", "day", *[F.col(c) if c == "order_amount" else F.coalesce(c, F.lit(0)).alias(c) for c in FIGURES])
    w = Window.partitionBy("day").orderBy("batch_id")
    before = {c: F.lag(c, 1, None if c == "order_amount" else 0).over(w) for c in FIGURES}
    marked = full.withColumn("changed", ~F.struct(*FIGURES).eqNullSafe(F.struct(*[b.alias(c) for c, b in before.items()])))
    return marked.where("changed").select(F.date_from_unix_date("batch_id").alias("load_date"), "day", *FIGURES)


def daily_figures_restated(startup_log: DataFrame, changes: DataFrame, root: str, compact_every: int = 7) -> DataFrame:
    """Loads every arrival day in order into new tables below ``root`` and returns the revisions of each load."""
    spark = changes.sparkSession
    day_of = F.floor(F.unix_seconds("arrival") / DAY_SECONDS).cast("int")
    log, fed = (sinks.stored_by_day(df.withColumn("_arrival_day", day_of), "_arrival_day", "arrivals") for df in (startup_log, changes))
    loads = arrival_days(log, fed)
    for first in range(0, len(loads), compact_every):
        period = loads[first:first + compact_every]
        for day in period:
            load_day(*(df.where(F.col("_arrival_day") == day) for df in (log, fed)), root, day)
        sinks.write_batch(stored_figures(spark, root, period).coalesce(1), f"{root}/figures", period[-1])
        if len(period) == compact_every:
            compact_tables(spark, root)
    if not loads:
        return spark.createDataFrame([], SCHEMA)
    figures = sinks.read_batches(spark, f"{root}/figures", SCHEMA.replace("load_date date", "load int, batch_id int"))
    return revisions(figures.drop("batch_id").withColumnRenamed("load", "batch_id"), loads)
