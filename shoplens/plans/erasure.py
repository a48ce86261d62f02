"""Erasing users who left the shop from stored tables.

Figures must not change when somebody leaves, so rows stay and only lose what
names the person.  A day (or the user table) is rewritten only where it names
such a user.  Its rows are written aside first and then take the place of the old
files, so no readable copy with names is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources import sinks


@dataclass(frozen=True)
class Personal:
    """Where a table names people: the user's id, the day that splits the table, and what else goes with the name."""

    user: str
    day: str | None
    details: tuple[str, ...] = ()


TABLES = {
    "launches": Personal("uid", "log_date"),
    "active_devices": Personal("uid", "log_date"),
    "events": Personal("uid", "log_date"),
    "orders": Personal("user_id", "create_date", ("consignee", "consignee_tel", "delivery_address", "order_comment")),
    "sales": Personal("user_id", "dt"),
    "users": Personal("id", None),
}
REPORTED = ["launches", "events", "orders", "sales"]


class PersonalTables:
    """Tables that name users, stored in a new folder of their own from which users can be erased."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark, self.root = spark, new_work_dir(spark, "personal-tables")
        self._schemas = {name: df.schema for name, df in tables.items()}
        for name, df in tables.items():
            day = TABLES[name].day
            writer = df.write if day is None else df.hint("rebalance", day).write.partitionBy(day)
            writer.parquet(f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        schema = self._schemas[name]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").select(*schema.names)

    def _mentions(self, users: DataFrame) -> DataFrame:
        """How many rows name each of ``users``, per table and day."""
        found = None
        for name in self._schemas:
            where = TABLES[name]
            day = F.lit(None) if where.day is None else F.col(where.day)
            rows = self.read(name).select(F.col(where.user).alias("id"), day.cast("date").alias("day")).join(users, "id", "left_semi")
            rows = rows.groupBy("id", "day").agg(F.count("*").alias("n"))
            rows = rows.select(F.lit(name).alias("table"), "*")
            found = rows if found is None else found.unionByName(rows)
        return found

    def erase(self, users: DataFrame) -> DataFrame:
        """Removes every name of ``users`` (``id``, each once) and reports how many rows named them before."""
        report = new_work_dir(self.spark, "erased-users")
        users.select("id").write.parquet(f"{report}/leaving")
        users = self.spark.read.schema("id string").parquet(f"{report}/leaving")
        self._mentions(users).write.parquet(f"{report}/mentions")
        mentions = self.spark.read.schema("table string, id string, day date, n bigint").parquet(f"{report}/mentions")
        touched: dict[str, list] = {}
        for r in mentions.select("table", "day").distinct().collect():  # as many as the tables have days
            touched.setdefault(r["table"], []).append(r["day"])
        for name, days in touched.items():
            self._rewrite(name, days, users, f"{report}/cleaned/{name}")
        counts = mentions.groupBy("id").agg(*[F.sum(F.when(F.col("table") == t, F.col("n"))).alias(t) for t in REPORTED])
        return users.join(counts, "id", "left").select("id", *[F.coalesce(t, F.lit(0)).cast("bigint").alias(t) for t in REPORTED])

    def _rewrite(self, name: str, days: list, users: DataFrame, aside: str) -> None:
        """Puts rows without the names of ``users`` in place of those of ``days``."""
        where, path = TABLES[name], f"{self.root}/{name}"
        rows = self.read(name)
        if where.day is None:
            rows.join(users, rows[where.user] == users["id"], "left_anti").write.parquet(aside)
            self.spark.read.schema(self._schemas[name]).parquet(aside).write.mode("overwrite").parquet(path)
            return
        of_days = F.col(where.day).isin([d for d in days if d is not None])
        rows = rows.where(of_days | F.col(where.day).isNull() if None in days else of_days)
        marked = rows.join(users.select(F.col("id").alias("_gone")), F.col(where.user) == F.col("_gone"), "left")
        hidden = {where.user, *where.details}
        marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in hidden else F.col(c) for c in rows.columns]).write.parquet(aside)
        cleaned = self.spark.read.schema(self._schemas[name]).parquet(aside)
        sinks.overwrite_partitions(cleaned.hint("rebalance", where.day), path, [where.day])
