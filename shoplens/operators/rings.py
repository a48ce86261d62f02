"""Account rings: connected components of accounts linked by shared coupon-abuse alerts.

Accounts of one alert are linked through the alert itself (a star), never
as all pairs.  Every account starts as its own representative; each round
moves representatives to the smallest representative of their alerts and
re-points the memberships, contracting the graph until each alert has one
representative.  Each round's tables are written as Parquet below the
shared checkpoint folder and read back, which cuts the lineage, lets a lost
executor recompute at most one step, and computes every step once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, shared_root


def _remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder this module wrote during the current run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _jump(labels: DataFrame, node_col: str) -> DataFrame:
    """Pointer jumping: each node takes the smaller of its label and its label's label."""
    hop = labels.select(F.col(node_col).alias("_via"), F.col("label").alias("_hop"))
    return labels.join(hop, labels["label"] == hop["_via"], "left").select(
        node_col, F.least("label", F.coalesce("_hop", "label")).alias("label"))


def connected_labels(members: DataFrame, group_col: str, node_col: str, work: str | None = None) -> DataFrame:
    """``node, label``: label is the smallest node id of the node's component.

    ``members`` lists (group, node) memberships; nodes sharing a group are
    linked.  Each round every representative moves to the smallest
    representative of its groups (then one pointer jump), memberships are
    re-pointed to the new representatives and de-duplicated, so the graph
    contracts round by round.  Intermediate tables go to ``work`` (default: a
    fresh folder below ``spark.checkpoint.dir``); superseded steps are removed.
    """
    spark = members.sparkSession
    work = work or f"{shared_root(spark)}/components-{uuid.uuid4().hex[:12]}"
    edges_path = f"{work}/edges-0"
    members.select(group_col, node_col).distinct().write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    labels_path = f"{work}/labels-0"
    edges.select(node_col).distinct().withColumn("label", F.col(node_col)).write.mode("overwrite").parquet(labels_path)
    labels = spark.read.parquet(labels_path)
    step = 0
    while True:
        group_min = edges.groupBy(group_col).agg(F.min(node_col).alias("label"))
        parent = edges.join(group_min, group_col).groupBy(node_col).agg(F.min("label").alias("label"))
        parent = _jump(parent, node_col).select(node_col, "label", (F.col("label") != F.col(node_col)).alias("_moved"))
        step += 1
        parent_path = f"{work}/parent-{step}"
        parent.write.mode("overwrite").parquet(parent_path)
        parent = spark.read.parquet(parent_path)
        if parent.where("_moved").limit(1).count() == 0:
            return labels
        moves = parent.where("_moved").select(F.col(node_col).alias("_from"), F.col("label").alias("_to"))
        new_labels = (labels.join(moves, labels["label"] == moves["_from"], "left")
                      .select(node_col, F.coalesce("_to", "label").alias("label")))
        new_edges = (edges.join(moves, edges[node_col] == moves["_from"], "left")
                     .select(group_col, F.coalesce("_to", node_col).alias(node_col)).distinct())
        for name, df in (("labels", new_labels), ("edges", new_edges)):
            df.write.mode("overwrite").parquet(f"{work}/{name}-{step}")
        for old in (f"{work}/labels-{step - 1}", f"{work}/edges-{step - 1}", parent_path):
            _remove(spark, old)
        labels = spark.read.parquet(f"{work}/labels-{step}")
        edges = spark.read.parquet(f"{work}/edges-{step}")


def coupon_account_rings(alerts: DataFrame) -> DataFrame:
    """``uid, ring_id, ring_size`` for every account named in an alert."""
    members = alerts.select("alert_id", F.explode("uids").alias("uid"))
    labels = connected_labels(members, "alert_id", "uid")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_size"))
    return labels.join(sizes, "label").select("uid", F.col("label").alias("ring_id"), F.col("ring_size").cast("bigint"))


def coupon_ring_orders(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts, alerts, devices and orders of each ring.

    The narrow alerts are stored first, as both the rings and the figures read
    them.  Orders are summed per buyer before they meet the rings.
    """
    spark = alerts.sparkSession
    path = new_work_dir(spark, "ring-alerts")
    alerts.select("alert_id", "mid", "uids").write.parquet(path)
    alerts = spark.read.parquet(path)
    rings = coupon_account_rings(alerts).select("uid", "ring_id")
    flagged = (alerts.select("mid", F.element_at("uids", 1).alias("uid")).join(rings, "uid")
               .groupBy("ring_id").agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("mid").alias("devices")))
    bought = orders.groupBy(F.col("user_id").alias("uid")).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    totals = rings.join(bought, "uid", "left").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("order_amount"))
    return totals.join(flagged, "ring_id").select("ring_id", "accounts", "alerts", "devices", "buyers", "orders", "order_amount")
