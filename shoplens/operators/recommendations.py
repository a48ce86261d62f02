"""Items suggested to accounts by what accounts with similar taste are interested in.

A factor model gives accounts and items a place in a space of tastes, and accounts
close to each other form a taste group.  Suggestions are first looked up (the most
wanted items of the group and of the whole shop, as far down as an account needs to
find enough that are new to it) and then ranked by the model.  So an account never
meets the whole catalogue, and the work grows with the interests on record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .ranking import with_positions

INTERESTS = ("clickItem", "addCart", "addFavor")
SUGGESTIONS = 10
#: New items looked up for each account in each list, of which the model chooses.
CHOICE = 50
RANK, ROUNDS, SEED = 16, 8, 11
#: A taste group has about this many accounts, but there are at most ``MOST_GROUPS``.
GROUP_ACCOUNTS, MOST_GROUPS = 50, 256
WHOLE_SHOP = -1


def item_interests(actions: DataFrame, sales: DataFrame) -> DataFrame:
    """``uid``, ``itemid`` and in how many ways (view, cart, favourite, purchase) the account showed interest."""
    shown = actions.where(F.col("evid").isin(*INTERESTS)).select("uid", "itemid", "evid")
    bought = sales.select(F.col("user_id").alias("uid"), F.col("sku_id").alias("itemid"), F.lit("order").alias("evid"))
    every = shown.unionByName(bought).where(F.col("uid").isNotNull() & F.col("itemid").isNotNull())
    way = F.coalesce(*(F.when(F.col("evid") == name, F.lit(1 << i)) for i, name in enumerate((*INTERESTS, "order"))))
    return every.groupBy("uid", "itemid").agg(F.bit_count(F.bit_or(way)).alias("ways"))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(df: DataFrame, key: str, number: str) -> DataFrame:
    """The different values of ``key`` with consecutive numbers."""
    return with_positions(df.select(key).distinct(), [F.col(key)], number).withColumn(number, F.col(number).cast("int"))


def _unit(vector: str) -> Column:
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))
    return F.transform(vector, lambda x: F.when(length > 0, x / length).otherwise(F.lit(0.0)))


def _product(a: str, b: str, size: int) -> Column:
    """Inner product of two vectors of ``size`` floats, written out so that Spark compiles it."""
    return reduce(Column.__add__, (F.col(a)[i].cast("double") * F.col(b)[i] for i in range(size)), F.lit(0.0))


def _taste_groups(accounts: DataFrame) -> DataFrame:
    """``accounts`` (with ``taste``) and the number of their ``taste_group``."""
    groups = min(MOST_GROUPS, accounts.count() // GROUP_ACCOUNTS)
    if groups < 2:
        return accounts.withColumn("taste_group", F.lit(0))
    placed = accounts.withColumn("_at", array_to_vector(_unit("taste")))
    model = KMeans(k=groups, featuresCol="_at", predictionCol="taste_group", seed=SEED).fit(placed)
    return model.transform(placed).drop("_at")


def _wanted_items(interests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Items of every taste group and of the whole shop by ``place``: how many accounts want them, most first."""
    by_group = interests.join(accounts.select("account", "taste_group"), "account").groupBy("taste_group", "item").agg(F.count("*").alias("n"))
    by_group = _stored(by_group, "wanted-items")
    whole = by_group.groupBy("item").agg(F.sum("n").alias("n")).select(F.lit(WHOLE_SHOP).alias("taste_group"), "item", "n")
    listed = _stored(with_positions(by_group.unionByName(whole), [F.asc("taste_group"), F.desc("n"), F.asc("item")], "at"), "wanted-lists")
    first = listed.groupBy("taste_group").agg(F.min("at").alias("first"))  # at most MOST_GROUPS + 1 rows
    return listed.join(F.broadcast(first), "taste_group").select("taste_group", "item", (F.col("at") - F.col("first")).cast("int").alias("place"))


def item_recommendations(interests: DataFrame, suggestions: int = SUGGESTIONS) -> DataFrame:
    """The best ``suggestions`` items for every account in ``interests``: ``uid``, ``rank``, ``itemid``, ``score``.

    Only items that are new to the account are suggested; there are fewer only where
    fewer exist.  ``interests`` has one row per ``uid`` and ``itemid``, with ``ways``.
    """
    interests = _stored(interests, "interests")
    if interests.isEmpty():
        return interests.select("uid", F.lit(0).alias("rank"), "itemid", F.lit(0.0).alias("score"))
    uids, items = _numbered(interests, "uid", "account"), _numbered(interests, "itemid", "item")
    numbered = _stored(interests.join(uids, "uid").join(items, "itemid").select("account", "item", F.col("ways").cast("float").alias("ways")), "numbered-interests")
    model = ALS(rank=RANK, maxIter=ROUNDS, implicitPrefs=True, alpha=10.0, regParam=0.05, userCol="account", itemCol="item", ratingCol="ways", seed=SEED).fit(numbered)
    tastes = _stored(model.userFactors.select(F.col("id").alias("account"), F.col("features").alias("taste")), "tastes")
    accounts = _stored(_taste_groups(tastes), "taste-groups")

    known = numbered.groupBy("account").agg(F.count("*").cast("int").alias("known"))
    lists = F.explode(F.array("taste_group", F.lit(WHOLE_SHOP)))
    places = F.explode(F.sequence(F.lit(0), F.col("known") + max(CHOICE, suggestions) - 1))
    asked = accounts.join(known, "account").select("account", "known", lists.alias("taste_group")).select("account", "taste_group", places.alias("place"))
    found = asked.join(_wanted_items(numbered, accounts), ["taste_group", "place"]).select("account", "item").distinct()
    new = found.join(numbered, ["account", "item"], "left_anti")

    qualities = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("quality"))
    fit = _product("taste", "quality", RANK)
    scored = new.join(accounts.select("account", "taste"), "account").join(qualities, "item").select("account", "item", fit.alias("score"))
    best = Window.partitionBy("account").orderBy(F.desc("score"), F.asc("item"))
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= suggestions)
    return top.join(uids, "account").join(items, "item").select("uid", "rank", "itemid", "score")
