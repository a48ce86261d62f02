"""Formats conversations from trees of replies.

A message may have several replies, so a conversation is a path from a root to a
leaf.  Paths are put together by self-joins that double their length each time.
Branches rank by score, and the best paths of each tree become conversations in
one template with marked turns.  Control strings inside a message are escaped, so
a message can neither open nor close a turn, and the text can be read back.

All of it is column expressions and joins, evaluated inside Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shared import stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double backslashes and break up ``<|``, with which every control string begins."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def replies_in_turn(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees with one branch.

    Rows of equal turn follow by role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("node_id"), "role", "text",
                       F.lit(0.0).alias("score")).withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1))


def paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Root-to-leaf paths: ``tree_id``, ``leaf``, ``path`` (node ids), ``rank`` in the tree.

    At each fork the branch with the higher score comes first, then the smaller
    id; ``best`` keeps that many paths a tree (None: all).  A message whose parent
    is missing is a root.  Messages in a circle hang on no root and have no path.
    """
    nodes = messages.where("tree_id is not null and node_id is not null").groupBy("tree_id", "node_id").agg(
        F.max(F.struct(F.coalesce("score", F.lit(0.0)).alias("score"), "parent_id")).alias("m"))
    nodes = nodes.select("tree_id", "node_id", F.col("m.parent_id").alias("parent_id"), F.struct((-F.col("m.score")).alias("cost"), F.col("node_id").alias("node")).alias("step"))
    parents = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    leaves = nodes.select("tree_id", F.col("parent_id").alias("node_id")).distinct().withColumn("replied", F.lit(True))
    reach = stored(nodes.join(parents, ["tree_id", "parent_id"], "left").join(leaves, ["tree_id", "node_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.array("step").alias("steps"), F.col("replied").isNull().alias("leaf")), "replies")
    done, waiting, before = [reach.where("up is null")], reach.where("up is not null"), None
    while (left := waiting.count()) and left != before:  # only unfinished paths are joined again
        before = left
        above = reduce(DataFrame.unionAll, [*done, waiting]).select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("higher"), F.col("steps").alias("first"))
        longer = stored(waiting.join(above, ["tree_id", "up"]).select(
            "tree_id", "node_id", F.col("higher").alias("up"), F.concat("first", "steps").alias("steps"), "leaf"), "replies")
        done, waiting = [*done, longer.where("up is null")], longer.where("up is not null")
    whole = reduce(DataFrame.unionAll, done).where("leaf")
    ranked = whole.withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy("steps")))
    ranked = ranked if best is None else ranked.where(F.col("rank") <= best)
    return ranked.select("tree_id", F.col("node_id").alias("leaf"), F.col("steps.node").alias("path"), "rank")


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation per chosen path: ``tree_id``, ``leaf``, ``rank``, ``n_turns``, ``formatted``, ``loss_spans``.

    ``loss_spans`` mark, in code points from 1, the assistant's messages, from
    which a model learns.  A null role or text counts as empty.  Of repeated node
    ids in a tree, all messages are kept, in the order of role and text.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = messages.select("tree_id", "node_id", text("role").alias("role"), text("text").alias("text"))
    chosen = paths(messages, best).select("tree_id", "leaf", "rank", F.posexplode("path").alias("place", "node_id"))
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    lines = (chosen.join(turns, ["tree_id", "node_id"]).withColumn("head", head).withColumn("body", escape(F.col("text")))
             .withColumn("line", F.concat("head", "body", F.lit(END + "\n"))))
    so_far = Window.partitionBy("tree_id", "leaf").orderBy("place", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = lines.withColumn("end", F.sum(F.length("line")).over(so_far)).withColumn("number", F.count("*").over(so_far))
    span = F.struct((F.col("end") - F.length("line") + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("length"))
    learnt = F.when(F.col("role") == LEARNT_ROLE, span)
    return placed.groupBy("tree_id", "leaf", "rank").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("number", "line"))).alias("lines"), F.sort_array(F.collect_list(learnt)).alias("loss_spans")
    ).select("tree_id", "leaf", "rank", "n_turns", F.concat_ws("", "lines.line").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation as an array of ``role`` and ``text``."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), F.lit(2), F.size(F.split(formatted, r"<\|im_start\|>")) - 1)
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.replace(role(p), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - 1 - len(END) - 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats plain conversations and reads them back: turns, text under the loss mask, and lengths, as digests."""
    done = format_conversations(replies_in_turn(conversations))
    turns = F.concat_ws("", F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learnt = F.concat_ws("", F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"], s["length"]))))
    return done.select(F.col("tree_id").alias("conv_id"), F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
