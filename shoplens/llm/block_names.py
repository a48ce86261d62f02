"""Exact de-duplication by naming blocks of text with integers.

Every text is cut into blocks of a fixed size.  Equal blocks are brought
together by their whole content and share one integer name, the smallest block
number among them.  Pairs of adjacent names are then named in the same way,
level by level, until each text has a single name.  Two texts get the same name
at the same level exactly when they are equal: no step relies on a digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import stored, texts_of
from shoplens.llm.words import slices

BLOCK_BYTES = 4096


def _blocks(size: int):
    """Cut texts into numbered blocks; a text is known by the number of its first block."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                raw, out = data.tobytes().lower(), ([], [], [], [], [], [], [])
                for doc_id, tag, lo, hi in zip(rows.column("doc_id").to_pylist(), rows.column("text_hash").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    text, first = raw[lo:hi], number
                    digest = hashlib.sha256(text).hexdigest()
                    count = max(1, -(-len(text) // size))
                    for pos in range(count):
                        for column, value in zip(out, (first, pos, count, doc_id, tag, digest, text[pos * size:(pos + 1) * size])):
                            column.append(value)
                    number += count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                    ["row", "pos", "blocks", "doc_id", "text_hash", "text_sha256", "block"])
    return cut


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the identity of its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are compared after lower-casing A to Z; null counts as empty.  Returns
    ``row`` (a number of this run), ``doc_id``, ``text_hash``, ``text_sha256`` and the identity
    (``level``, ``name``).
    """
    blocks = texts_of(docs).mapInArrow(
        _blocks(block_bytes), "row long, pos long, blocks long, doc_id long, text_hash long, text_sha256 string, block binary")
    names = blocks.groupBy("block").agg(F.min(F.col("row") + F.col("pos")).alias("name"))
    first = stored(blocks.join(names, "block").drop("block"), "block-names")
    rows = first.where("pos = 0").select("row", "doc_id", "text_hash", "text_sha256")
    longest = first.agg(F.max("blocks")).first()[0] or 1
    done, open_names, level = [first.where("blocks = 1").select("row", F.lit(0).alias("level"), "name")], first.where("blocks > 1").select("row", "pos", "blocks", "name"), 0
    while longest > 1:
        level, longest = level + 1, -(-longest // 2)
        half = F.floor(F.col("pos") / 2)
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = open_names.groupBy("row", half.alias("pos")).agg(
            F.ceil(F.max("blocks") / 2).alias("blocks"), side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
        names = pairs.groupBy("left", "right").agg(F.min(F.col("row") + F.col("pos")).alias("name"))
        table = stored(pairs.join(names, ["left", "right"]).select("row", "pos", "blocks", "name"), "pair-names")
        done.append(table.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        open_names = table.where("blocks > 1")
    return rows.join(reduce(DataFrame.unionAll, done), "row")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of equal texts: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``text_hash``.

    Of equal texts the row with the largest ``doc_id`` stays; of repeated rows
    with that id just one stays.  A null id counts as the smallest.  An empty
    table gives an empty result.
    """
    named = stored(name_texts(docs, block_bytes), "text-names")
    order = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"), F.col("row"))
    groups = named.groupBy("level", "name").agg(F.max(order).alias("best"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "text_hash")
