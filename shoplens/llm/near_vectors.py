"""Near-duplicate vectors by a pigeonhole join of subspaces, confirmed in double precision.

Two unit vectors with a cosine of at least t are at most ``2 - 2t`` apart in
squared distance.  A rotation that keeps distances spreads this over blocks of
eight coordinates, so in at least one block the pair is within the block's share
of the budget.  Every block is therefore range-joined on its own: its space is cut
into cells, and a vector also visits the neighbouring cells that its range reaches.
A pair is then checked on the whole vectors, by the first block that allows it, so
it is counted once although several blocks find it.

The rotation works on whole numbers below 2^53, which doubles hold exactly: all
tasks agree on which block is a pair's first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import stored
from shoplens.operators.rings import connected_labels

BLOCK = 8
UNIT = float(1 << 20)
#: Vectors of a cell that one task compares with as many others; larger cells are cut up.
TILE = 4096
#: Pairs whose vectors are compared at a time.
PAIRS = 1 << 15
CELL = ["label", "dims", "block", "cell"]


def rotation(dims: int) -> np.ndarray:
    """A random rotation, times the root of its size, with entries 1 and -1; one row per dimension."""
    size = max(BLOCK, 1 << (dims - 1).bit_length())
    signs = np.ones((1, 1))
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    flips = np.random.default_rng(dims).integers(0, 2, size) * 2.0 - 1
    return (flips[:, None] * signs)[:dims]


def rotated(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Whole-numbered coordinates of the rotated unit vectors."""
    return np.rint(vectors / norms[:, None] * UNIT) @ rotation(vectors.shape[1])


def reach(cosine: float, dims: int) -> float:
    """The largest squared distance of a linked pair within one block, in rotated whole numbers."""
    size = rotation(dims).shape[1]
    rounding = 2 * math.sqrt(dims) / UNIT
    return (math.sqrt(2 - 2 * cosine) + rounding) ** 2 * UNIT ** 2 * size * BLOCK / size


def _vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The vectors of rows that all have the same length, as doubles."""
    column = table.column("vector")
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def _visits(cosine: float, cuts: int):
    """The cells that each vector lies in (``home``) or reaches, for every block.

    A cell is the signs of the block's first ``cuts`` coordinates.  Of two cells,
    vectors of the lower one visit the higher one.
    """
    subsets = np.arange(1 << cuts)
    member = (subsets[:, None] >> np.arange(cuts) & 1).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                rows = batch.filter(pa.array(dims == d))
                codes = rotated(_vectors(rows), rows.column("norm").to_numpy())
                for block in range(codes.shape[1] // BLOCK):
                    lead = codes[:, block * BLOCK:block * BLOCK + cuts]
                    cell = (lead > 0) @ (1 << np.arange(cuts)) if cuts else np.zeros(len(lead), np.int64)
                    near = (lead ** 2 @ member.T) <= reach(cosine, int(d))
                    target = cell[:, None] ^ subsets
                    row, move = np.nonzero(near & (target >= cell[:, None]))
                    out = rows.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(np.full(len(row), block, np.int32)), pa.array(target[row, move].astype(np.int32)), pa.array(move == 0)],
                        [*rows.schema.names, "block", "cell", "home"])
    return run


def linked_pairs(vectors: np.ndarray, norms: np.ndarray, allowed: np.ndarray, block: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows (first below second) that are linked and have ``block`` as the first within its budget.

    ``allowed(i, j)`` tells which pairs this call is to compare.
    """
    codes, limit = rotated(vectors, norms), reach(cosine, vectors.shape[1])
    part = codes[:, block * BLOCK:(block + 1) * BLOCK]
    square = (part ** 2).sum(1)
    step = max(1, (1 << 22) // len(part))
    for top in range(0, len(part), step):
        rows = part[top:top + step]
        i, j = np.nonzero(square[top:top + step, None] + square[top:] - 2 * (rows @ part[top:].T) <= limit)
        i, j = i + top, j + top
        chosen = (i < j) & allowed(i, j)
        i, j = i[chosen], j[chosen]
        for at in range(0, len(i), PAIRS):
            a, b = i[at:at + PAIRS], j[at:at + PAIRS]
            if block:
                apart = ((codes[a, :block * BLOCK] - codes[b, :block * BLOCK]) ** 2).reshape(len(a), block, BLOCK).sum(2)
                first = (apart > limit).all(1)
                a, b = a[first], b[first]
            close = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= cosine
            yield a[close], b[close]


def groups_of(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``size`` rows is joined with over the links ``a``-``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(cosine: float):
    """Links found in one pair of tiles: for every vector in any, their number and another member of its group."""
    def run(table: pa.Table) -> pa.Table:
        block, left, right = (table.column(c)[0].as_py() for c in ("block", "left", "right"))
        home, tile = (table.column(c).to_numpy() for c in ("home", "tile"))
        node, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        found, a, b = np.zeros(len(node), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        root = np.arange(len(node))
        for i, j in linked_pairs(_vectors(table), table.column("norm").to_numpy(), lambda i, j: (home[i] | home[j]) & ((left == right) | (tile[i] != tile[j])), block, cosine):
            np.add.at(found, i, copies[j])
            np.add.at(found, j, copies[i])
            fresh = root[i] != root[j]
            a.append(i[fresh])
            b.append(j[fresh])
            if sum(map(len, a)) > 8 * len(node) + PAIRS:  # keep what joins the groups only
                root = groups_of(len(node), np.concatenate(a), np.concatenate(b))
                a, b = [np.arange(len(node))], [root]
        root = groups_of(len(node), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(found)
        return pa.table({"node": node[linked], "links": found[linked], "other": node[root[linked]]})
    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98, tile: int = TILE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors (``embedding``) of one ``label`` and length are linked when their
    cosine is at least ``cosine``; ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable over links, and
    that row is ``kept``.  A row with a null label, or whose vector is null, empty,
    zero or holds null or non-finite entries, is linked with nothing.  Every row
    counts as a vector of its own, also where an id repeats; a group without any id
    has a null component, and its rows are kept.

    Equal vectors are compared once, for all their copies.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    kind = vectors.schema["embedding"].dataType.simpleString()
    norm = F.sqrt(F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").alias("vector"), norm.alias("norm"))
    usable = F.coalesce(F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False))
    same = ["label", "vector"]
    found = rows.where(usable).groupBy(*same).agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("norm").alias("norm"))
    distinct = stored(found.select(F.monotonically_increasing_id().alias("node"), *same, F.size("vector").alias("dims"), "norm", "copies", "least"), "vectors")
    largest = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    cuts = min(BLOCK, max(0, math.ceil(math.log2(max(1, largest / tile)))))  # cells of about a tile, where vectors spread evenly

    schema = f"node long, label string, vector {kind}, dims int, norm double, copies long, block int, cell int, home boolean"
    visits = distinct.drop("least").mapInArrow(_visits(cosine, cuts), schema)
    crowded = visits.groupBy(*CELL).count().where(F.col("count") > tile).select(*CELL, F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    placed = (visits.join(crowded, CELL, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
              .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .withColumn("left", F.least("tile", "with")).withColumn("right", F.greatest("tile", "with")))
    links = stored(placed.groupBy(*CELL, "left", "right").applyInArrow(_compare(cosine), "node long, links long, other long"), "vector-links")

    members = links.where("node != other").select("other", F.explode(F.array("node", "other")).alias("node"))
    joined = connected_labels(members, "other", "node").withColumnRenamed("label", "group")
    counted = (distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(joined, "node", "left")
               .withColumn("group", F.coalesce("group", "node")))
    smallest = counted.groupBy("group").agg(F.min("least").alias("component_id"))
    classes = counted.join(smallest, "group").select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = F.col("n_links").isNull()
    component = F.when(alone, F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"))
