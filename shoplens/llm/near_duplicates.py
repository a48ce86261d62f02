"""Near-duplicate documents by min-max hashing, confirmed on whole sets of word windows.

Each document is the set of its word shingles.  Under every permutation both the
smallest and the largest hash of the set are kept, so half as many permutations
give a signature of the wanted length.  Documents that agree on a band of the
signature are candidates.  Inside each group of candidates the similarity is
then computed on the full sets, with set sizes and groups already joined used
to leave out comparisons that cannot change the result.

Equal sets are joined before any comparison, so copies cost one row each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import stored, texts_of
from shoplens.llm.words import find_words, mix, slices
from shoplens.operators.rings import connected_labels

PERMUTATIONS = 60
#: Members and shingles of a block, about; one step compares the sets of two blocks at most.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 1 << 20


def band_rows(threshold: float) -> int:
    """The longest bands that miss a pair at the threshold less than once in ten thousand."""
    return max(r for r in range(1, 9) if r == 1 or (1 - threshold ** r) ** (2 * PERMUTATIONS // r) < 1e-4)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's windows of ``size`` words, after lower-casing A to Z."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    words = find_words(lower, offsets)
    values, bounds = words.windows(words.hashes(), size)
    return [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]


def _sign(size: int, rows: int):
    """Set size, two digests of the set, and its band keys."""
    factors = np.random.default_rng(7).integers(1, 1 << 64, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
    bands = 2 * PERMUTATIONS // rows

    def keys(shingles: np.ndarray) -> np.ndarray:
        low, high = np.full(PERMUTATIONS, np.uint64((1 << 64) - 1)), np.zeros(PERMUTATIONS, np.uint64)
        for part in range(0, len(shingles), 4096):
            hashed = factors[:, None] * shingles[part:part + 4096]
            low, high = np.minimum(low, hashed.min(1)), np.maximum(high, hashed.max(1))
        signature = np.concatenate([low, high])[:bands * rows].reshape(bands, rows)
        out = np.arange(bands, dtype=np.uint64)
        for r in range(rows):
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + signature[:, r])
        return out.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                digests = [np.array([mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).astype(np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array([int(d[0]) for d in digests]), pa.array([int(d[1]) for d in digests]),
                     pa.array([keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_shingles", "digest_a", "digest_b", "bands"])
    return run


def _linked(sets: list[np.ndarray], blocks: np.ndarray, left: int, right: int, percent: int) -> list[tuple[int, int]]:
    """Links that join members into groups as all links would, between (or inside) two blocks.

    A link needs ``100 * common >= percent * union``.  Pairs in one group
    already are not compared again.
    """
    size = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets)
    _, code, count = np.unique(flat, return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), size), count[code] > 1
    column = np.cumsum(count > 1) - 1
    bits = np.zeros((len(sets), max(1, -(-int((count > 1).sum()) // 64))), np.uint64)
    where = column[code[shared]]
    np.bitwise_or.at(bits, (owner[shared], where // 64), np.uint64(1) << (where % 64).astype(np.uint64))
    weight = np.bincount(owner[shared], weights=count[code[shared]], minlength=len(sets))
    group, links, step = np.arange(len(sets)), [], max(1, (1 << 20) // bits.shape[1])  # 8 MB of sets at a time
    for i in np.argsort(-weight, kind="stable"):  # the set that most others resemble joins most of them at once
        other = group != group[i]
        if left != right:
            other &= blocks != blocks[i]
        other &= (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        js = np.flatnonzero(other)
        if not len(js):
            continue
        common = np.concatenate([np.bitwise_count(bits[js[k:k + step]] & bits[i]).sum(1, dtype=np.int64) for k in range(0, len(js), step)])
        for j in js[100 * common >= percent * (size[js] + size[i] - common)]:
            if group[j] != group[i]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def _confirm(percent: int, size: int):
    """Compare the members of each run of rows with the same cell; rows arrive sorted by cell."""
    def flush(cell: tuple, texts: list[str], ids: list[int], blocks: list[int]) -> Iterator[tuple[int, int]]:
        raw = [t.encode() for t in texts]
        sets = shingle_sets(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]), size)
        for i, j in _linked(sets, np.array(blocks), cell[1], cell[2], percent):
            yield ids[i], ids[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, texts, ids, blocks, out = None, [], [], [], []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("cluster", "left", "right")))
            for key, text, node, block in zip(keys, batch.column("text").to_pylist(), batch.column("node").to_pylist(), batch.column("block").to_pylist()):
                if key != cell:
                    if len(ids) > 1:
                        out += flush(cell, texts, ids, blocks)
                    cell, texts, ids, blocks = key, [], [], []
                texts.append(text)
                ids.append(node)
                blocks.append(block)
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.int64()) for k in (0, 1)], ["a", "b"])
                out = []
        if len(ids) > 1:
            out += flush(cell, texts, ids, blocks)
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for every row of ``docs``.

    Two documents are linked when ``100 * common >= percent * union`` holds for
    their sets of distinct shingles; ``component_id`` is the smallest ``doc_id``
    reachable over links, and that document is ``kept``.  A text with fewer words
    is one shingle; a text without words (or null) is linked with nothing.  Rows
    that repeat a ``doc_id`` count as one document; a row without id is on its
    own, with a null component, and kept.
    """
    texts = texts_of(docs)
    signed = stored(texts.mapInArrow(_sign(shingle_words, band_rows(percent / 100)),
                                     "doc_id long, text_hash long, n_shingles long, digest_a long, digest_b long, bands array<long>"), "signatures")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = signed.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    # one row per distinct set and band; bands with a single set need no comparison
    member = stored(signed.join(classes, [*same]).where("doc_id = node").select("node", F.explode("bands").alias("band")).distinct(), "bands")
    crowded = member.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    clusters = connected_labels(member.join(crowded, "band"), "band", "node")
    blocks = clusters.join(classes, "node").groupBy("label").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = (clusters.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", F.col("label").alias("cluster"), "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    cells = (texts.drop("text_hash").join(placed, texts["doc_id"] == placed["node"]).drop("doc_id")
             .repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right", "node"))
    links = stored(cells.mapInArrow(_confirm(percent, shingle_words), "a long, b long"), "links")
    pairs = links.select(F.col("a").alias("link"), F.explode(F.array("a", "b")).alias("node"))
    joined = connected_labels(pairs, "link", "node")
    components = classes.join(joined, "node", "left").select(*same, F.coalesce("label", "node").alias("component_id"))
    own = signed.drop("bands")
    return own.join(components, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(F.col("doc_id").isNull(), True).otherwise(F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"), "text_hash")
