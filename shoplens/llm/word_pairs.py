"""How well the order of a text's words agrees with all other texts: a Kneser-Ney model of word pairs.

The model is as large as the corpus asks for, so it is neither collected nor sent
to every task.  Each slice of texts sends its word pairs, as sorted hashes, to
buckets by their first word.  A bucket then holds all that is known about its
words, works out the probabilities and returns one sum per text.

The pairs take more room than the texts.  They are therefore compared in ``SHARES``
turns, each with the pairs of other first words, so that only one turn's pairs are on
disk at a time.  Pairs that fit into one bucket need one turn only.

A pair counts once per text.  A pair that no other text has gets no share of its
own, so a text cannot vouch for itself.  Unseen pairs fall back on the spelling of
the second word, whose cost in bits comes with the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Words, find_words, in_order, mix, slices

#: Word pairs that one bucket holds, about; words and pairs with a quarter of this are common.
BUCKET_PAIRS = 2 << 20
#: Only words and pairs with at least this share of all pairs can be common, so there are at most 131,072 of them.
COMMON_SHARE = 2.0 ** -17
#: Turns in which pairs are compared; more turns take less disk and read the texts more often.
SHARES = 3
COST_STEPS = 25
_STEP = np.uint64(0x9E3779B97F4A7C15)
FRAGMENT = "slice long, bucket int, contexts binary, runs binary, words binary, texts binary, costs binary, common binary, texts_seen binary"
MEANS = "slice long, texts binary, gains binary, pairs binary, texts_seen binary"
_COMMON = np.dtype([("context", "<u4"), ("pieces", "<i4"), ("total", "<f8")])


@dataclass
class Pairs:
    """The different word pairs of each text: its row, hashes of the first word (with its language) and the second, and the second's place."""

    text: np.ndarray
    before: np.ndarray
    word: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def keys(self) -> np.ndarray:
        return mix(self.before * _STEP + self.word)


def pairs_of(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, share: int = 0, shares: int = 1) -> Pairs:
    """Word pairs of the texts in ``data``, or those of one ``share`` of several; ``langs`` has a number for each text's language."""
    words = find_words(data, offsets)
    return pairs_among(words, words.hashes(), langs, share, shares)


def pairs_among(words: Words, hashes: np.ndarray, langs: np.ndarray, share: int = 0, shares: int = 1) -> Pairs:
    """As ``pairs_of``, for words that are found and hashed already."""
    offsets = words.offsets
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    at = np.flatnonzero(text[1:] == text[:-1]) + 1
    before = mix(hashes[at - 1] ^ langs.astype(np.uint64)[text[at]])
    if shares > 1:
        mine = before % np.uint64(shares) == share
        at, before = at[mine], before[mine]
    pairs = Pairs(text[at], before, hashes[at], words.start[at], np.minimum(words.end[at] + 1, offsets[text[at] + 1]))
    places, again = in_order(mix(pairs.keys() + pairs.text.astype(np.uint64) * _STEP))
    once = places[~again]
    return Pairs(*(x[once] for x in vars(pairs).values()))


@dataclass
class Common:
    """Words and pairs so common that a bucket could not hold them, with the pairs they occur in, the number of shares, and that of a share's buckets as a power of two."""

    keys: np.ndarray
    counts: np.ndarray
    shares: int
    bits: int

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Pairs counted for each key, 0 unless it is common."""
        if not len(self.keys):
            return np.zeros(len(keys))
        near = np.zeros(1 << 20, bool)  # most keys differ from all common ones in their first bits already
        near[self.keys >> np.uint64(44)] = True
        out, asked = np.zeros(len(keys)), np.flatnonzero(near[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, keys[asked]), len(self.keys) - 1)
        out[asked] = np.where(self.keys[at] == keys[asked], self.counts[at], 0.0)
        return out


def find_common(texts: DataFrame, bucket_pairs: int = BUCKET_PAIRS) -> Common:
    """Count the pairs of ``texts`` (``text``, ``lang_hash``) and find the common words and pairs.

    A slice reports the keys that it holds four times or more, so counts can be
    slightly low; keys near the limit may stay in a bucket of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found = 0, []
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                pairs = pairs_of(data, offsets, rows.column("lang_hash").to_numpy())
                total += len(pairs.text)
                for keys in (pairs.before, pairs.keys()):
                    keys, n = np.unique(keys, return_counts=True)
                    found.append((keys[n >= 4], n[n >= 4]))
        if total:
            keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate([n for _, n in found]), minlength=len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(keys.view(np.int64), 0)), pa.array(np.append(n, total)), pa.array(np.arange(len(keys) + 1) == len(keys))], ["key", "n", "is_total"])

    counted = texts.select("text", "lang_hash").mapInArrow(run, "key long, n long, is_total boolean").groupBy("is_total", "key").agg(F.sum("n").alias("n")).persist()
    try:
        total = counted.where("is_total").agg(F.sum("n")).first()[0] or 0
        rows = counted.where(~F.col("is_total") & (F.col("n") >= max(bucket_pairs / 4, COMMON_SHARE * total))).select("key", "n").collect()
    finally:
        counted.unpersist()
    keys = np.array([r.key for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    shares = SHARES if total > bucket_pairs else 1
    return Common(keys[order], np.array([r.n for r in rows], np.float64)[order], shares, min(30, max(0, int(total // (shares * bucket_pairs)).bit_length())))


def fragments(pairs: Pairs, cost: np.ndarray, common: Common, number: int, bucket_pairs: int = BUCKET_PAIRS) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Pairs of slice ``number`` by bucket; pairs that are common are answered at once, as gain and count per pair's text.

    ``cost`` has the bits that the spelling of each pair's second word needs.
    """
    around, both = common.count(pairs.before), common.count(pairs.keys())
    known = (both > 0) & (around > 0)
    gains = -np.log2(np.minimum(both[known] / around[known], 1.0)) - cost[known]
    rest = ~known
    text, word, cost, around = pairs.text[rest], pairs.word[rest], cost[rest], around[rest]
    pieces = np.maximum(np.ceil(around * 4 / bucket_pairs), 1).astype(np.uint64)
    part = mix(pairs.before[rest] + word % pieces * _STEP)  # a common word is split by the words after it
    order = np.argsort(part)
    part, text, word, cost, around, pieces = (x[order] for x in (part, text, word, cost, around, pieces))
    bucket = (part >> np.uint64(1)) >> np.uint64(63 - common.bits)
    context = (part >> np.uint64(32 - common.bits)).astype(np.uint32)
    bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=np.uint64(1 << 63))), len(bucket))
    new = np.ones(len(context), bool)
    np.not_equal(context[1:], context[:-1], out=new[1:])
    new[bounds[:-1]] = True
    first = np.flatnonzero(new)
    runs, heads = np.diff(np.append(first, len(context))), np.searchsorted(first, bounds)
    split = np.flatnonzero(around[first] > 0)
    listed = np.zeros(len(split), _COMMON)
    listed["context"], listed["pieces"], listed["total"] = context[first[split]], pieces[first[split]], around[first[split]]
    splits = np.searchsorted(split, heads)
    contexts, words, costs = context[first], (word >> np.uint64(32)).astype(np.uint32), _pack_costs(cost)
    out = []
    for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        mine = slice(heads[i], heads[i + 1])
        out.append({"slice": number, "bucket": int(bucket[lo]), "contexts": contexts[mine].tobytes(), "runs": _small(runs[mine]), "words": words[lo:hi].tobytes(),
                    "texts": _small(text[lo:hi]), "costs": costs[lo:hi], "common": listed[splits[i]:splits[i + 1]].tobytes(), "texts_seen": None})
    return out, pairs.text[known], gains


def _small(numbers: np.ndarray) -> bytes:
    """Numbers in one, two or four bytes each, as the largest needs; the first byte tells which."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)


def _pack_costs(bits: np.ndarray) -> bytes:
    """Costs in one byte each, in steps of 3 %, up to some 1,000 bits."""
    return np.rint(np.log2(np.clip(bits, 1, 1000)) * COST_STEPS).astype(np.uint8).tobytes()


def _costs(packed: bytes) -> np.ndarray:
    return np.exp2(np.frombuffer(packed, np.uint8) / COST_STEPS)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from n-grams seen once, twice and more often."""
    n = [max(1.0, float((counts == c).sum())) for c in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, [0.95, 1.95, 2.95])


def pair_gains(contexts: np.ndarray, words: np.ndarray, costs: np.ndarray, common: np.ndarray | None = None) -> np.ndarray:
    """Bits that each pair costs beyond the spelling of its second word; negative where the first word announces it."""
    pairs, where, n = np.unique(contexts.astype(np.uint64) << np.uint64(32) | words, return_inverse=True, return_counts=True)
    cut = discounts(n)
    cut[0] = 1.0  # seen in one text: only that text vouches for it
    taken = cut[np.minimum(n, 3) - 1]
    before = (pairs >> np.uint64(32)).astype(np.uint32)
    first = np.append(True, before[1:] != before[:-1])[:len(before)]
    known, group = before[first], np.cumsum(first) - 1
    total, rest = np.bincount(group, weights=n), np.bincount(group, weights=taken)
    if common is not None and len(common):  # here lies one piece of a common word; the others are alike
        at = np.searchsorted(known, common["context"])
        total[at], rest[at] = np.maximum(total[at], common["total"]), rest[at] * common["pieces"]
    share = np.minimum(rest / total, 1.0)
    p = ((n - taken) / total[group])[where] + share[group][where] * np.exp2(-costs)
    return -np.log2(np.maximum(p, 1e-300)) - costs


def score_bucket(table: pa.Table) -> pa.Table:
    """Mean gain and number of one bucket's pairs per text; other contents pass through."""
    rows = table.to_pylist()
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    filled = [r for r in rows if r["texts_seen"] is None]
    contexts = join([np.repeat(np.frombuffer(r["contexts"], np.uint32), _numbers(r["runs"])) for r in filled], np.uint32)
    gains = pair_gains(contexts, join([np.frombuffer(r["words"], np.uint32) for r in filled], np.uint32),
                       join([_costs(r["costs"]) for r in filled], np.float64), join([np.frombuffer(r["common"], _COMMON) for r in filled], _COMMON))
    out, lo = [{"slice": r["slice"], "texts_seen": r["texts_seen"]} for r in rows if r["texts_seen"] is not None], 0
    for r in filled:
        where = _numbers(r["texts"])
        n = np.bincount(where)
        texts = np.flatnonzero(n)
        n = n[texts]
        means = np.bincount(where, weights=gains[lo:lo + len(where)])[texts] / n
        lo += len(where)
        out.append({"slice": r["slice"], "texts": _small(texts), "gains": means.astype(np.float16).tobytes(), "pairs": _small(n)})
    return pa.Table.from_pylist(out, pa.schema([("slice", pa.int64()), *((c, pa.binary()) for c in ("texts", "gains", "pairs", "texts_seen"))]))


def pack_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def add_up(table: pa.Table) -> pa.Table:
    """The rows of one slice with the sum ``gain`` of their word pairs and how many ``pairs`` these are."""
    parts = table.to_pylist()
    rows = pa.ipc.open_stream(next(r["texts_seen"] for r in parts if r["texts_seen"] is not None)).read_all()
    gain, pairs = rows.column("gain").to_numpy().copy(), rows.column("pairs").to_numpy().copy()
    for r in parts:
        if r["texts_seen"] is None:
            at, n = _numbers(r["texts"]), _numbers(r["pairs"])
            gain[at] += np.frombuffer(r["gains"], np.float16) * n.astype(float)
            pairs[at] += n
    return rows.drop_columns(["gain", "pairs"]).append_column("gain", pa.array(gain)).append_column("pairs", pa.array(pairs))
