"""Quality rules for documents: repetition counts and language-specific perplexity bands.

The language model is a modified Kneser-Ney model of word pairs (``word_pairs``),
counted by Spark over the whole corpus.  It grows with the corpus and stays spread
over it.  Below it lies a model of spelling over runs of four characters, in 64
classes (letters keep their case), which also judges words never seen before.

A document has two perplexities, and each is compared with the band of its
language, whose limits follow from the measured spread.  By spelling, text that is
far more regular than the language (shouting, decorated words) or far less (noise)
is rejected.  By word order, text whose words do not follow each other as they do
elsewhere is rejected; copies of a text vouch for each other, so this band has no
lower limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import word_pairs
from shoplens.llm.shared import shuffle_files_freed, stored, texts_of
from shoplens.llm.words import NEWLINE, SLICE_BYTES, SPACE, Words, find_words, repeated, slices

ORDER, BITS = 4, 6
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: Limits lie this many times as far from the median as the quartile on their side: 4 standard deviations of a normal spread.
REACH = 6
#: Texts are compared with those of about their length (within a factor of two) where a language has this many, else
#: with all; the spread of all is then widened for shorter texts, whose chance variation grows as 1 / sqrt(length).
ENOUGH = 100
#: Bits a word by which word order may differ from the median in any corpus.
ORDER_SLACK = 0.5
#: Languages with less than this share of all text have one model of spelling together, so there are at most 33.
OWN_MODEL_SHARE = 1 / 32


def _character_classes() -> np.ndarray:
    """Class of each UTF-8 byte: 52 letters, white space, line feed, digits, signs, and bytes of other letters."""
    classes = np.ones(256, np.int32)
    classes[97:123], classes[65:91] = np.arange(2, 28), np.arange(28, 54)
    classes[SPACE], classes[10], classes[48:58] = 54, 55, 56
    for signs, number in ((b".,:;", 57), (SYMBOLS, 58), (b"!?", 59)):
        classes[list(signs)] = number
    classes[0x80:0xC0] = 60 + np.arange(64) // 16
    classes[0xC0:] = 0
    return classes


CLASSES = _character_classes()
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: First bytes of characters other than white space.
IN_WORDS = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)


def grams_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, and which of these lie in one text."""
    gram, inside = CLASSES[data], np.ones(len(data), bool)
    for k in (1, 2):  # runs of two characters, then of ORDER = 4
        gram[k:] += gram[:-k] << (BITS * k)
    for k in range(1, ORDER):
        start = offsets[:-1] + k - 1
        inside[start[start < offsets[1:]]] = False
    return gram, inside


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities in sorted arrays, one pair per order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = np.asarray(grams, np.int64)[order], np.asarray(counts, np.float64)[order]
        levels = [(grams, counts)]
        for k in range(ORDER - 1, 0, -1):  # a shorter n-gram counts the different characters before it
            grams, counts = np.unique(grams & ((1 << BITS * k) - 1), return_counts=True)
            levels.append((grams, counts.astype(np.float64)))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for grams, counts in reversed(levels):
            cut = word_pairs.discounts(counts)
            if len(self.levels) == ORDER - 1:  # seen once: only its own document vouches for it
                cut[0] = 1.0
            taken = np.minimum(cut[np.minimum(counts, 3).astype(int) - 1], counts)
            contexts, where = np.unique(grams >> BITS, return_inverse=True)
            total = np.bincount(where, weights=counts)
            rest = np.bincount(where, weights=taken) / total
            p = (counts - taken) / total[where] + rest[where] * self.probability(grams & ((1 << BITS * len(self.levels)) - 1))
            self.levels.append((grams, p, contexts, rest))

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last character after the others, by the models up to ``order``."""
        share, out = np.ones(len(grams)), np.full(len(grams), 1 / (1 << BITS))
        open_rows = np.arange(len(grams))
        for k in range(min(order, len(self.levels)) - 1, -1, -1):
            keys, p, contexts, rest = self.levels[k]
            gram = grams[open_rows] & ((1 << BITS * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            found = keys[at] == gram
            out[open_rows[found]] = p[at[found]]
            open_rows, gram = open_rows[~found], gram[~found]
            at = np.minimum(np.searchsorted(contexts, gram >> BITS), len(contexts) - 1)
            share[open_rows] *= np.where(contexts[at] == gram >> BITS, rest[at], 1.0)
        return share * out

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Bits of every character class after every context that occurs, and each context's row.

        Contexts that do not occur use the row of their last characters.
        """
        keys, rows = self.levels[-1][2], 1 << BITS * (ORDER - 2)
        shorter = np.arange(rows)
        after = np.concatenate([keys, shorter])[:, None] << BITS | np.arange(1 << BITS)
        unseen = np.setdiff1d(np.arange(1 << BITS * (ORDER - 1)), keys)
        row = np.empty(1 << BITS * (ORDER - 1), np.int32)
        row[keys], row[unseen] = np.arange(len(keys)), len(keys) + (unseen & (rows - 1))
        p = np.concatenate([self.probability(after[:len(keys)].ravel()), self.probability(after[len(keys):].ravel(), ORDER - 1)])
        return -np.log2(p).astype(np.float32), row


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each run of four characters occurs per language, over whole texts: ``lang``, ``gram``, ``n``."""
    def total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, weights=np.concatenate([n for _, n in parts])).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                gram, inside = grams_of(data, offsets)
                names, lang = np.unique([x or "" for x in rows.column("lang").to_pylist()], return_inverse=True)
                keys = np.repeat(lang << BITS * ORDER, np.diff(offsets))
                keys += gram
                keys, n = np.unique(keys[inside], return_counts=True)
                bounds = np.searchsorted(keys, np.arange(len(names) + 1) << BITS * ORDER)
                for lang, lo, hi in zip(names.tolist(), bounds[:-1], bounds[1:]):
                    parts = counts.setdefault(lang, [])
                    parts.append(((keys[lo:hi] & ((1 << BITS * ORDER) - 1)).astype(np.int32), n[lo:hi]))
                    if len(parts) > 16:
                        counts[lang] = [total(parts)]
        for lang, parts in counts.items():
            grams, n = total(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def repetition(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words (with these ``hashes``), their characters, symbols, repeated lines, and words in windows that occur twice."""
    data, offsets = words.data, words.offsets
    lines = find_words(data, offsets, NEWLINE)
    per_text = lambda flags: np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
    filled = np.diff(np.searchsorted(words.start, np.append(lines.start, len(data)))) > 0
    again = repeated(lines.hashes(), lines.first)[1] & filled
    windows, bounds = words.windows(hashes, WINDOW)
    twice = repeated(windows, bounds)[0]
    at = (np.arange(len(windows)) + np.repeat(words.first[:-1] - bounds[:-1], np.diff(bounds)))[twice]
    cover = np.zeros(len(words.start) + WINDOW, np.int64)
    cover[at] += 1  # every window begins at another word
    cover[at + WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:len(words.start)] > 0)])
    return {"n_words": np.diff(words.first), "word_chars": per_text(IN_WORDS[data]), "n_symbols": per_text(IS_SYMBOL[data]),
            "n_dup_lines": np.diff(np.concatenate([[0], np.cumsum(again)])[lines.first]), "n_repeat_words": np.diff(covered[words.first])}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def spelling_models(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages with a model of spelling, the bits of every character after every context, and the contexts' rows.

    The first model, named "", is for all languages that are too rare for their own.
    """
    counted = stored(count_grams(docs), "spelling")
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    own = [r.lang for r in sizes.where(F.col("n") >= OWN_MODEL_SHARE * total).collect()]
    lang = F.when(F.col("lang").isin(own), F.col("lang")).otherwise(F.lit(""))
    counted = counted.groupBy(lang.alias("lang"), "gram").agg(F.sum("n").alias("n")).toPandas()  # at most 33 models, see OWN_MODEL_SHARE
    langs, models, base = [], [], 0
    for name, grams in counted.groupby("lang"):
        bits, row = KneserNey(grams["gram"].to_numpy(), grams["n"].to_numpy()).table()
        langs.append(name)
        models.append((bits, (row + base).astype(np.int32)))
        base += len(bits) >> BITS
    return (langs, *(np.concatenate(x) for x in zip(*models))) if models else ([], np.zeros(1 << BITS), np.zeros(1 << BITS * (ORDER - 1), np.int32))


def spelling_costs(data: np.ndarray, offsets: np.ndarray, model: np.ndarray, bits: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Bits that all characters before each byte need; ``model`` numbers each text's model of spelling."""
    cost = np.zeros(len(data) + 1)
    if len(data):
        gram, inside = grams_of(data, offsets)
        at = np.repeat(model << BITS * (ORDER - 1), np.diff(offsets))
        at += gram >> BITS
        at = row[at]
        at <<= BITS
        at += gram & ((1 << BITS) - 1)
        del gram
        each = bits[at]
        each[~inside] = 0
        np.cumsum(each, out=cost[1:])
    return cost


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every document, its ``bits`` a character by spelling, and its ``gain``: bits a word that the word before adds to them."""
    texts = texts_of(docs, "lang", F.xxhash64("lang").alias("lang_hash"))
    spelling, common = spelling_models(docs), word_pairs.find_common(texts)
    shipped = docs.sparkSession.sparkContext.broadcast((*spelling, common))
    with shuffle_files_freed(docs.sparkSession):
        shares = [stored(_measure_share(texts, shipped, share), "word-order") for share in range(common.shares)]
    # rows are put together by what they are about, so it does not matter in which order each turn read them
    sums = reduce(DataFrame.unionByName, shares).groupBy("doc_id", "text_hash", "lang").agg(
        *(F.max(c).alias(c) for c in (*COUNTS, "scored", "bits")), F.try_divide(F.sum("gain"), F.sum("pairs")).alias("gain"), F.count("n_words").cast("int").alias("copies"))
    return sums.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("copies")


def _measure_share(texts: DataFrame, shipped: Broadcast, share: int) -> DataFrame:
    """Sums over one share of every text's word pairs; the first share also has the counts and ``bits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, bits, row, common = shipped.value
        model_of = {x: i for i, x in enumerate(langs)}
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", SLICE_BYTES // 2):
                model = np.array([model_of.get(x or "", 0) for x in rows.column("lang").to_pylist()], np.int32)
                words = find_words(data, offsets)
                hashes = words.hashes()
                pairs = word_pairs.pairs_among(words, hashes, rows.column("lang_hash").to_numpy(), share, common.shares)
                cost = spelling_costs(data, offsets, model, bits, row)
                if share == 0:
                    counts = repetition(words, hashes)
                    total, size = np.diff(cost[offsets]), np.maximum(np.diff(offsets) - (ORDER - 1), 0)
                    once = [*(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(size, pa.int64()), pa.array(total / np.maximum(size, 1), mask=size == 0)]
                else:
                    once = [*(pa.nulls(rows.num_rows, pa.int64()) for _ in (*COUNTS, "scored")), pa.nulls(rows.num_rows, pa.float64())]
                sent, known, gains = word_pairs.fragments(pairs, cost[pairs.stop] - cost[pairs.start], common, number)
                seen = pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_hash"), rows.column("lang"), *once,
                     pa.array(np.bincount(known, weights=gains, minlength=rows.num_rows).astype(float)), pa.array(np.bincount(known, minlength=rows.num_rows))],
                    ["doc_id", "text_hash", "lang", *COUNTS, "scored", "bits", "gain", "pairs"])
                spread = number * 2654435761 % (1 << common.bits)
                sent.append({"slice": number, "bucket": spread, "texts_seen": word_pairs.pack_rows(seen)})
                yield pa.RecordBatch.from_pylist(sent, fragment)
                number += 1

    fragment = pa.schema([("slice", pa.int64()), ("bucket", pa.int32()), *((c, pa.binary()) for c in ("contexts", "runs", "words", "texts", "costs", "common", "texts_seen"))])
    return (texts.mapInArrow(run, word_pairs.FRAGMENT)
            .groupBy("bucket").applyInArrow(word_pairs.score_bucket, word_pairs.MEANS)
            .groupBy("slice").applyInArrow(word_pairs.add_up, "doc_id long, text_hash long, lang string, " + "".join(f"{c} long, " for c in COUNTS) + "scored long, bits double, gain double, pairs long"))


def judge(docs: DataFrame) -> DataFrame:
    """Counts, perplexity and verdict of every document.

    ``base_failed`` marks documents with fewer than 10 words or with over 20 %
    of their words in repeated five-word windows.  ``kept`` is false for these
    and for documents outside the perplexity bands of their language.
    ``perplexity`` is per character, by spelling; ``order_gain`` is the bits a word
    that the word before adds (below 0: it announces the word).  Null texts
    count as empty (no perplexity, not kept); a null language is a language of
    its own.  Every row is judged by itself, repeated rows alike.
    """
    scored = stored(measure(docs).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))), "perplexities")
    length = F.floor(F.log2(F.greatest("scored", F.lit(1)))).cast("int")
    scored = scored.withColumn("of", F.coalesce("lang", F.lit(""))).withColumn("length", length)
    limits = perplexity_limits(scored.where("not base_failed"))
    alike = limits.where("length is not null").drop("usual")
    whole = limits.where("length is null").select("of", *(F.col(c).alias(f"all_{c}") for c in ("middle", "below", "above", "order", "looser")), "usual")
    wider = F.sqrt(F.greatest(F.lit(1.0), F.col("usual") / F.greatest("scored", F.lit(1))))
    off = F.col("bits") - F.coalesce("middle", "all_middle")
    inside = off.between(-F.coalesce("below", F.col("all_below") * wider), F.coalesce("above", F.col("all_above") * wider))
    ordered = F.col("gain") - F.coalesce("order", "all_order") <= F.coalesce("looser", F.col("all_looser") * wider)
    return (scored.join(alike, ["of", "length"], "left").join(whole, "of", "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside & ordered, F.lit(False))).alias("kept"),
                    F.pow(F.lit(2.0), "bits").alias("perplexity"), F.col("gain").alias("order_gain"), "text_hash"))


def perplexity_limits(scored: DataFrame) -> DataFrame:
    """Median bits a character per language ``of`` and ``length``, and how far ``below`` and ``above`` it is usual.

    ``order`` is the median gain by word order, and ``looser`` how far above it is
    usual.  All follow from the quartiles of all texts, where copies of a text have
    one vote.  A null length stands for all texts, whose median length is ``usual``.
    """
    texts = scored.where("bits is not null").groupBy("of", "length", "text_hash").agg(*(F.first(c).alias(c) for c in ("bits", "scored", "gain")))
    q, g = F.col("q"), F.col("g")
    quartiles = lambda c: F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000)
    return (texts.rollup("of", "length")
            .agg(F.count("*").alias("n"), quartiles("bits").alias("q"), quartiles("gain").alias("g"), F.percentile_approx("scored", 0.5).alias("usual"))
            .where("of is not null").where((F.col("n") >= ENOUGH) | F.col("length").isNull())
            .select("of", "length", q[1].alias("middle"), (REACH * (q[1] - q[0])).alias("below"), (REACH * (q[2] - q[1])).alias("above"),
                    g[1].alias("order"), F.greatest(F.lit(ORDER_SLACK), REACH * (g[2] - g[1])).alias("looser"), "usual"))
