"""Word order: the spread model against plain Python, and shuffled prose. All texts are made up."""

import collections
import math

import numpy as np
import pytest

from shoplens.llm import ngram_perplexity, word_pairs

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = ("ta", "re", "mo", "li", "ku", "sen")
VOCABULARY = [a + b for a in SYLLABLES for b in ("n", "sel", "ra", "do", "vi", "k", "pa", "th")]


def sentences(seed, n):
    """Words that follow each other by rule: each has four successors."""
    r, at, out = np.random.default_rng(seed), 0, []
    for step in r.integers(1, 5, n):
        at = (at * 7 + int(step)) % len(VOCABULARY)
        out.append(VOCABULARY[at])
    return out


def shuffled(seed, words):
    return list(np.random.default_rng(seed).permutation(words))


def test_shuffled_prose_is_rejected_and_its_original_kept(spark):
    rows = [(i, " ".join(sentences(i, 200)), "en") for i in range(120)]
    rows += [(1000 + i, " ".join(shuffled(i, sentences(i, 200))), "en") for i in range(20)]
    kept = {r.doc_id for r in ngram_perplexity.judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert len(kept & set(range(120))) >= 118 and len(kept - set(range(120))) <= 1


def test_many_languages_share_one_model_of_spelling(spark):
    rows = [(i, " ".join(sentences(i, 60)), f"dirty {i}" if i % 2 else "en") for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(ngram_perplexity.spelling_models(docs)[0]) == ["", "en"]
    assert ngram_perplexity.judge(docs).where("kept").count() >= 195


def test_one_share_of_the_pairs_is_on_disk_at_a_time(spark, monkeypatch):
    """Each turn sends a part of the word pairs, and Spark deletes its shuffle files when it ends."""
    data = np.frombuffer(" ".join(sentences(1, 4000)).encode(), np.uint8)
    args = data, np.array([0, len(data)]), np.zeros(1, np.int64)
    every = word_pairs.pairs_of(*args).keys()
    shares = [word_pairs.pairs_of(*args, share, word_pairs.SHARES).keys() for share in range(word_pairs.SHARES)]
    assert sorted(np.concatenate(shares)) == sorted(every) and max(map(len, shares)) < len(every) / 2

    name, freed, store = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], ngram_perplexity.stored
    monkeypatch.setattr(ngram_perplexity, "stored", lambda df, label: freed.append((label, spark.conf.get(name, None))) or store(df, label))
    monkeypatch.setattr(word_pairs.find_common, "__defaults__", (500,))
    monkeypatch.setattr(word_pairs.fragments, "__defaults__", (500,))
    before = spark.conf.get(name, None)
    rows = [(i % 40, " ".join(sentences(i % 40, 50)), "en") for i in range(45)]
    found = ngram_perplexity.measure(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows) and {r.n_words for r in found} == {50}
    assert [on for label, on in freed if label == "word-order"] == ["true"] * word_pairs.SHARES and spark.conf.get(name, None) == before


def plain_gains(texts, costs):
    """Gains by the formula of modified Kneser-Ney, pair by pair."""
    count = collections.Counter(p for pairs in texts for p in pairs)
    cut = [0, 1.0, *word_pairs.discounts(np.array(list(count.values())))[1:]]
    total, rest = collections.Counter(), collections.Counter()
    for (a, _), n in count.items():
        total[a] += n
        rest[a] += cut[min(n, 3)]
    return [{(a, b): -math.log2((count[a, b] - cut[min(count[a, b], 3)]) / total[a] + rest[a] / total[a] * 2.0 ** -costs[b]) - costs[b] for a, b in pairs} for pairs in texts]


def test_gains_equal_the_plain_formula():
    r = np.random.default_rng(5)
    texts = [{(int(a), int(b)) for a, b in r.integers(0, 9, (40, 2))} for _ in range(8)]
    costs = {b: 3.0 + b for b in range(9)}
    flat = [p for pairs in texts for p in sorted(pairs)]
    gains = word_pairs.pair_gains(np.array([a for a, _ in flat], np.uint32), np.array([b for _, b in flat], np.uint32), np.array([costs[b] for _, b in flat]))
    assert np.allclose(gains, [g[p] for pairs, g in zip(texts, plain_gains(texts, costs)) for p in sorted(pairs)])


@pytest.mark.parametrize("limit", [1 << 20, 2000])
def test_sums_do_not_depend_on_buckets(spark, monkeypatch, limit):
    """With small buckets, common words are split and common pairs answered apart; the order of gains stays."""
    rows = [(i, " ".join(sentences(i, 200)), "en") for i in range(60)] + [(100 + i, " ".join(shuffled(i, sentences(i, 200))), "en") for i in range(5)] + [(200, "", None), (201, None, "en"), (202, "one", "en")]
    monkeypatch.setattr(word_pairs.find_common, "__defaults__", (limit,))
    monkeypatch.setattr(word_pairs.fragments, "__defaults__", (limit,))
    gains = {r.doc_id: r.gain for r in ngram_perplexity.measure(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(gains) == len(rows) and gains[200] is gains[201] is gains[202] is None
    assert max(gains[i] for i in range(60)) < min(gains[100 + i] for i in range(5))
