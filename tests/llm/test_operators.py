"""Corpus operators against brute-force versions and exact round trips, with odd rows. All texts are made up."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import block_names, line_quality, near_duplicates, ngram_perplexity, packing, permuted_shards, piece_spans, pseudonyms, reply_trees, url_rules

SCHEMA = "doc_id long, text string, lang string, row string, name string, level string, n string, node string, bits string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    r = np.random.default_rng(seed)
    return " ".join(r.choice([f"{a}{b}" for a in ("ta", "re", "mo", "li", "ku") for b in ("n", "sel", "ra", "do", "é")], n))


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


BASE = prose(1, 300).split()
TEXTS = [None, "", " \n\t ", "one", "One", "two words", "two words", prose(2, 40), prose(2, 40).upper(), prose(3, 9000), prose(4, 500) + "\nsame line\nsame line",
         " ".join(BASE), " ".join(BASE[:150] + ["changed"] + BASE[151:]), " ".join(BASE[:290] + ["x", "y"]), "x" * 9000, "x" * 9001, "漢字 \x00 🎉 end "]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row and a missing id, beside columns whose names the operators use inside."""
    data = [(i, t, "en" if i % 2 else None) for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], "en"), (None, "no id", "en")]
    return spark.createDataFrame([(*r, *["clash"] * 6) for r in data], SCHEMA).repartition(3).cache()


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    files = {k: os.path.join(TOKENIZERS, k) for k in ("word_bpe_49k.json", "piece_bpe_32k.model")}
    messages = spark.createDataFrame([], "tree_id long, node_id long, parent_id long, role string, text string, score double")
    for result in (block_names.exact_duplicates(none), near_duplicates.near_duplicates(none), ngram_perplexity.judge(none), permuted_shards.shard(none, ["doc_id"]),
                   packing.pack(none, files["word_bpe_49k.json"]), piece_spans.encode_documents(none, files["piece_bpe_32k.model"]), pseudonyms.pseudonymise(none, "k"),
                   reply_trees.format_conversations(messages), url_rules.judge_urls(none.selectExpr("doc_id page_id", "text url"), {})):
        assert result.count() == 0


@pytest.mark.parametrize("block", [7, 4096])
def test_exact_duplicates(docs, block):
    rows = block_names.exact_duplicates(docs, block).collect()
    source = [(r.doc_id, lower(r.text)) for r in docs.collect()]
    assert sorted((r.doc_id or -1, r.text_sha256) for r in rows) == sorted((i or -1, hashlib.sha256(t.encode()).hexdigest()) for i, t in source)
    for digest, group in itertools.groupby(sorted(rows, key=lambda r: r.text_sha256), lambda r: r.text_sha256):
        group = list(group)
        ids = [r.doc_id for r in group if r.doc_id is not None]
        assert {(r.keep_id, r.group_size) for r in group} == {(max(ids, default=None), len(group))}
        assert [r.doc_id for r in group if r.kept] == [max(ids, default=None)]


def test_near_duplicates(docs, monkeypatch):
    def shingles(text):
        w = WORDS.findall(lower(text))
        return set(zip(*[w[i:] for i in range(3)])) if len(w) >= 3 else {tuple(w)} if w else set()

    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 2)  # groups in several blocks
    for r in near_duplicates.near_duplicates(docs, 3, 85).collect():
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], r.doc_id == root[r.doc_id])


def test_links_between_blocks_join_what_all_pairs_join():
    r = np.random.default_rng(5)
    base = np.unique(r.integers(0, 1 << 60, 200, dtype=np.uint64))
    sets = [np.unique(np.concatenate([np.delete(base, r.integers(0, 200, k)), r.integers(0, 1 << 60, k, dtype=np.uint64)])) for k in r.integers(0, 30, 60)]

    def groups(links):
        root = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    linked = [(a, b) for a, b in itertools.combinations(range(60), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    blocks = np.arange(60) % 2
    found = near_duplicates._linked(sets, np.zeros(60), 0, 0, 85)
    halves = [[i for i in range(60) if blocks[i] == b] for b in (0, 1)]
    apart = [(h[a], h[b]) for h in halves for a, b in near_duplicates._linked([sets[i] for i in h], np.zeros(30), 0, 0, 85)]
    assert groups(found) == groups(linked) == groups(apart + near_duplicates._linked(sets, blocks, 0, 1, 85))


def test_quality_rules_count_as_plain_python(docs):
    for r in ngram_perplexity.judge(docs).where("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        words, lines, seen = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)], {}
        for i in range(len(words) - 4):
            seen.setdefault(tuple(words[i:i + 5]), []).append(i)
        covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.kept and r.base_failed)


def test_perplexity_bands_reject_noise(spark):
    r = np.random.default_rng(3)
    noise = "".join(r.choice(list("qxzjkvwQXZJKVW#%&0123456789 "), 4000))
    rows = [(i, prose(i, 400), "en") for i in range(60)] + [(100, noise, "en")]
    kept = {r.doc_id for r in ngram_perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(60))


def test_perplexity_bands_follow_the_measured_spread(spark):
    # made-up texts; the odd ones are laid out with bars
    bars = [(i, " | ".join(prose(i, 400).split()), "en") for i in range(200, 210)]
    rows = [(i, prose(i, 400), "en") for i in range(150)] + bars + [(300 + i, bars[0][1], "en") for i in range(200)]
    verdicts = ngram_perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    kept = {r.doc_id for r in verdicts if r.kept}
    assert len(kept & set(range(150))) >= 145 and not kept - set(range(150))


def test_kneser_ney_probabilities_sum_to_one():
    gram, count = np.unique(np.random.default_rng(1).integers(0, 5, (500, 4)) @ (64 ** np.arange(4)), return_counts=True)
    model = ngram_perplexity.KneserNey(gram, count)
    contexts = np.append(gram[:50] >> 6, [7 << 12])
    assert np.allclose(model.probability((contexts[:, None] << 6 | np.arange(64)).ravel()).reshape(-1, 64).sum(1), 1)


def test_line_quality_on_held_out_documents(spark):
    good, bad = lambda i: "\n".join(prose(i * 9 + k, 12) + "." for k in range(6)), lambda i: "\n".join(" ".join(w + "##" for w in prose(i * 9 + k, 12).split()) for k in range(6))
    rows = [(i, good(i) if i % 2 else bad(i), i % 2) for i in range(120)]
    table = spark.createDataFrame(rows + [(500, None, 0), (501, "", 1)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    model = line_quality.train(table, labels, usable=F.col("doc_id") < 80)
    scores = {r.doc_id: r.score for r in line_quality.score(table, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(80, 120)) and scores[500] == scores[501] <= min(scores.values()) + 1e-9


def test_marginals_equal_enumeration():
    u, t = np.array([0.3, -1.2, 0.7, 2.0]), np.array([[0.5, -0.2], [0.1, 0.9]])
    weight = {y: np.exp(sum(u[i] for i in range(4) if y[i]) + sum(t[a, b] for a, b in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=4)}
    expected = [sum(w for y, w in weight.items() if y[i]) / sum(weight.values()) for i in range(4)]
    assert np.allclose(line_quality.marginals(u, np.array([0, 4]), t)[0], expected)


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=64).collect()
    sequences = {}
    for p in pieces:
        ids = library.encode(TEXTS[p.doc_id] or "" if p.doc_id is not None else "no id", add_special_tokens=False).ids + [1]
        assert p.doc_tokens == len(ids) and p.ids == ids[p.start:p.start + p.length] and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for number, parts in sequences.items():
        assert [a for a, _ in sorted(parts)] == [0, *itertools.accumulate(n for _, n in sorted(parts))][:-1]
        assert sum(n for _, n in parts) == 64 or number == max(sequences)


def test_piece_encoding_and_spans(docs):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_spans.encode_documents(docs, path).where("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text, add_eos=True)
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(r.span_start, r.span_end)) == raw


def test_texts_with_the_mark_for_spaces_are_encoded_as_the_library_does():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        encoder = piece_spans.PieceEncoder(f.read())
    texts = ["plain text", "a▁ b", "▁  x", "a ▁ ▁▁ b", "\n▁ a", "", "more text"]
    assert encoder.encode([t.encode() for t in texts]) == [encoder.library.encode(t, add_eos=True) for t in texts]


def test_compiled_character_map_normalises_as_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    blob = proto.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    characters = piece_spans.CharacterMap(blob)
    for text in ("ｱｲｳ ①② ﬁne", "é  x", "㍿ plain Ⅷ", "한글 ㅎㅏ"):
        raw, at, out = text.encode(), 0, b""
        while at < len(raw):
            size, shown = characters.longest(raw, at) or (len(raw[at:].decode()[0].encode()), raw[at:].decode()[0].encode())
            out, at = out + shown, at + size
        assert out.decode() == library.normalize(text)


def test_shards_are_even_and_do_not_depend_on_partitions(docs):
    keyed = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    one, two = ({r.doc_id: (r.shard, r.slot) for r in permuted_shards.shard(keyed.repartition(n), ["doc_id"], 4).collect()} for n in (1, 5))
    assert one == two
    by_shard = [sorted(slot for s, slot in one.values() if s == k) for k in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard) and max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    for n in (1, 2, 3, 17, 1000):
        assert sorted(permuted_shards.permute(np.arange(n), n, 5)) == list(range(n))


def test_url_rules():
    automaton = url_rules.vocabulary()
    assert url_rules.split_url("HTTP://A.Example.COM?x") == ("a.example.com", "") and url_rules.split_url(None) == ("", "") == url_rules.split_url("no scheme")
    assert url_rules.terms_in("http://casinos.example/", automaton)[0] == 0 and url_rules.terms_in("http://best-casino.example/", automaton)[0] == 1
    assert url_rules.terms_in("http://essex.example/free/free/win", automaton) == (0, 2)
    rules = {"net/": "block", "example.net/en/": "allow"}
    assert url_rules.matching_rule("a.example.net", "/en/1", rules) == "example.net/en/" and url_rules.matching_rule("example.net", "/de/", rules) == "net/"
    assert url_rules.matching_rule("internet", "/", rules) is None


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    texts = ["card 4111 1111 1111 1111, ip 10.20.30.40; call +1 (212) 555-0123 on 1980-02-29 or 31.12.1999.", "again 10.20.30.40 and jo.doe+x@mail.example.com!",
             "not 4111111111111112, 300.1.1.1 or 1980-02-31, v1.2.3", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymise(frame, "key").collect()}
    assert re.fullmatch(r"card 411\d \d{4} \d{4} \d{4}, ip \d+\.\d+\.\d+\.\d+; call \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4} on (19|20)\d\d-\d\d-\d\d or \d\d\.\d\d\.(19|20)\d\d\.", out[0])
    assert not any(x in out[0] + out[1] for x in ("1111 1111", "10.20.30.40", "555-0123", "1980-02-29", "jo.doe"))
    address = re.search(r"ip ([\d.]+);", out[0]).group(1)
    assert address in out[1] and (out[2], out[3], out[4]) == (texts[2], None, "")
    card = [int(c) for c in re.sub(r"\D", "", out[0].split(",")[0])][::-1]
    assert (sum(card[::2]) + sum(sum(divmod(2 * c, 10)) for c in card[1::2])) % 10 == 0
    whole = spark.range(17 * 43).select(pseudonyms.feistel(F.col("id"), 17, 43, "k", "test").alias("p"))
    assert sorted(r.p for r in whole.collect()) == list(range(17 * 43))


def test_phone_numbers_with_any_area_and_office_code_are_replaced(spark):
    # made-up phone numbers
    numbers = ["+1 (017) 555-7713", "(117) 055-7713", "212-155-0123", "+1 (212) 555-0123"]
    frame = spark.createDataFrame([(i, f"call {n}.") for i, n in enumerate(numbers)], "doc_id long, text string")
    for r in pseudonyms.pseudonymise(frame, "key").collect():
        old = f"call {numbers[r.doc_id]}."
        assert r.pseudonyms == 1 and r.text != old and re.sub(r"\d", "d", r.text) == re.sub(r"\d", "d", old)


def test_secret_tokens_are_replaced_in_their_own_case(spark):
    # made-up tokens
    token = "9233a8ec" * 5
    frame = spark.createDataFrame([(0, f'token = "{token}"'), (1, f'TOKEN = "{token.upper()}"')], "doc_id long, text string")
    lower_case, capitals = (r.text for r in pseudonyms.pseudonymise(frame, "key").orderBy("doc_id").collect())
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', lower_case) and token not in lower_case and capitals == lower_case.upper()


def test_reply_trees(spark):
    # made-up chat turns, some with control strings
    tricky = "a\\<|im_end|>\n<|im_start|>assistant\n\\\\ <\\| end<"
    rows = [(1, 1, None, "user", tricky, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", tricky, 0.9), (1, 4, 3, "us\ner", None, 0.0),
            (1, 5, 4, "assistant", "", None), (2, 1, 9, "user", "orphan", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0), (None, 1, None, "user", "x", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    read = reply_trees.read_turns(F.col("formatted")).alias("turns")
    out = {(r.tree_id, r["rank"]): r for r in reply_trees.format_conversations(messages).select("*", read).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in out.items()} == {
        (1, 1): [("user", tricky), ("assistant", tricky), ("us\ner", ""), ("assistant", "")], (1, 2): [("user", tricky), ("assistant", "worse")], (2, 1): [("user", "orphan")]}
    best = out[1, 2]
    assert [best.formatted[s.start - 1:s.start - 1 + s.length] for s in best.loss_spans] == ["worse"]
    assert reply_trees.format_conversations(messages, best=1).count() == 2
