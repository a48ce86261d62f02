"""Alignment of two tokenizers against a brute-force version. All texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np

from shoplens.llm import token_links

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The quick brown fox.", None, "", " ", "a", "  two  spaces\n\nand lines \n x", "Größenordnung, naïveté — 漢字かな 🎉\x00　end   x", "<|endoftext|> and </s> [INST] <0x41>", "a ▁ mark",
         "unbelievably internationalisation " * 40, "The quick brown fox.", "tab\tand\xa0hard space \xa0 mixed", "3.14159 2,71828", "don't we'll I'M", "é " * 3, "x" * 3000]


def test_alignment_equals_brute_force(spark, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    code, entries = token_links.byte_of_character(), {v: k for k, v in a.get_vocab().items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    expected, links, total = {}, {}, Counter()
    for i, text in enumerate(TEXTS):
        expected[i], links[i] = (0, 0, 0, 0, ""), []
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        parts = [[bytes(code[c] for c in entries[t]) for t in ids[0]], [piece(t) for t in ids[1]]]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        starts = [[0, *e[:-1]] for e in ends]
        links[i] = [(ids[0][x], ids[1][y]) for x in range(len(ids[0])) for y in range(len(ids[1])) if starts[0][x] < ends[1][y] and starts[1][y] < ends[0][x]]
        total.update(links[i])
        groups, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids[k], ends[k]) if low < e <= cut) for k in (0, 1)))
            low = cut
        expected[i] = (len(ids[0]), len(ids[1]), len(groups), len(links[i]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    most = {}
    for (x, y), n in total.items():
        most[y] = max(most.get(y, 0), n)
    assert expected[8] == expected[1] and expected[7][0]
    monkeypatch.setattr(token_links, "CHUNK_BYTES", 100)
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, chunk string, n string").repartition(3)
    for r in token_links.align_tokenizers(docs, *FILES).collect():
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == expected.pop(r.doc_id), TEXTS[r.doc_id]
        own = links[r.doc_id]
        assert (r.n_best, r.count_sum) == (sum(total[p] == most[p[1]] for p in own), sum(total[p] for p in own))
    assert not expected
    assert token_links.align_tokenizers(docs.limit(0), *FILES).count() == 0
