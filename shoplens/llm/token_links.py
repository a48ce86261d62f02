"""Alignment of two tokenizers: which of their tokens cover the same bytes.

Both tokenizations of a text lie over the same bytes.  Every token points to the
farthest-right token that overlaps it; doubling these steps leads all tokens to the
last token of their group, which ends where both tokenizers have a border.  How
often two ids overlap in the whole corpus then tells which partner is an id's usual
one.

Documents are worked on in chunks of a few megabytes.  A chunk sends each pair of
ids once, with its number, and gets the corpus-wide numbers of its own pairs back,
so no task holds the table of all pairs.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.piece_spans import MARK, piece_encoder
from shoplens.llm.shared import stored
from shoplens.llm.words import slices

CHUNK_BYTES = 2 << 20
#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOW = (1 << 32) - 1


def byte_of_character() -> dict[str, int]:
    """The byte behind each character in the entries of a byte-level vocabulary: printable ones stand for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """Ids of whole texts by a byte-level ``tokenizers`` file; strings of special tokens count as text.

    Where the file's merges make the ids in rising order, as is usual, these are
    the ranks that the faster ``tiktoken`` library needs for the same result.
    """

    def __init__(self, definition: str):
        rules, code = json.loads(definition), byte_of_character()
        entries = rules["model"]["vocab"]
        self.bytes = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            if all(c in code for c in entry):
                self.bytes[number] = bytes(code[c] for c in entry)
        merges = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ranked = (rules["normalizer"] is None and plain.items() <= rules["pre_tokenizer"].items() and not rules["model"].get("ignore_merges")
                  and [entries[a + b] for a, b in merges] == list(range(256, 256 + len(merges))))
        if ranked:
            import tiktoken

            ranks = {self.bytes[i]: i for i in range(256 + len(merges))}
            library = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
            self.encode_one = lambda text: library.encode_to_numpy(text, disallowed_special=())
        else:
            from tokenizers import Tokenizer

            library = Tokenizer.from_str(definition)
            library.encode_special_tokens = True
            self.encode_one = lambda text: library.encode(text, add_special_tokens=False).ids


def terminal_tokens(end_a: np.ndarray, end_b: np.ndarray, start_a: np.ndarray, start_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the last token of its group, by doubling steps to the right.

    Tokens lie end to end.  Where two end together, the one of B is the last.
    """
    n = len(end_a)
    last_b, last_a = np.searchsorted(start_b, end_a) - 1, np.searchsorted(start_a, end_b) - 1
    step = np.concatenate([np.where(end_b[last_b] >= end_a, n + last_b, np.arange(n)),
                           np.where(end_a[last_a] > end_b, last_a, n + np.arange(len(end_b)))]) if n else np.zeros(0, np.int64)
    while True:
        further = step[step]
        if (further == step).all():
            return step
        step = further


class Aligner:
    """Aligns whole texts by two tokenizers."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = ByteEncoder(definition), piece_encoder(model)
        library = self.b.library
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.width_a, self.width_b = (np.array([len(x) for x in table], np.int64) for table in (self.a.bytes, self.bytes_b))
        #: Each id as text, followed by nothing or by the sign between ids, sides or groups.
        self.shown = [f"{i}{sign}" for i in range(max(len(self.a.bytes), len(pieces))) for sign in ("", ",", "|", ";")]

    def tokens(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by A and by B of each text; none where a tokenizer does not give the text's bytes back."""
        decoded = [t.decode() for t in texts]
        ids_a = [np.asarray(self.a.encode_one(" " + t), np.int64) for t in decoded]
        ids_b = [np.array(x, np.int64) for x in self.b.library.encode(decoded, num_threads=1)]
        for i, text in enumerate(texts):
            given_back = self.b.by_chunk and MARK not in text  # such a model changes nothing but spaces
            if not text or not given_back and b"".join(map(self.bytes_b.__getitem__, ids_b[i].tolist())) != b" " + text:
                ids_a[i] = ids_b[i] = np.zeros(0, np.int64)
        return ids_a, ids_b

    def align(self, texts: list[bytes]) -> dict[str, np.ndarray | list[str]]:
        """Counts and groups of each text, and the id pair of every link in the order of the texts."""
        ids_a, ids_b = self.tokens(texts)
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        end_a, end_b = np.cumsum(self.width_a[a]), np.cumsum(self.width_b[b])
        start_a, start_b = end_a - self.width_a[a], end_b - self.width_b[b]
        last = terminal_tokens(end_a, end_b, start_a, start_b)

        first, beyond = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a)
        partners = beyond - first
        row = np.repeat(np.arange(len(a)), partners)
        partner = np.arange(len(row)) - np.repeat(np.cumsum(partners) - partners, partners) + first[row]
        bounds_a, bounds_b = np.append(0, np.cumsum(n_a)), np.append(0, np.cumsum(n_b))
        sums = lambda values, bounds: np.diff(np.append(0, np.cumsum(values))[bounds])

        order = np.lexsort((np.arange(len(last)), last))  # by group: A's tokens, then B's
        group, side = last[order], order >= len(a)
        sign = np.ones(len(order), np.int64)
        sign[:-1][side[1:] != side[:-1]] = 2
        sign[:-1][group[1:] != group[:-1]] = 3
        bounds = bounds_a + bounds_b
        sign[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = 0
        text = (np.concatenate([a, b])[order] * 4 + sign).tolist()
        digests = [hashlib.sha256("".join(map(self.shown.__getitem__, text[x:y])).encode()).hexdigest() if y > x else "" for x, y in zip(bounds.tolist(), bounds[1:].tolist())]
        return {"n_a": n_a, "n_b": n_b, "n_groups": sums(last[len(a):] == len(a) + np.arange(len(b)), bounds_b), "n_links": sums(partners, bounds_a),
                "groups_sha256": digests, "pairs": a[row] << 32 | b[partner]}


_loaded: dict[int, Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, which serves many tasks."""
    key = zlib.crc32(model, zlib.crc32(definition.encode()))
    if key not in _loaded:
        _loaded[key] = Aligner(definition, model)
    return _loaded[key]


OWN = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
LINKED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, pairs array<long>, times array<long>"


def _align_chunks(definition: str, model) -> object:
    """One row per document with its links as positions in its chunk's list of pairs; the chunk's first row holds that list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(definition.value, model.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", CHUNK_BYTES):
                raw, bounds = data.tobytes(), offsets.tolist()
                found = aligner.align([raw[a:b] for a, b in zip(bounds, bounds[1:])])
                pairs, place, times = np.unique(found["pairs"], return_inverse=True, return_counts=True)
                place, ends = place.astype("<u4").tobytes(), np.append(0, np.cumsum(found["n_links"])) * 4
                lists = [pa.array([x] + [None] * (len(rows) - 1), pa.list_(pa.int64())) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), chunk)), rows.column("doc_id"), *(pa.array(found[c]) for c in OWN[1:]),
                     pa.array([place[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary()), *lists],
                    ["chunk", *OWN, "links", "pairs", "times"])
                chunk += 1
    return run


def _total(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the links of one chunk's documents in the numbers of its pairs."""
    at = counts.column("at").to_numpy()
    times, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    times[at], best[at] = counts.column("n").to_numpy(), counts.column("best").to_numpy()
    links = [np.frombuffer(x.as_buffer(), "<u4") if x.is_valid else np.zeros(0, np.uint32) for x in docs.column("links")]
    return pa.table([*(docs.column(c) for c in OWN), pa.array([int(best[x].sum()) for x in links], pa.int64()), pa.array([int(times[x].sum()) for x in links], pa.int64())],
                    names=[*OWN, "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of a byte-level (A) and a SentencePiece tokenizer (B) cover each document.

    A encodes a space and the text, as B puts a space before every text.
    ``n_groups`` counts the groups between common borders, ``n_links`` the pairs of
    overlapping tokens, ``n_best`` the links whose pair of ids is the most frequent
    in the corpus for its id of B (ties included), and ``count_sum`` adds up how
    often the links' pairs occur in the corpus.  ``groups_sha256`` is the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not given back byte by byte by both tokenizers has
    no tokens: zeros and an empty digest.  Repeated rows count as often as they occur.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        shipped = context.broadcast(a.read()), context.broadcast(b.read())
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    aligned = stored(texts.mapInArrow(_align_chunks(*shipped), LINKED), "token-links")

    own = aligned.where("pairs is not null").select(F.col("chunk").alias("part"), F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "found"))
    own = own.select("part", "at", F.col("found.pairs").alias("pair"), F.col("found.times").alias("times"))
    counts = stored(own.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair").bitwiseAND(F.lit(LOW))), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    judged = counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    answers = own.drop("times").join(judged, "pair").select("part", "at", "n", "best")
    return aligned.drop("pairs", "times").groupBy("chunk").cogroup(answers.groupBy("part")).applyInArrow(
        _total, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
