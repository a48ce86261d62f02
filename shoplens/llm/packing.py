"""Packs tokenized documents end to end into training sequences of a fixed length.

The corpus is one long row of tokens, cut every ``length`` tokens.  A first pass
tokenizes the documents and stores them with their place in their partition.
The partitions' token totals, summed up, then place every document in the whole
row, and a second pass cuts each at the borders of the sequences.  Only the last
sequence is not full.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import PART, partition_offsets, stored

END_ID = 1
CACHED_WORDS = 400_000
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin letters and the ASCII signs after it, which every pattern here treats apart.
LATIN_WORD = re.compile(rf"([{LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")


class WordTokenizer:
    """Encodes whole texts with a ``tokenizers`` file whose tokens never span white space.

    Each different word is encoded once by the library and then looked up, up
    to ``CACHED_WORDS`` words at a time.  Words of Latin letters go straight to
    the library's model, as normalising them is a matter of single letters.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.by_word = can_split_at_spaces(json.loads(definition))
        self.known: dict[bytes, bytes] = {}
        self.cores: dict[str, bytes] = {}
        self.letters = {ord(c): self._as_symbols(c) for c in map(chr, range(65, 256)) if re.match(f"[{LATIN}]", c)} if self.by_word else {}

    def _as_symbols(self, letter: str) -> str:
        """A letter as the model sees it, after the normaliser and the splitter."""
        lib = self.library
        text = lib.normalizer.normalize_str(letter) if lib.normalizer else letter
        return "".join(part for part, _ in lib.pre_tokenizer.pre_tokenize_str(text))

    def _learn(self, words: list[bytes]) -> None:
        """Encode words not met so far."""
        others = []
        for word in words:
            latin = LATIN_WORD.fullmatch(word.decode())
            if not latin:
                others.append(word)
                continue
            core, tail = latin.groups()
            symbols = core.translate(self.letters)
            if symbols not in self.cores:
                self.cores[symbols] = np.array([t.id for t in self.library.model.tokenize(symbols)], "<u4").tobytes()
            if tail and tail not in self.cores:
                self.cores[tail] = np.array(self.library.encode(tail, add_special_tokens=False).ids, "<u4").tobytes()
            self.known[word] = self.cores[symbols] + (self.cores[tail] if tail else b"")
        for word, e in zip(others, self.library.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            self.known[word] = np.array(e.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        words = [t.split() for t in texts]
        new = set().union(*words) - self.known.keys()
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                self.cores.clear()
                new = set().union(*words)
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


def can_split_at_spaces(definition: dict) -> bool:
    """Whether encoding word by word gives the ids of the whole text.

    True where every step treats ASCII white space as a border: the text is
    normalised character by character, and the split pattern drops white space.
    """
    normal = definition.get("normalizer") or {}
    before = definition.get("pre_tokenizer") or {}
    steps = before.get("pretokenizers") or [before]
    split, rest = steps[0], steps[1:]
    return (all(n.get("type") in ("NFC", "NFD", "Lowercase", "Replace") for n in normal.get("normalizers", [normal]))
            and split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert") is True
            and split["pattern"].get("Regex", " ").endswith(r"[^\s\p{L}\p{N}]+") and " " not in split["pattern"]["Regex"]
            and all(s.get("type") == "ByteLevel" and not s.get("add_prefix_space") and not s.get("use_regex") for s in rest)
            and not definition.get("post_processor"))


_loaded: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which serves many tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Stored tokens of every document: partition, tokens before it there, ``doc_id``, ``ids`` (4 bytes each), ``doc_tokens``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from shoplens.llm.words import slices

        tokenizer, part, before = _tokenizer(shipped.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                raw, bounds = data.tobytes(), offsets.tolist()
                ids = [i + end for i in tokenizer.encode([raw[a:b] for a, b in zip(bounds, bounds[1:])])]
                counts = np.array([len(i) // 4 for i in ids], np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(counts)],
                    [PART, "before", "doc_id", "ids", "doc_tokens"])

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, f"{PART} int, before long, doc_id long, ids binary, doc_tokens long"), "tokens")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``ids_crc32`` covers the piece's ids as little-endian unsigned
    32-bit numbers, and ``ids`` (if asked for) holds them.  Every document ends
    with ``end_id``; a null or empty text is just that token.  Repeated rows and
    null ids are packed like any other row; an empty table gives no pieces.
    """
    tokens = tokenize(docs, tokenizer_file, end_id)
    totals = {r[PART]: r["n"] for r in tokens.groupBy(PART).agg(F.sum("doc_tokens").alias("n")).collect()}
    bases, _ = partition_offsets(docs.sparkSession, totals)
    placed = tokens.join(F.broadcast(bases), PART).select("doc_id", "ids", "doc_tokens", (F.col("before") + F.col("__base")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, at = (batch.column(c).to_numpy() for c in ("doc_tokens", "at"))
            first, last = at // length, (at + total - 1) // length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(total)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
            lo, hi = np.maximum(at[row], sequence * length), np.minimum((at + total)[row], (sequence + 1) * length)
            start, size = lo - at[row], hi - lo
            ids = [memoryview(x.as_buffer()) for x in batch.column("ids")]
            parts = [ids[r][4 * a:4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), size.tolist())]
            columns = [batch.column("doc_id").take(pa.array(row)), start, size, [zlib.crc32(p) for p in parts], total[row], sequence, lo - sequence * length]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                flat = np.frombuffer(b"".join(parts), "<u4").astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(flat)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.mapInArrow(cut, schema + (", ids array<int>" if with_ids else ""))
