"""SentencePiece encoding that keeps each piece's place in the original text.

A model normalises a text before it cuts it into pieces.  Here the compiled
character map of the model is applied by longest prefix, and every normalised
byte remembers the source bytes it came from.  The pieces, which lie end to end
in the normalised text, are projected back through that alignment to spans of
original bytes.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import slices

MARK = "▁".encode()  # stands for a space in pieces
CACHED_CHUNKS = 300_000
#: Between two chunks, no piece can begin in one and end in the other (checked for each model).
CHUNKS = re.compile(rb" *(?:[A-Za-z]|\xc3[\x80-\xbf])+(?=[!-/:-@\[-`{-~])| *[^ \n]+|\n| +")
#: What a piece must not hold for that: a space after something else, a line feed, or a sign after a letter.
INNER_BORDER = re.compile("[^▁]▁|\n|[A-Za-zÀ-ÿ][!-/:-@\\[-`{-~]")


class CharacterMap:
    """The compiled map of a model: a double-array trie of source strings, and their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.targets = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``text[at:]``, and what replaces it."""
        best, units = None, self.units
        node = self._child_base(units[0]) if units else 0
        for end in range(at, len(text) if units else at):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._child_base(unit)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                best = end + 1 - at, self.targets[start:self.targets.index(b"\0", start)]
        return best

    @staticmethod
    def _child_base(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceEncoder:
    """Encodes texts as the sentencepiece library does, with an end id only, and finds the pieces' source spans."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rules, self.map = spec.normalizer_spec, CharacterMap(spec.normalizer_spec.precompiled_charsmap)
        byte = re.compile(r"<0x[0-9A-F]{2}>")
        self.widths = np.array([1 if p.type == p.BYTE and byte.fullmatch(p.piece) else len(p.piece.encode()) for p in spec.pieces], np.int64)
        plain = not self.map.units and self.rules.escape_whitespaces and not self.rules.remove_extra_whitespaces and self.rules.add_dummy_prefix
        self.by_chunk = (plain and spec.trainer_spec.byte_fallback and not spec.trainer_spec.treat_whitespace_as_suffix
                         and not any(p.type == p.USER_DEFINED or p.type == p.NORMAL and INNER_BORDER.search(p.piece) for p in spec.pieces))
        self.end, self.chunks = self.library.eos_id(), {}
        self.widths[self.end] = 0  # the end id stands for no text
        self.decimals = [str(i) for i in range(len(self.widths))]

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the source position where it begins."""
        rules = self.rules
        if not self.map.units and not rules.remove_extra_whitespaces:
            source = np.frombuffer(text, np.uint8)
            widths = np.where(source == 32, len(MARK), 1) if rules.escape_whitespaces else np.ones(len(source), np.int64)
            at = np.append(np.repeat(np.arange(len(source)), widths), len(source))
            lead = bool(text) and rules.add_dummy_prefix
            shown = (b" " if lead else b"") + text
            return (shown.replace(b" ", MARK) if rules.escape_whitespaces else shown), np.concatenate([np.zeros(len(MARK) * lead, np.int64), at])
        parts, at = [], 0
        while at < len(text):
            found = self.map.longest(text, at)
            if found is None:
                width = next(n for n, top in ((1, 0x80), (2, 0xE0), (3, 0xF0), (4, 0x100)) if text[at] < top)
                found = width, text[at:at + width]
            parts.append((at, found[1]))
            at += found[0]
        if rules.remove_extra_whitespaces:
            kept = []
            for place, shown in parts:
                for i in range(0, len(shown)):
                    if shown[i:i + 1] != b" " or kept and kept[-1][1] != b" ":
                        kept.append((place, shown[i:i + 1]))
            while kept and kept[-1][1] == b" ":
                at = kept.pop()[0]
            parts = kept
        if parts and rules.add_dummy_prefix:
            parts.insert(0, (parts[0][0], b" "))
        parts = [(place, shown.replace(b" ", MARK) if rules.escape_whitespaces else shown) for place, shown in parts]
        return b"".join(s for _, s in parts), np.array([p for p, s in parts for _ in s] + [at], np.int64)

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        """Ids of each text with the end id.  Chunks that the model treats apart are encoded once and looked up.

        A text that itself holds the mark for spaces is encoded whole, as a piece may join the mark and a space.
        """
        whole = [i for i, t in enumerate(texts) if not self.by_chunk or MARK in t]
        if whole:
            out = dict(zip(whole, ([*ids, self.end] for ids in self.library.encode([texts[i].decode() for i in whole], num_threads=1))))
            rest = [i for i in range(len(texts)) if i not in out]
            out.update(zip(rest, self.encode([texts[i] for i in rest]) if rest else []))
            return [out[i] for i in range(len(texts))]
        cut = [CHUNKS.findall(b" " + t) if t else [] for t in texts]
        new = set().union(*cut) - self.chunks.keys()
        if len(self.chunks) + len(new) > CACHED_CHUNKS:
            self.chunks.clear()
            new = set().union(*cut)
        # The library puts a space before every text: drop the chunk's own, or the piece made for it.
        spaced = [c for c in new if c[:1] == b" " and len(c) > 1]
        for chunk, ids in zip(spaced, self.library.encode([c[1:].decode() for c in spaced], num_threads=1)):
            self.chunks[chunk] = ids
        for chunk in new.difference(spaced):
            self.chunks[chunk] = [self.library.piece_to_id(MARK.decode())] if chunk == b" " else self._bare(chunk)
        end = [self.end]
        return [list(chain(chain.from_iterable(map(self.chunks.__getitem__, c)), end)) for c in cut]

    def _bare(self, chunk: bytes) -> list[int]:
        """Ids of a chunk that begins without a space, as after a line feed."""
        lead, ids = self.library.piece_to_id(MARK.decode()), self.library.encode(b"\n".decode() + chunk.decode())
        skip = len(self.library.encode("\n"))
        return ids[skip:] if chunk != b"\n" else [i for i in ids[:skip] if i != lead]

    def spans(self, text: bytes, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one original byte of each piece; the end id has an empty span at the end."""
        shown, source = self.normalise(text)
        ends = np.cumsum(self.widths[np.array(ids)])
        if not len(shown) == ends[-1]:
            raise ValueError("the pieces do not cover the normalised text")
        bounds = source[np.concatenate([[0], ends])]
        return bounds[:-1], bounds[1:]


_loaded: dict[bytes, PieceEncoder] = {}


def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this Python worker, which serves many tasks."""
    key = hashlib.sha256(model).digest()
    if key not in _loaded:
        _loaded[key] = PieceEncoder(model)
    return _loaded[key]


Emit = Callable[[PieceEncoder, list[bytes], list[list[int]]], list[pa.Array]]


def _map_encoded(docs: DataFrame, model_file: str, emit: Emit, columns: str) -> DataFrame:
    with open(model_file, "rb") as f:
        shipped = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shipped.value)
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                raw, bounds = data.tobytes(), offsets.tolist()
                texts = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *emit(encoder, texts, encoder.encode(texts))], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, {columns}")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and each piece's source bytes ``span_start`` and ``span_end``.

    A null text counts as empty and gives just the end id.  Repeated rows give
    repeated results; other columns of ``docs`` are ignored.
    """
    def emit(encoder: PieceEncoder, texts: list[bytes], ids: list[list[int]]) -> list[pa.Array]:
        spans = [encoder.spans(t, i) for t, i in zip(texts, ids)]
        return [pa.array(ids, pa.list_(pa.int32())), *(pa.array([s[k] for s in spans], pa.list_(pa.int32())) for k in (0, 1))]

    return _map_encoded(docs, model_file, emit, "ids array<int>, span_start array<int>, span_end array<int>")


def encoded_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Digests of what ``encode_documents`` returns and of the decoded text, to compare runs without storing the ids.

    ``spans_crc`` sums up the source spans of all pieces.
    """
    sha = lambda b: hashlib.sha256(b).hexdigest()

    def emit(encoder: PieceEncoder, texts: list[bytes], ids: list[list[int]]) -> list[pa.Array]:
        import zlib

        return [pa.array([len(i) for i in ids], pa.int64()),
                pa.array([sha(" ".join(map(encoder.decimals.__getitem__, i)).encode()) for i in ids]),
                pa.array([sha(encoder.library.decode(i).encode()) for i in ids]),
                pa.array([zlib.crc32(np.concatenate(encoder.spans(t, i)).astype("<u4").tobytes()) for t, i in zip(texts, ids)], pa.int64())]

    return _map_encoded(docs, model_file, emit, "n_tokens long, ids_sha256 string, decoded_sha256 string, spans_crc long")
