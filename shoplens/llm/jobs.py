"""Corpus jobs: each takes a session and a folder of Parquet tables and returns its result.

Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (block_names, line_quality, near_duplicates, near_vectors, ngram_perplexity, packing, permuted_shards, piece_spans, pseudonyms, token_links,
                          url_rules, whitening)
from shoplens.sources.tables import read_table as table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
HELD_OUT, GOOD_SCORE = 5, 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret named by ``PSEUDONYM_KEY``; without one, a new secret, so that pseudonyms agree within this run only."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again."""
    return piece_spans.encoded_digests(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents of equal text and the one to keep."""
    return block_names.exact_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learnt from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % HELD_OUT == 0
    model = line_quality.train(docs, table(spark, folder, "labels"), usable=~held_out("doc_id"))
    return line_quality.score(docs, model).select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens; lists where each piece lies."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in all documents by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), pseudonym_key())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by repetition and by the perplexity band of its language."""
    return ngram_perplexity.judge(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal row counts."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select("doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return permuted_shards.shard(docs, ["doc_id", "text_crc32", "size"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of all embeddings along their 32 main directions, each with variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"), components=32)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of the byte-level and the SentencePiece tokenizer in every document."""
    return token_links.align_tokenizers(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings of each label whose cosine is at least 0.98."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), cosine=0.98)
