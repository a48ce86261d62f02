"""Judges web addresses by host rules and by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over an
address.  A term counts only where it is not part of a longer run of letters.
One strict term rejects an address; soft terms reject it when several different
ones occur.  Rules for hosts and paths go before the vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that mark an address as unwanted on their own.
STRICT_TERMS = ("porn", "xxx", "hentai", "casino", "viagra", "cialis", "escort", "escorts", "warez", "malware", "phishing",
                "onlinecasino", "sexcam", "camgirls", "payday-loans")
#: Terms that mark an address as unwanted when several different ones occur.
SOFT_TERMS = ("adult", "bet", "bets", "betting", "bonus", "cam", "cams", "cheap", "crack", "dating", "free", "gamble", "jackpot",
              "keygen", "loan", "loans", "lottery", "nude", "pills", "poker", "sex", "sexy", "slots", "spam", "torrent", "win")
SOFT_LIMIT = 2


def vocabulary(strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for terms, kind in ((soft, "soft"), (strict, "strict")):
        for term in terms:
            automaton.add_word(term, (term, kind))
    automaton.make_automaton()
    return automaton


def terms_in(url: str, automaton: ahocorasick.Automaton) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``url`` between characters that are not letters.

    Soft terms of which one begins with the other, like loan and loans, count once.
    """
    text = unquote_plus(url).lower()
    found = set()
    for end, (term, kind) in automaton.iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalpha()) and not text[end + 1:end + 2].isalpha():
            found.add((kind, term))
    soft = {term for kind, term in found if kind == "soft"}
    return len(found) - len(soft), sum(not any(term != other and term.startswith(other) for other in soft) for term in soft)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    return re.sub(r"[A-Z]+", lambda m: m.group().lower(), host), path


def matching_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule whose host is ``host`` or a parent domain and whose path begins ``path``."""
    labels, best = host.split("."), None
    for rule in rules:
        name, slash, start = rule.partition("/")
        parts = name.split(".")
        if labels[-len(parts):] == parts and path.startswith(slash + start) and (best is None or len(rule) > len(best)):
            best = rule
    return best


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", soft_limit: int = SOFT_LIMIT,
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS) -> DataFrame:
    """Host, path, rule and verdict of every address, with the counts of terms found.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; ``strict``
    and ``soft`` are the terms of the vocabulary, in lower case.  A null
    address has no host, no path and no terms, and is allowed.
    """
    strict_terms, soft_terms = strict, soft

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = vocabulary(strict_terms, soft_terms)
        for batch in batches:
            rows = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, (strict, soft) = matching_rule(host, path, rules), terms_in(url or "", automaton)
                verdict = rules[rule] if rule else "block" if strict or soft >= soft_limit else "allow"
                rows.append((host, path, rule, verdict, strict, soft))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             [id_column, "host", "path", "rule", "verdict", "strict_terms", "soft_terms"])

    kind = pages.schema[id_column].dataType.simpleString()
    return pages.select(id_column, F.col("url").cast("string")).mapInArrow(
        judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string, strict_terms int, soft_terms int")
