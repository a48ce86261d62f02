"""Text rules of the shop: phone masking, amounts, strict date-time checks, search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space, also used to trim amounts and prices.
WHITESPACE = " \t\n\r"

# One token per Han character, or per maximal run of other letters/digits of any script.
TOKEN_PATTERN = r"(\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(tel) -> Column:
    """First 3 characters, '****', then everything from the 8th on; null stays null."""
    t = _col(tel)
    # substring from position 8 to the end; empty when the text is shorter
    return F.concat(F.substring(t, 1, 3), F.lit("****"), F.substring(t, 8, 1 << 30))


def parse_amount(text) -> Column:
    """Decimal(18,2) value of trimmed text; null when empty or not a number."""
    trimmed = F.btrim(_col(text), F.lit(WHITESPACE))
    return F.when(trimmed != "", trimmed.try_cast("decimal(18,2)"))


def is_datetime_text(text) -> Column:
    """True when text is a real 'yyyy-MM-dd HH:mm:ss' date-time."""
    t = _col(text)
    shape = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.coalesce(shape & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), F.lit(False))


def is_date_text(text) -> Column:
    """True when text is a real 'yyyy-MM-dd' calendar date."""
    t = _col(text)
    shape = t.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.coalesce(shape & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), F.lit(False))


def date_of_text(text) -> Column:
    """'yyyy-MM-dd' text -> date, null when not a real date."""
    t = _col(text)
    return F.when(is_date_text(t), F.try_to_date(t, "yyyy-MM-dd"))


def tokens(text) -> Column:
    """Search tokens: lower-cased Han characters and runs of other letters or digits."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 1)


def contains_all_tokens(name_tokens, keyword_tokens) -> Column:
    """Every keyword token occurs among the name tokens; no keyword tokens matches nothing."""
    kw = _col(keyword_tokens)
    names = _col(name_tokens)
    return (F.size(kw) > 0) & F.forall(kw, lambda t: F.array_contains(names, t))
