"""Keyword search over the sale-detail table and the search report's figures.

A hit is a sale-detail row of the requested day whose product-name tokens
include every keyword token (see ``functions.text.tokens``).  Shares are
percentages of all hits rounded half up to one decimal with exact integer
arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import contains_all_tokens, tokens
from .ranking import with_positions

GENDERS = [("M", 1), ("F", 2)]
AGE_BANDS = [("under_20", 1), ("20_to_29", 2), ("30_and_over", 3)]
K1, B = 1.2, 0.75


def share(count: Column, total: Column) -> Column:
    """count/total as a percentage, rounded half up to one decimal; 0.0 when total is 0."""
    c, t = count.cast("bigint"), total.cast("bigint")
    tenths = F.floor((c * 2000 + t) / (t * 2))
    return F.when(t > 0, tenths / 10.0).otherwise(F.lit(0.0)).cast("double")


def age_band(age: Column) -> Column:
    return F.when(age < 20, "under_20").when(age < 30, "20_to_29").when(age.isNotNull(), "30_and_over")


def search_hits(sales: DataFrame, day: str, keyword: str | None) -> DataFrame:
    """Rows of ``day`` whose sku_name holds every keyword token."""
    kw = tokens(F.lit(keyword if keyword is not None else ""))
    return sales.where((F.col("dt") == F.to_date(F.lit(day))) & contains_all_tokens(tokens("sku_name"), kw))


def sale_search_total(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def share_counts(hits: DataFrame) -> DataFrame:
    """One row: total and per-gender and per-band hit counts."""
    band = age_band(F.col("user_age"))
    return hits.agg(F.count(F.lit(1)).alias("total"),
                    *[F.count_if(F.col("user_gender") == g).alias(f"g_{g}") for g, _ in GENDERS],
                    *[F.count_if(band == b).alias(f"b_{b}") for b, _ in AGE_BANDS])


def sale_gender_share(hits: DataFrame) -> DataFrame:
    c = share_counts(hits)
    rows = [F.struct(F.lit(g).alias("gender"), F.lit(p).alias("position"), share(F.col(f"g_{g}"), F.col("total")).alias("share"))
            for g, p in GENDERS]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.gender", F.col("r.position").cast("int").alias("position"), "r.share")


def sale_age_band_share(hits: DataFrame) -> DataFrame:
    c = share_counts(hits)
    rows = [F.struct(F.lit(b).alias("band"), F.lit(p).alias("position"), share(F.col(f"b_{b}"), F.col("total")).alias("share"))
            for b, p in AGE_BANDS]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.band", F.col("r.position").cast("int").alias("position"), "r.share")


def sale_search_page(hits: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """Hits at positions (page-1)*size+1 .. page*size by order_detail_id, with ``position``.

    Planned as a top-k (``TakeOrderedAndProject``) bounded by page*size rows.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    offset = (page - 1) * size
    top = hits.orderBy("order_detail_id").limit(offset + size)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy("order_detail_id")).cast("bigint"))
    return numbered.where(F.col("position") > offset).select("position", *hits.columns)


def sales_by_gender_top(hits: DataFrame, n: int = 2) -> DataFrame:
    return (hits.where(F.col("user_gender").isNotNull()).groupBy("user_gender")
            .agg(F.count(F.lit(1)).alias("hits")).orderBy(F.desc("hits"), F.asc("user_gender")).limit(n))


def sales_by_age_top(hits: DataFrame, n: int = 120) -> DataFrame:
    return (hits.where(F.col("user_age").isNotNull()).groupBy("user_age")
            .agg(F.count(F.lit(1)).alias("hits")).orderBy(F.desc("hits"), F.asc("user_age")).limit(n))


def corpus_statistics(sales: DataFrame, keyword_tokens: list[str]) -> tuple[int, float, dict[str, int]]:
    """(N, average token count, rows containing each keyword token) in one aggregation pass."""
    toks = tokens("sku_name")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.size(toks)).alias("avgdl")]
    aggs += [F.count_if(F.array_contains(toks, F.lit(t))).alias(f"df{i}") for i, t in enumerate(keyword_tokens)]
    row = sales.agg(*aggs).first()
    return int(row["n"]), float(row["avgdl"] or 0.0), {t: int(row[f"df{i}"]) for i, t in enumerate(keyword_tokens)}


def keyword_tokens(spark, keyword: str | None) -> list[str]:
    """Tokens of one keyword, with the same rule as product names, deduplicated in order."""
    row = spark.range(1).select(tokens(F.lit(keyword or "")).alias("t")).first()
    return list(dict.fromkeys(row["t"]))


def _term_frequency(toks: Column, term: str) -> Column:
    return F.size(F.filter(toks, lambda x: x == F.lit(term))).cast("double")


def rank_sale_hits(sales: DataFrame, hits: DataFrame, keyword: str | None) -> DataFrame:
    """BM25 (k1 = 1.2, b = 0.75) of each hit's product name; rank by score desc, then id."""
    kws = keyword_tokens(sales.sparkSession, keyword)
    n, avgdl, dfs = corpus_statistics(sales, kws)
    toks = tokens("sku_name")
    dl = F.size(toks)
    score = F.lit(0.0)
    for t in kws:
        idf = float(math.log(1 + (n - dfs[t] + 0.5) / (dfs[t] + 0.5)))
        f = _term_frequency(toks, t)
        norm = f + K1 * (1 - B + B * dl / F.lit(avgdl if avgdl > 0 else 1.0))
        score = score + F.lit(idf) * f * (K1 + 1) / norm
    scored = hits.select("order_detail_id", score.alias("score"))
    return with_positions(scored, [F.desc("score"), F.asc("order_detail_id")], "rank").select("order_detail_id", "score", "rank")


def sale_detail_report(hits: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One row: ``total``, ``stat`` (gender and age-band charts) and ``detail`` (the requested page).

    The page is a bounded top-k of at most ``page * size`` rows, so only that
    many rows are gathered into the ``detail`` array.
    """
    c = share_counts(hits)
    gender = F.struct(F.lit("gender").alias("title"), F.array(*[
        F.struct(F.lit(g).alias("name"), share(F.col(f"g_{g}"), F.col("total")).alias("value")) for g, _ in GENDERS
    ]).alias("options"))
    ages = F.struct(F.lit("age").alias("title"), F.array(*[
        F.struct(F.lit(b).alias("name"), share(F.col(f"b_{b}"), F.col("total")).alias("value")) for b, _ in AGE_BANDS
    ]).alias("options"))
    head = c.select(F.col("total").cast("bigint").alias("total"), F.array(gender, ages).alias("stat"))
    page_rows = sale_search_page(hits, page, size)
    detail = page_rows.agg(F.array_sort(F.collect_list(F.struct(*page_rows.columns))).alias("_d"))
    fields = [c for c in page_rows.columns if c != "position"]
    detail = detail.select(F.transform(F.coalesce("_d", F.array()), lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias("detail"))
    both = head.withColumn("detail", F.lit(None).cast(detail.schema["detail"].dataType)).unionByName(
        detail.select(F.lit(None).cast("bigint").alias("total"), F.lit(None).cast(head.schema["stat"].dataType).alias("stat"),
                      "detail"))
    return both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("total", "stat", "detail")])


def report_json(report: DataFrame) -> DataFrame:
    """The search endpoint's JSON body; null fields are left out."""
    return report.select(F.to_json(F.struct(*report.columns)).alias("json"))
