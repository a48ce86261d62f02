"""Answering a batch of logged sale-detail search requests in one Spark job.

Each request's keyword tokens are joined to the product-name tokens of the
sale rows of its day (an inverted-index style equi-join on (day, token));
a sale is a hit when it matches as many distinct tokens as the keyword has.
This touches only rows sharing a token with some request instead of pairing
every request with every sale of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..operators.search import age_band, share

DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
SPREAD = 64


def split_sale_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(served, rejected) 'sale_detail' requests; served rows carry ``day``, ``kw``, ``page``, ``size``."""
    r = requests.where(F.col("endpoint") == "sale_detail")
    date_ok = F.coalesce(F.col("req_date").rlike(DATE_SHAPE) & F.try_to_date("req_date", "yyyy-MM-dd").isNotNull(), F.lit(False))
    reason = (F.when(~date_ok, F.lit("bad_date"))
              .when(F.coalesce(F.col("start_page") < 1, F.lit(True)), F.lit("bad_page"))
              .when(F.coalesce(F.col("page_size") < 1, F.lit(True)), F.lit("bad_page_size")))
    r = r.withColumn("reason", reason)
    served = r.where(F.col("reason").isNull()).select(
        "request_id", F.to_date("req_date").alias("day"),
        F.array_distinct(tokens(F.coalesce(F.col("keyword"), F.lit("")))).alias("kw"),
        F.col("start_page").cast("bigint").alias("page"), F.col("page_size").cast("bigint").alias("size"))
    rejected = r.where(F.col("reason").isNotNull()).select("request_id", "req_date", "start_page", "page_size", "reason")
    return served, rejected


def with_search(served: DataFrame) -> DataFrame:
    """Adds ``search``: equal for requests that look for the same words on the same day."""
    return served.withColumn("search", F.concat_ws("\n", F.col("day").cast("string"), F.array_sort("kw")))


def search_hits(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """``search, depth, order_detail_id, user_gender, user_age`` for every hit of each distinct search.

    ``depth`` is the last position that a request of the search asks for.
    """
    searches = requests.where(F.size("kw") > 0).groupBy("search", "day").agg(
        F.first("kw").alias("kw"), F.max(F.col("page") * F.col("size")).alias("depth"))
    words = searches.select("search", "day", "depth", F.size("kw").alias("n_kw"), F.explode("kw").alias("token"))
    days = requests.select(F.col("day").alias("dt")).distinct()
    sale_tok = (sales.join(days, "dt", "left_semi")
                .select("order_detail_id", F.col("dt").alias("day"), "user_gender", "user_age",
                        F.explode(F.array_distinct(tokens("sku_name"))).alias("token")))
    matched = (sale_tok.join(words, ["day", "token"])
               .groupBy("search", "depth", "order_detail_id", "user_gender", "user_age", "n_kw").agg(F.count(F.lit(1)).alias("m")))
    return matched.where(F.col("m") == F.col("n_kw")).drop("m", "n_kw")


def first_hits(hits: DataFrame) -> DataFrame:
    """The hits of each search up to its ``depth``, with their ``position`` by line id.

    A popular search is first cut down in ``SPREAD`` parts, so that no task
    sorts all of its hits.
    """
    part = F.pmod(F.xxhash64("order_detail_id"), F.lit(SPREAD))
    place = lambda *keys: F.row_number().over(Window.partitionBy("search", *keys).orderBy("order_detail_id"))
    near = hits.select("search", "depth", "order_detail_id", part.alias("part")).withColumn("place", place("part"))
    ranked = near.where(F.col("place") <= F.col("depth")).withColumn("position", place())
    return ranked.where(F.col("position") <= F.col("depth")).select("search", "order_detail_id", "position")


def sale_reports_for_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Total, shares and page ids for every served search request; equal searches are worked out once."""
    served = with_search(split_sale_requests(requests)[0])
    hits = search_hits(served, sales)
    band = age_band(F.col("user_age"))
    counts = hits.groupBy("search").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("user_gender") == "M").alias("m"), F.count_if(F.col("user_gender") == "F").alias("f"),
        F.count_if(band == "under_20").alias("b1"), F.count_if(band == "20_to_29").alias("b2"),
        F.count_if(band == "30_and_over").alias("b3"))
    last = F.col("page") * F.col("size")
    paged = (first_hits(hits).join(served.select("search", "request_id", "page", "size"), "search")
             .where((F.col("position") > last - F.col("size")) & (F.col("position") <= last))
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct("position", "order_detail_id"))).alias("_p")))
    out = served.select("request_id", "search").join(counts, "search", "left").join(paged, "request_id", "left")
    t = F.coalesce(F.col("total"), F.lit(0))
    return out.select(
        "request_id", t.cast("bigint").alias("total"),
        share(F.coalesce("m", F.lit(0)), t).alias("share_m"), share(F.coalesce("f", F.lit(0)), t).alias("share_f"),
        share(F.coalesce("b1", F.lit(0)), t).alias("share_under_20"), share(F.coalesce("b2", F.lit(0)), t).alias("share_20_to_29"),
        share(F.coalesce("b3", F.lit(0)), t).alias("share_30_and_over"),
        F.transform(F.coalesce("_p", F.array()), lambda p: p["order_detail_id"]).cast("array<string>").alias("page_ids"))
