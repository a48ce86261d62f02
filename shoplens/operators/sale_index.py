"""A stored index over the sale-detail table, so that a search reads only its day and words.

Sales are numbered in the order of day and line id, and four tables are stored:

- ``sales``: the rows by day, with their number ``line``;
- ``marks``: per day, the lines that hold a word or a buyer's gender or age, as bitmaps
  of 32,768 lines; totals and shares come from intersected bitmaps;
- ``postings``: per day and word, how often each line holds the word, for ranking;
- ``words`` and ``size``: how many lines of all days hold a word, and the number and mean length of all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import contains_all_tokens, tokens
from .ranking import with_positions
from .search import AGE_BANDS, B, GENDERS, K1, age_band, keyword_tokens, share

LINES = 32_768  # of one bitmap
WORD, GENDER, AGE = "word:", "gender:", "age:"


def write_sale_index(sales: DataFrame, path: str) -> None:
    """Store the index of a sale-detail table in the new folder ``path``."""
    spark = sales.sparkSession
    numbered = with_positions(sales.hint("rebalance"), [F.asc("dt"), F.asc("order_detail_id")], "line")
    numbered.repartitionByRange("dt", "line").sortWithinPartitions("dt", "line").write.partitionBy("dt").parquet(f"{path}/sales")
    rows = spark.read.schema(numbered.schema).parquet(f"{path}/sales").withColumn("_words", tokens("sku_name"))

    labels = [F.concat(F.lit(GENDER), "user_gender"), F.concat(F.lit(AGE), F.col("user_age").cast("string"))]
    terms = F.concat(F.transform(F.array_distinct("_words"), lambda w: F.concat(F.lit(WORD), w)), F.array_compact(F.array(*labels)))
    marks = (rows.select("dt", "line", F.explode(terms).alias("term")).groupBy("dt", "term", F.bitmap_bucket_number("line").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("line")).alias("lines")))
    marks.repartitionByRange("dt", "term", "bucket").sortWithinPartitions("dt", "term", "bucket").write.partitionBy("dt").parquet(f"{path}/marks")

    found = rows.select("dt", "line", "order_detail_id", F.size("_words").alias("length"), "_words", F.explode(F.array_distinct("_words")).alias("word"))
    times = F.size(F.filter("_words", lambda w: w == F.col("word")))
    postings = found.select("dt", "word", "line", "order_detail_id", "length", times.alias("times"))
    postings.repartitionByRange("dt", "word", "line").sortWithinPartitions("dt", "word", "line").write.partitionBy("dt").parquet(f"{path}/postings")
    counted = spark.read.schema(postings.schema).parquet(f"{path}/postings").groupBy("word").agg(F.count("*").alias("lines"))
    counted.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words")
    rows.agg(F.count("*").alias("lines"), F.avg(F.size("_words")).alias("length")).write.parquet(f"{path}/size")


class SaleSearch:
    """Searches of one day for the lines whose product name holds every word of a keyword."""

    def __init__(self, spark: SparkSession, index: str, day: str, keyword: str | None):
        self.spark, self.index = spark, index
        self.day, self.words = F.col("dt") == F.to_date(F.lit(day)), keyword_tokens(spark, keyword)

    def _of_day(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.index}/{table}").where(self.day)

    def _hits(self) -> DataFrame:
        """Bitmaps of the hits: lines marked for all words."""
        marks = self._of_day("marks").where(F.col("term").isin([WORD + w for w in self.words]))
        return marks.groupBy("bucket").agg(F.bitmap_and_agg("lines").alias("lines"), F.count("*").alias("n")).where(F.col("n") == max(1, len(self.words))).drop("n")

    def _hits_by(self, label: str) -> DataFrame:
        """Number of hits per ``value`` of a label (``GENDER`` or ``AGE``)."""
        marks = self._of_day("marks").where(F.col("term").startswith(label))
        both = marks.join(self._hits().withColumnRenamed("lines", "hits"), "bucket").select("term", "bucket", F.explode(F.array("lines", "hits")).alias("lines"))
        common = both.groupBy("term", "bucket").agg(F.bitmap_and_agg("lines").alias("lines"))
        counts = common.groupBy(F.substring("term", len(label) + 1, 1 << 30).alias("value")).agg(F.sum(F.bitmap_count("lines")).alias("hits"))
        return counts.where("hits > 0")

    def total(self) -> DataFrame:
        return self._hits().agg(F.coalesce(F.sum(F.bitmap_count("lines")), F.lit(0)).cast("bigint").alias("total"))

    def _shares(self, values: DataFrame, names: list[tuple[str, int]], column: str) -> DataFrame:
        """Share of all hits for each of ``names``, from counted ``value``s."""
        per_name = values.agg(*[F.coalesce(F.sum(F.when(F.col("value") == n, F.col("hits"))), F.lit(0)).alias(f"n{p}") for n, p in names])
        rows = F.array(*[F.struct(F.lit(n).alias(column), F.lit(p).cast("int").alias("position"), F.col(f"n{p}").alias("hits")) for n, p in names])
        one = per_name.select(F.lit(1).alias("_one"), F.explode(rows).alias("r")).join(self.total().withColumn("_one", F.lit(1)), "_one")
        return one.select(f"r.{column}", "r.position", share(F.col("r.hits"), F.col("total")).alias("share"))

    def gender_share(self) -> DataFrame:
        return self._shares(self._hits_by(GENDER), GENDERS, "gender")

    def age_band_share(self) -> DataFrame:
        return self._shares(self._hits_by(AGE).withColumn("value", age_band(F.col("value").cast("int"))), AGE_BANDS, "band")

    def top_genders(self, n: int = 2) -> DataFrame:
        return self._hits_by(GENDER).select(F.col("value").alias("user_gender"), "hits").orderBy(F.desc("hits"), F.asc("user_gender")).limit(n)

    def top_ages(self, n: int = 120) -> DataFrame:
        return self._hits_by(AGE).select(F.col("value").cast("int").alias("user_age"), "hits").orderBy(F.desc("hits"), F.asc("user_age")).limit(n)

    def page(self, page: int = 1, size: int = 10) -> DataFrame:
        """The hits at positions (page-1)*size+1 .. page*size by line id, with ``position``.

        The bitmaps' counts tell which of them hold the page, so only the rows
        of these are read, however deep the page lies.
        """
        if page < 1 or size < 1:
            raise ValueError("page and size start at 1")
        first, last = (page - 1) * size, page * size
        before, needed = 0, []
        counts = self._hits().select("bucket", F.bitmap_count("lines").alias("n")).orderBy("bucket")
        for r in counts.toLocalIterator():  # one row per 32,768 lines of the day, up to the page
            if before >= last:
                break
            if before + r["n"] > first:
                needed.append((r["bucket"], before))
            before += r["n"]
        skipped = first - (needed[0][1] if needed else 0)
        low, high = (needed[0][0], needed[-1][0]) if needed else (1, 0)
        # bitmap number b holds the lines (b - 1) * LINES + 1 to b * LINES
        rows = self._of_day("sales").where(F.col("line").between((low - 1) * LINES + 1, high * LINES) & contains_all_tokens(tokens("sku_name"), F.array(*map(F.lit, self.words)).cast("array<string>")))
        top = rows.orderBy("line").limit(skipped + size).withColumn("position", F.row_number().over(Window.orderBy("line")).cast("bigint"))
        columns = [c for c in rows.columns if c not in ("line", "dt")]
        return top.where(F.col("position") > skipped).select((F.col("position") + (first - skipped)).alias("position"), *columns, "dt")

    def ranked(self) -> DataFrame:
        """BM25 score and rank of every hit, by score and then line id."""
        size = self.spark.read.parquet(f"{self.index}/size").first()
        words = self.spark.read.parquet(f"{self.index}/words").where(F.col("word").isin(self.words))
        lines = {r["word"]: r["lines"] for r in words.collect()}  # one row per word of the keyword
        own = self._of_day("postings").where(F.col("word").isin(self.words))
        times = [F.max(F.when(F.col("word") == w, F.col("times"))).cast("double").alias(f"f{i}") for i, w in enumerate(self.words)]
        hits = own.groupBy("line", "order_detail_id").agg(F.count("*").alias("n"), F.max("length").alias("length"), *times).where(F.col("n") == max(1, len(self.words)))
        score = F.lit(0.0)
        for i, w in enumerate(self.words):
            rarity = math.log(1 + (size["lines"] - lines.get(w, 0) + 0.5) / (lines.get(w, 0) + 0.5))
            f = F.col(f"f{i}")
            score = score + F.lit(rarity) * f * (K1 + 1) / (f + K1 * (1 - B + B * F.col("length") / F.lit(size["length"] or 1.0)))
        scored = hits.select("order_detail_id", score.alias("score"))
        return with_positions(scored, [F.desc("score"), F.asc("order_detail_id")], "rank").select("order_detail_id", "score", "rank")
