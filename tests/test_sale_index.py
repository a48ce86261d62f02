"""Searches of the stored index against searches of the table itself."""

import io
import random
from contextlib import redirect_stdout

import pytest

from shoplens.operators import sale_index, search

from .conftest import rows
from .test_search import _sales


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    r = random.Random(4)
    names = ["Red shoe", "red RED shoe", "blue shoe", "红 鞋 red", "", None, "shoe", "red hat with red laces"]
    items = [(f"l{i:03d}", r.choice(names), r.choice(["M", "F", "x", None]), r.choice([0, 19, 20, 29, 30, 70, None]), r.choice(["2025-03-09", "2025-03-10"])) for i in range(300)]
    sales = _sales(spark, items).cache()
    path = str(tmp_path_factory.mktemp("index") / "sales")
    sale_index.write_sale_index(sales, path)
    return sales, path


@pytest.mark.parametrize("keyword", ["red", "SHOE  red", "鞋", "absent", "red absent", "", None])
def test_searches_equal_those_of_the_table(spark, indexed, keyword):
    sales, path = indexed
    hits, found = search.search_hits(sales, "2025-03-10", keyword), sale_index.SaleSearch(spark, path, "2025-03-10", keyword)
    same = lambda a, b: rows(a) == rows(b) and a.columns == b.columns
    assert same(found.total(), search.sale_search_total(hits))
    assert same(found.gender_share(), search.sale_gender_share(hits)) and same(found.age_band_share(), search.sale_age_band_share(hits))
    assert found.top_genders().collect() == search.sales_by_gender_top(hits).collect() and found.top_ages().collect() == search.sales_by_age_top(hits).collect()
    assert same(found.ranked(), search.rank_sale_hits(sales, hits, keyword))
    for page in (1, 3, 50):
        assert same(found.page(page, 7), search.sale_search_page(hits, page, 7))


def test_pages_across_bitmaps(spark, tmp_path):
    sales = _sales(spark, [("a", "red", "M", 1, "2025-03-10")])
    many = spark.range(70_000).selectExpr("lpad(cast(id as string), 6, '0') AS order_detail_id", "if(id % 7 = 0, 'red shoe', 'hat') AS sku_name")
    sales = many.join(sales.drop("order_detail_id", "sku_name")).select(sales.columns)
    sale_index.write_sale_index(sales, str(tmp_path / "index"))
    found = sale_index.SaleSearch(spark, str(tmp_path / "index"), "2025-03-10", "shoe")
    assert found.total().first()["total"] == 10_000
    for page in (1, 469, 470, 1000):  # the first bitmap ends within page 469
        assert rows(found.page(page, 10), "position", "order_detail_id") == [(i + 1, f"{i * 7:06d}") for i in range(page * 10 - 10, page * 10)]


def test_a_search_reads_its_day_and_words_only(spark, indexed):
    out = io.StringIO()
    with redirect_stdout(out):
        sale_index.SaleSearch(spark, indexed[1], "2025-03-10", "red").total().explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(dt" in plan and "EqualTo(term,word:red)" in plan and "sku_name" not in plan
