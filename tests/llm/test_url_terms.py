"""The vocabulary of unwanted addresses. All addresses are made up."""

from shoplens.llm import url_rules


def test_forms_of_a_word_count_once_and_the_vocabulary_can_be_replaced(spark):
    urls = ["http://a.example/loan/loans", "http://a.example/loan/poker", "http://a.example/kettle", "http://a.example/casino", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = lambda **terms: [r.verdict for r in url_rules.judge_urls(pages, {}, **terms).orderBy("page_id").collect()]
    assert verdicts() == ["allow", "block", "allow", "block", "allow"]
    assert verdicts(strict=("kettle",), soft=()) == ["allow", "allow", "block", "allow", "allow"]
