import datetime
import math

from shoplens.operators import search
from shoplens.plans import search_reports

from .conftest import rows

SALE_SCHEMA = ("order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
               "sku_id string, user_gender string, user_age int, user_level string, sku_price decimal(18,2), "
               "sku_name string, dt date")


def _sales(spark, items):
    data = [(i, "o", "1001", "t", "u", "s", g, a, "1", None, name, datetime.date.fromisoformat(d))
            for i, name, g, a, d in items]
    return spark.createDataFrame(data, SALE_SCHEMA)


def test_hits_shares_and_pages(spark):
    items = [(f"l{i:02d}", "Red Widget" if i % 2 else "red　widget pro", "M" if i < 8 else "F", [0, 19, 25, 40][i % 4],
              "2025-03-10") for i in range(12)]
    items += [("x1", "Widget RED", None, 0, "2025-03-09"), ("x2", "red", "M", 30, "2025-03-10")]
    sales = _sales(spark, items)
    hits = search.search_hits(sales, "2025-03-10", "widget  RED")
    assert search.sale_search_total(hits).first()["total"] == 12
    assert rows(search.sale_gender_share(hits)) == [("F", 2, 33.3), ("M", 1, 66.7)]
    assert rows(search.sale_age_band_share(hits)) == [("20_to_29", 2, 25.0), ("30_and_over", 3, 25.0), ("under_20", 1, 50.0)]
    pages = [rows(search.sale_search_page(hits, p, 5), "position", "order_detail_id") for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [5, 5, 2, 0]
    assert [i for p in pages for _, i in p] == sorted(f"l{i:02d}" for i in range(12))
    assert search.sale_search_total(search.search_hits(sales, "2025-03-10", "  ")).first()["total"] == 0
    assert [tuple(r) for r in search.sales_by_gender_top(hits).collect()] == [("M", 8), ("F", 4)]


def test_bm25_matches_formula(spark):
    names = ["red red shoe", "red shoe with laces", "blue shoe", "red hat", "red"]
    sales = _sales(spark, [(f"l{i}", n, "M", 30, "2025-03-10") for i, n in enumerate(names)])
    hits = search.search_hits(sales, "2025-03-10", "red shoe")
    got = {r["order_detail_id"]: (r["score"], r["rank"]) for r in search.rank_sale_hits(sales, hits, "red shoe").collect()}
    toks = [n.split() for n in names]
    n_docs, avgdl = len(toks), sum(map(len, toks)) / len(toks)

    def score(doc):
        s = 0.0
        for t in ("red", "shoe"):
            df = sum(t in d for d in toks)
            f = doc.count(t)
            s += math.log(1 + (n_docs - df + 0.5) / (df + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(doc) / avgdl))
        return s
    expected = {f"l{i}": score(toks[i]) for i in (0, 1)}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k][0], v, rel_tol=1e-12)
    assert sorted(got, key=lambda k: got[k][1]) == sorted(expected, key=lambda k: (-expected[k], k))


def test_request_batch_matches_single_searches(spark):
    items = [(f"l{i:02d}", ["red shoe", "blue shoe", "red hat"][i % 3], "M" if i % 2 else "F", 18 + i, "2025-03-10")
             for i in range(20)]
    sales = _sales(spark, items)
    req = spark.createDataFrame([
        (1, "sale_detail", "2025-03-10", "red", 2, 3), (2, "sale_detail", "2025-03-10", None, 1, 5),
        (3, "sale_detail", "2025/03/10", "red", 1, 5), (4, "sale_detail", "2025-03-10", "shoe RED", 1, 100),
        (5, "sale_detail", "2025-03-10", "red", 0, 5), (6, "realtime-total", "2025-03-10", None, None, None),
    ], "request_id long, endpoint string, req_date string, keyword string, start_page int, page_size int")
    out = {r["request_id"]: r for r in search_reports.sale_reports_for_requests(req, sales).collect()}
    assert sorted(out) == [1, 2, 4]
    for rid, kw, page, size in [(1, "red", 2, 3), (4, "shoe RED", 1, 100)]:
        hits = search.search_hits(sales, "2025-03-10", kw)
        assert out[rid]["total"] == hits.count()
        shares = dict(rows(search.sale_gender_share(hits), "gender", "share"))
        assert (out[rid]["share_m"], out[rid]["share_f"]) == (shares["M"], shares["F"])
        page_ids = [i for _, i in rows(search.sale_search_page(hits, page, size), "position", "order_detail_id")]
        assert out[rid]["page_ids"] == page_ids
    assert out[2]["total"] == 0 and out[2]["page_ids"] == [] and out[2]["share_m"] == 0.0
    _, rejected = search_reports.split_sale_requests(req)
    assert rows(rejected, "request_id", "reason") == [(3, "bad_date"), (5, "bad_page")]


def test_single_request_report_and_json(spark):
    import json as _json
    items = [(f"l{i:02d}", "red shoe", "M" if i % 3 else "F", 25, "2025-03-10") for i in range(7)]
    hits = search.search_hits(_sales(spark, items), "2025-03-10", "RED")
    report = search.sale_detail_report(hits, 2, 5).first()
    assert report["total"] == 7 and [r["order_detail_id"] for r in report["detail"]] == ["l05", "l06"]
    assert [(o["name"], o["value"]) for o in report["stat"][0]["options"]] == [("M", 57.1), ("F", 42.9)]
    body = _json.loads(search.report_json(search.sale_detail_report(hits, 1, 5)).first()["json"])
    assert body["total"] == 7 and len(body["detail"]) == 5 and body["stat"][1]["title"] == "age"


def test_gender_share_counts_unknown_buyers_in_total_only(spark):
    sales = _sales(spark, [("a", "red", "M", 30, "2025-03-10"), ("b", "red", "M", 30, "2025-03-10"),
                           ("c", "red", None, 0, "2025-03-10")])
    hits = search.search_hits(sales, "2025-03-10", "red")
    assert rows(search.sale_gender_share(hits)) == [("F", 2, 0.0), ("M", 1, 66.7)]
    assert rows(search.sale_age_band_share(hits)) == [("20_to_29", 2, 0.0), ("30_and_over", 3, 66.7), ("under_20", 1, 33.3)]
    none = search.search_hits(sales, "2025-03-11", "red")
    assert rows(search.sale_gender_share(none)) == [("F", 2, 0.0), ("M", 1, 0.0)]
