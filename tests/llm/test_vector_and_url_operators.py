"""Vector search and page rules against brute force, on made-up vectors and addresses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import neighbours, top_k, url_rules

ODD = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [1.0, None] + [0.0] * 6), (9005, [float("nan")] * 8), (9006, [float("inf")] * 8), (None, [1.0] * 8)]


def vectors(spark, n, seed=0):
    x = np.random.RandomState(seed).randn(n, 8).astype(np.float32)
    x[: n // 3] = x[0]  # a third of the rows are the same vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(*r, 1) for r in ODD]
    return x.astype(float), spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell int")


def test_top_k_is_exact(spark):
    x, table = vectors(spark, 5000)
    got = top_k.exact_top_k(table, F.col("vec_id") % 500 == 0).orderBy("query_id", "rank").collect()
    ids, whole = np.append(np.arange(5000), 9003), np.vstack([np.floor(256 * x), np.zeros(8)]).astype(int)
    want = []
    for q in range(0, 5000, 500):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        want += [(q, r, int(ids[i]), int(scores[i])) for r, i in enumerate(order, 1)]
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize("n", [300, 4000])
def test_lists_are_not_read_to_the_end(n):
    x = np.floor(256 * np.random.RandomState(4).randn(n, 64) / 8).astype(int)
    lists = top_k.SortedLists(x)
    shares = []
    for q in range(20):
        open_, share = lists.candidates(x[q], 5, q)
        scores = x @ x[q]
        scores[q] = scores.min() - 1
        assert set(np.argsort(-scores, kind="stable")[:5]) <= set(open_)
        shares.append(share)
    assert np.mean(shares) < 0.95


def test_nearest_neighbours_recall(spark):
    x, table = vectors(spark, 3000)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, int(i)) for q in range(0, 3000, 100) for i in [j for j in np.lexsort((np.arange(3000), -sum(x[:, d] * x[q, d] for d in range(8)))) if j != q][:10]}
    assert len(found) == len(want) == 300 and len(found & want) / len(want) >= 0.9


def test_recall_far_beyond_the_sample(spark):
    x = np.random.RandomState(1).randn(10_000, 64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, sample_size=1024).collect()
    scores = x[::20] @ x.T
    scores[np.arange(500), np.arange(0, 10_000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, near in enumerate(np.argsort(-scores, 1)[:, :20]) for i in near}
    recall = len(want & {(r.query_id, r.vec_id) for r in got}) / len(want)
    assert recall >= 0.9, recall


def test_few_or_no_vectors(spark):
    _, table = vectors(spark, 6)
    assert neighbours.nearest_neighbours(table, F.col("vec_id") == 3).count() == 5
    assert top_k.exact_top_k(table.where("false"), F.col("vec_id") == 3).count() == 0
    assert neighbours.nearest_neighbours(table.where("false"), F.col("vec_id") == 3).count() == 0


def test_page_verdicts(spark):
    rules = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("block", "net", "/ads/")]
    urls = [None, "no address", "HTTP://A.Shop.COM/en/1?x=/", "http://shop.com", "https://x.net/ads/3#a", "ftp://com/q", "http://myshop.com/en/", "https://b.org/ads/7", "http://://x"]
    urls += [f"http://s{i % 7}.net/ads/{i}" for i in range(60)] + [f"http://s{i % 7}.com/news/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_rules.judge_pages(pages, rules).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(9)] == [
        ("", "", None), ("", "", None), ("a.shop.com", "/en/1", "shop.com/en/"), ("shop.com", "", None), ("x.net", "/ads/3", "net/ads/"),
        ("com", "/q", "com/"), ("myshop.com", "/en/", "com/"), ("b.org", "/ads/7", None), (":", "//x", None)]
    assert rows[7].verdict == "block" and rows[0].verdict == "allow"
    assert url_rules.judge_pages(pages.where("false"), rules).count() == 0
