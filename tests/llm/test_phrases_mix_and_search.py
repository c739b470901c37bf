"""Phrases, source mixes and lexical search against brute force, on made-up rows and on the small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from quotelake.llm import lexical, mixing, phrases, queries
from quotelake.llm.storage import open_table

DOCS = "doc_id long, text string, lang string, source string, score int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, top, min_count, cover):
    """The same phrases from counts of everything."""
    f = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in f.items():
        total = sum(c for p, c in n.items() if len(p) == 1)
        common = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        most = Counter()
        for p, a in common.items():
            for inner in (p[:-1], p[1:]) if len(p) == 3 else ():
                most[inner] = max(most[inner], a)
        rows_ = []
        for p, a in common.items():
            if not most[p] or 100 * most[p] < cover * a:
                score, _, l, r = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                rows_.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(rows_)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total, -s))
    return sorted(out)


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["New", "york", "city", "Ünï", "a b"]
    chunks = ["new york city", "New York", "w1 w2 w3", "w1 w2", "salt\tand pepper", "Ünï w7", "x. y", "w5,w6"]
    return [" ".join(rng.choice(chunks) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60)))
            + rng.choice(["", "!", "\n", " ; "]) for _ in range(n)]


@pytest.mark.parametrize("top", [5, 2000])
def test_phrases_equal_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "_SLICE", 64)
    monkeypatch.setattr(phrases, "_POOL", 500)
    texts = [*made_up_texts(400), None, "", " \t ", "one " * 3000, "ab" * 5000]
    rows = [(i, t, [None, "en", "en", "de"][i % 4], "s", 1) for i, t in enumerate(texts)]
    got = phrases.best_phrases(spark.createDataFrame([*rows, *rows[:50]], DOCS), top=top).collect()
    want = plain_phrases([(r[2], r[1]) for r in [*rows, *rows[:50]]], top, 10, 50)
    assert sorted(map(tuple, got)) == want and len(want) > 10
    assert phrases.best_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_phrases_of_the_small_tables(spark, small_dir):
    docs = open_table(spark, small_dir, "documents").select("lang", "text").collect()
    assert sorted(map(tuple, queries.phrase_report(spark, small_dir).collect())) == plain_phrases(docs, 2000, 10, 50)


def test_budgets_stop_at_twice_a_source():
    assert mixing.budgets([100, 10, 90], [5, 2, 1], Fraction(3, 2), 2) == [200.0, 20.0, 80.0]
    assert mixing.budgets([0, 0], [5, 2], Fraction(3, 2), 2) == [0.0, 0.0]
    assert mixing.budgets([], [], Fraction(3, 2), 2) == []


def test_budgets_are_fitted_as_near_as_sizes_allow():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = np.unique(rng.integers(1, 60, rng.integers(1, 5)))
        counts = rng.integers(1, 4, len(sizes))
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        # never further off than half the shortest document that could still be moved
        assert abs(int((sizes * taken).sum()) - budget) <= sizes.max() / 2
    big = np.array([7, 900_000, 1_000_000])
    assert abs(int((mixing.fit_budget(big, np.array([3, 50, 40]), 12_345_678) * big).sum()) - 12_345_678) <= 500_000


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 40), None, rng.choice(["a", "b", "c", "d", None]), 1) for i in range(3000)]
    rows += [(5000, None, None, "a", 1), (5001, "x " * 20_000, None, "b", 1), (None, "one two", None, "c", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r.taken in (0, r.size, 2 * r.size) for r in got)
    source_of = {r[0]: r[3] for r in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[source_of[r.doc_id]] += r.taken
        target[source_of[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items()) and len(target) == 5
    again = mixing.mix_sources(docs.repartition(7)).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.taken)
    assert sorted(map(key, got)) == sorted(map(key, again))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain_ranking(docs, items, k):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    terms = [(d, Counter(find(t))) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in terms if c), sum(sum(c.values()) for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        asked, rows = set(find(text)), []
        for doc, c in terms:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in asked if c[t])
            if score > 0:
                rows.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(rows)[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "_CELLS", 5000)
    monkeypatch.setattr(lexical, "_SLICE", 50)
    texts = made_up_texts(600, 2)
    texts += [texts[3]] * 200 + [None, "", "...", "w1 " * 5000, "New-York"]
    docs = [(i, t) for i, t in enumerate(texts)]
    items = [(i, t) for i, t in enumerate(["new york", "w1 w2 W3, w3", "Ünï", "nowhere", "", None, " ".join(texts[:3])])]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").selectExpr("*", "1 AS score") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    got = lexical.rank_documents(*tables, k=20, block=3).collect()
    assert sorted(map(tuple, got)) == plain_ranking(docs, items, 20)
    assert lexical.rank_documents(tables[0].limit(0), tables[1]).count() == lexical.rank_documents(tables[0], tables[1].limit(0)).count() == 0


def test_search_of_the_small_tables(spark, small_dir):
    docs = open_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    items = open_table(spark, small_dir, "benchmark").select("item_id", "text").collect()
    assert sorted(map(tuple, queries.ranked_documents(spark, small_dir).collect())) == plain_ranking(docs, items, 50)


def test_a_tree_leaves_subtrees_unscored():
    rng = np.random.default_rng(0)
    counts = (rng.random((4000, 30)) < np.linspace(0.6, 0.01, 30)).astype(np.int32) * rng.integers(1, 5, (4000, 30), np.int32)
    tree = lexical.DocumentTree(counts, rng.integers(60, 200, 4000))
    weights, terms = np.full(3, 3000), np.array([2, 27, 29])
    bounds = lexical.scores(tree.most[:, terms], tree.least, weights)
    rows, found = tree.search(terms, weights, 10, 0)
    want = np.sort(lexical.scores(tree.counts[:, terms], tree.lengths, weights))[::-1][:10]
    assert np.sort(found)[::-1][:10].tolist() == want.tolist()
    leaves = [i for i, below in enumerate(tree.children) if not below]
    assert (bounds[leaves] < want[-1]).mean() > 0.2
