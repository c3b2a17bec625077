"""Ranked search against the scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from starhouse.config import materialize
from starhouse.llm import ranked_search as search


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs: list[tuple], items: list[tuple], results: int) -> list[tuple]:
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    full = [c for _, c in counts if c]
    n_docs, length = len(full), sum(c.total() for c in full)
    df, out = Counter(term for c in full for term in c), []
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if score and doc is not None:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:results], 1)]
    return sorted(out, key=str)


def _search(spark, docs: list[tuple], items: list[tuple], results: int) -> list[tuple]:
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS id", "1 AS rank").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, search.ranked_search(docs, materialize(search.signature_index(docs)), items, results).collect()), key=str)


def test_equals_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_TERMS", 60)  # several blocks of queries
    pick = random.Random(4)
    stock = [f"w{k}" for k in range(400)] + ["Größe", "naïve", "été"]
    weights = [1 / (k + 1) for k in range(len(stock))]

    def text(length: int) -> str:
        return "".join(w + pick.choice([" ", ", ", "\n", "-"]) for w in pick.choices(stock, weights, k=length))

    docs = [(k, text(pick.choice([1, 3, 30, 100, 400]))) for k in range(400)]
    docs += [(900, None), (901, ""), (902, " .,;"), (903, "w7 " * 30_000), (904, docs[5][1]), (None, docs[6][1]), (905, "W7 w7")]
    items = [(k, text(pick.choice([1, 5, 40]))) for k in range(25)] + [(50, None), (51, "!"), (52, "unheard"), (None, "w3 w3 w9"), (53, docs[7][1])]
    assert _search(spark, docs, items, 5) == _expected(docs, items, 5)


def test_empty_tables(spark):
    assert _search(spark, [], [(1, "a")], 5) == []
    assert _search(spark, [(1, "a")], [], 5) == []
    assert _search(spark, [(1, None)], [(1, "a")], 5) == []


def test_one_document(spark):
    assert [row[:3] for row in _search(spark, [(1, "a b")], [(1, "A")], 5)] == [(1, 1, 1)]
