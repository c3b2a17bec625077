"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from starhouse.llm.spelling import spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _expected(texts: list[str | None]) -> dict[str, tuple]:
    words = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in words if _near(w, x)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    out = {}
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, words[word], len(near[word]), words.get(form[word]))
    return out


def test_equals_comparison_of_all_words(spark):
    pick = random.Random(2)
    # Made-up words of few letters, so that many are one edit apart, also with repeated letters.
    stock = ["".join(pick.choices("aabeoéÉßz", k=pick.randrange(4, 8))) for _ in range(300)]
    texts = [" ".join(pick.choices(stock, [1 / (k + 1) for k in range(len(stock))], k=200)) for _ in range(40)]
    texts += [None, "", "12 .,", "Letter letter LETTER lettre letter-letter letter", "letters letters letters", "x" * 50_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert found == _expected(texts)
    assert any(r[0] and r[1] != r[0] for r in found.values())  # chains of several forms occur


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
