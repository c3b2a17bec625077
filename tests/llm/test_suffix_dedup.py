"""Repeated passages against a search over all word windows, with odd rows."""

from __future__ import annotations

import random

import pytest

from starhouse.llm.sentence_dedup import sentence_dedup
from starhouse.llm.suffix_dedup import suffix_dedup


def _expected(docs: list[tuple[int, str]], length: int) -> dict[int, set[int]]:
    """Word places of each document that lie in a window of `length` words which occurred before."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = text.split()
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if window in seen:
                out.setdefault(doc, set()).update(range(k, k + length))
            seen.add(window)
    return out


def _found(spark, docs: list[tuple[int, str]], length: int) -> dict[int, set[int]]:
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    return {r.doc_id: {k for part in r.removed for k in range(part.start, part.end)} for r in suffix_dedup(df, length).collect()}


def test_partial_quotes_between_copies_hide_nothing(spark):
    pick = random.Random(8)
    docs = []

    def words(count: int) -> list[str]:
        return [f"w{pick.randrange(10**6)}" for _ in range(count)]

    for _ in range(100):
        passage, at = words(58), pick.randrange(12)
        for part in (passage, passage[at : at + 47], passage):
            docs.append((len(docs), " ".join(words(pick.randrange(60)) + part + words(pick.randrange(60)))))
    loop = words(70)
    docs.append((len(docs), " ".join(loop + words(5) + loop)))  # a passage twice in one text
    expected = _expected(docs, 50)
    assert len(expected) == 101
    found = _found(spark, docs, 50)
    # A word beside a match can be taken as equal by chance.
    assert found.keys() == expected.keys() and all(expected[d] <= found[d] and len(found[d]) <= len(expected[d]) + 2 for d in found)


@pytest.mark.parametrize("dedup", [suffix_dedup, sentence_dedup])
def test_repeated_rows_keep_their_text(spark, dedup):
    text = " ".join(f"w{k}{'.' if k % 9 == 8 else ''}" for k in range(120))
    rows = [(1, text), (1, text), (2, "short"), (3, None), (None, text), (4, ""), (5, "x" * 100_000)]
    assert dedup(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).count() == 0
    later = dedup(spark.createDataFrame([*rows, (9, text), (9, text)], "doc_id long, text string").repartition(3)).collect()
    assert [(r.doc_id, r.text.strip()) for r in later] == [(9, ""), (9, "")]


@pytest.mark.parametrize("dedup", [suffix_dedup, sentence_dedup])
def test_texts_under_one_id_are_told_apart(spark, dedup):
    text = " ".join(f"w{k}{'.' if k % 9 == 8 else ''}" for k in range(120))
    rows = [(1, text), (1, "another beginning. " + text), (1, "nothing in common")]
    found = dedup(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 1 and found[0].n_removed_words >= 119
