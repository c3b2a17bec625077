"""Tables may have columns of any name, and texts in any language."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starhouse.llm.quality_rules import quality_rules

NAMES = ["_spread", "_left", "_text_key", "_key", "_source", "_bucket", "_hash", "_number", "_salt", "key", "doc", "left", "spread", "line", "item", "docs", "path", "_words", "language", "a.b"]
PROSE = "the cat sat on the mat and it was a fine day for all of us in the old town by the sea {}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, PROSE.format(" ".join(f"w{i}x{k}" for k in range(30))) + "\nshared line", f"s{i % 6}", "en") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return df.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES])


def test_stop_words_are_judged_in_listed_languages_only(spark):
    # Made-up words: no language's stop words occur.
    text = " ".join(f"sana{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text, "fi"), (2, text, None), (3, text, "en"), (4, PROSE.format("x y z"), "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality_rules(docs).collect()} == {1: True, 2: True, 3: False, 4: True}
    listed = {r.doc_id: r.kept for r in quality_rules(docs, stop_words={"fi": ["ja", "on"], "en": ["sana1"]}).collect()}
    assert listed == {1: False, 2: True, 3: True, 4: False}
