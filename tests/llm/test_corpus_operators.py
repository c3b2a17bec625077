"""Corpus operators against brute-force versions on small made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql import functions as F
from starhouse.llm.host_trust import judge_pages
from starhouse.llm.language_score import language_scores
from starhouse.llm.line_dedup import drop_boilerplate
from starhouse.llm.near_duplicates import near_duplicates
from starhouse.llm.ordinal_quality import ordinal_quality
from starhouse.llm.quality_rules import quality_rules
from starhouse.llm.sentence_dedup import sentence_dedup
from starhouse.llm.source_mix import mix_sources
from starhouse.llm.suffix_dedup import suffix_dedup

SCHEMA = "doc_id long, text string, source string, kept string, position string"


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def made_up_texts():
    """Random words, edited copies, exact copies and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 160))) for _ in range(40)]
    base = [word() for _ in range(120)]
    for edits in (0, 0, 1, 1, 2, 2, 3, 3, 4, 6):
        copy = list(base)
        for at in rng.sample(range(120), edits):
            copy[at] = word()
        texts.append(" ".join(copy))
    return [*texts, None, "", " \n\t ", "One", "one", "x" * 3_000_000, "É é ß  z", " ".join(base).upper() + ".\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "own", None) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def with_odd_ids(docs):
    """A row without an id and one repeated row."""
    return docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))


def test_near_duplicates_equal_all_pairs(docs):
    texts = made_up_texts()
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, percent=85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_quality_rules_equal_direct_counts(docs):
    for r in quality_rules(docs).collect():
        text = made_up_texts()[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for k in range(len(w) - 7):
            places[tuple(w[k : k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_repeated_words_and_lines(spark):
    text = "a b c d e f g h\n" * 3 + "# $"
    row = quality_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_dup_lines, row.n_repeat_words, row.n_symbols, row.kept) == (2, 24, 2, False)


def test_language_scores_equal_direct_counts(docs):
    texts = {i: words(t) for i, t in enumerate(made_up_texts())}
    one = Counter(w for t in texts.values() for w in t)
    two = Counter(p for t in texts.values() for p in zip(t, t[1:]))
    for r in language_scores(docs).collect():
        t = texts[r.doc_id]
        assert r.n_words == len(t)
        if t:
            want = log(one[t[0]] / one.total()) + sum(log(two[p] / one[p[0]]) if two[p] > 1 else log(0.4 * one[p[1]] / one.total()) for p in zip(t, t[1:]))
            assert r.log_score == pytest.approx(want)
        else:
            assert r.log_score is None


@pytest.mark.parametrize("dedup", [suffix_dedup, sentence_dedup])
def test_repeated_passages_go_but_their_first_occurrence_stays(spark, dedup):
    rng = random.Random(1)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" + "." * (k % 9 == 8) for k in range(n))
    passage = text(80)
    rows = [(i, f"{text(60)}.\n{passage}\n{text(60)}" if i % 2 else text(90)) for i in range(12)] + [(None, passage), (12, None), (13, "")]
    got = {r.doc_id: r for r in dedup(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert set(got) == {3, 5, 7, 9, 11}
    for i, r in got.items():
        assert passage[20:-20] not in r.text and 1 in {x for r in got.values() for x in r.first_in}
        assert abs(r.n_removed_words - 80) <= (1 if dedup is suffix_dedup else 24)


def test_lines_of_many_sites_go_except_from_copies(spark):
    own = lambda i: f"a line of page {i} that nobody else has"
    rows = [(i, f"{own(i)}\n Subscribe now \n\nmore {own(i)}", f"site{i}") for i in range(6)]
    rows += [(10, "Subscribe now", "site1"), (11, None, "site1"), (12, "rare\n" + own(12), "site1"), (13, "rare\n" + own(13), "site2")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == (f"{own(0)}\n\nmore {own(0)}", 1)
    assert got[10] == ("Subscribe now", 0) and got[11] == (None, 0) and got[12] == (rows[8][1], 0)


def test_mix_stays_within_a_block_of_the_weights(spark):
    docs = spark.range(6400).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 8 == 0, "b").when(F.col("id") % 8 < 4, "a").otherwise("c").alias("source"))
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.2), ("c", 0.3)], "source string, weight double")
    rows = mix_sources(docs, weights).orderBy("position").collect()
    assert len(rows) == 6400 and len({r.position for r in rows}) == 6400
    seen = Counter()
    for block in range(6400 // 16):
        seen[rows[block * 16].source] += 1
        if seen["b"] * 16 >= 800 or seen["a"] * 16 >= 2400:
            break
        assert all(abs(seen[s] - (block + 1) * w) < 1 for s, w in (("a", 0.5), ("b", 0.2), ("c", 0.3)))


def test_ordinal_grades_of_unseen_texts(spark):
    rng = random.Random(3)
    marks = {0: ["awful"], 1: ["plain"], 2: ["fine"]}  # made up for the test
    text = lambda g: " ".join(rng.choices([f"w{k}" for k in range(200)] + marks[g] * 30, k=60))
    rows = [(i, text(i % 3), i % 3) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(700, None), (None, "fine")], "doc_id long, text string")
    grades = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(None, 1), (3, None)], "doc_id long, grade int")
    got = {r.doc_id: r for r in ordinal_quality(docs, grades, least_grade=2).collect()}
    assert sum(got[i].kept == (g == 2) for i, _, g in rows[400:]) >= 190
    assert not got[700].kept
    assert all(r.kept for r in ordinal_quality(docs, grades.limit(0), least_grade=2).collect())


def test_rules_and_trust_judge_pages(spark):
    link = '<a href="https://{}/x">x</a>'.format
    rows = [
        (1, "http://A.Example.com/en/1?q", link("good.org")), (2, "http://www.example.com/en/", None), (3, "https://shop.net/es/a#b", ""),
        (4, "http://good.org/p", ""), (5, "http://bad.org", link("shop.net")), (6, None, link("x.org")), (7, "no scheme", ""), (8, "http://other.com/", link("good.org")),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("a.example.com", "/en/1", "example.com/en/", "block") and got[2][2:] == ("www.example.com/en/", "allow")
    assert got[3][2:] == ("net/es/", "block") and got[4] == ("good.org", "/p", None, "allow") and got[5] == ("bad.org", "", None, "block")
    assert got[6] == got[7] == ("", "", None, "allow")
