"""Group spelling variants: words one edit apart, found in a reduced alphabet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.config import materialize

#: Letters become one of so many symbols, written as digits.
SYMBOLS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = UPPER.lower() + "".join(map(chr, range(0xC0, 0x100)))
WORD = r"[A-Za-zÀ-ÿ]+"


def vocabulary(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_column: str = "text") -> DataFrame:
    """(word, n): lower-cased words of the texts with their number of occurrences."""
    text = F.translate(F.col(text_column).cast("string"), UPPER, UPPER.lower())
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).where(F.length("word") >= least_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): each two of the words (word, n) that are one edit apart, once.

    Two such words are at most one edit apart in the reduced alphabet too. Of the
    neighbourhood between two reduced words one side is enough: the longer one loses a
    symbol, or the one with the smaller symbol gets a larger one there.
    """
    reduced = words.withColumn("reduced", F.translate("word", LETTERS, "".join(str(ord(c) % SYMBOLS) for c in LETTERS)))
    symbol = F.substring("reduced", F.col("at"), F.lit(1))
    edited = (
        reduced.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("reduced"))))
        .withColumn("symbol", F.ascii(symbol) - ord("0"))
        # The symbol itself stands for its loss; of a run of equal symbols only the last one is dropped.
        .withColumn("put", F.explode(F.sequence("symbol", F.lit(SYMBOLS - 1))))
        .where("put <> symbol OR substring(reduced, at, 1) <> substring(reduced, at + 1, 1)")
        .select("word", "n", F.expr("concat(left(reduced, at - 1), if(put = symbol, '', cast(put AS string)), substring(reduced, at + 1))").alias("key"), F.lit(True).alias("edited"))
    )
    sought = edited.union(reduced.select("word", "n", "reduced", F.lit(False))).withColumn("key", F.xxhash64("key"))
    stock = reduced.select(F.xxhash64("reduced").alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    return sought.join(stock, (sought.key == stock.key) & (F.col("edited") | (F.col("word") < F.col("other"))) & one_edit).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of (word, form) ends. Each round doubles the steps taken."""
    found = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = materialize(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not found.where("moved").take(1):
            return found.select("word", "root")
        found = found.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, dominance: int = 2, text_column: str = "text") -> DataFrame:
    """The more common spelling of every word that is one edit away from one.

    Words are runs of Latin letters of the whole texts, A-Z lower-cased, with at least
    `least_letters` letters and `least_count` occurrences. Two words are near if one
    inserted, deleted or replaced letter makes them equal. A word's form is its most
    frequent near word (of equal ones the first in code-point order), if that has at least
    `dominance` (2 or more) times as many occurrences.

    Letters are reduced to a few symbols. Every word's reduced form and its one-edit
    neighbourhood are joined with the reduced vocabulary, and the original words compared.

    Returns a row per word: word, form (null if none), root (the end of the chain of
    forms, or the word itself), n, n_near (near words) and form_n. Null, empty and
    wordless texts add nothing; repeated rows count as often as they stand.
    """
    words = materialize(vocabulary(docs, least_letters, least_count, text_column))
    pairs = _near_pairs(words)
    both = pairs.selectExpr("inline(array(struct(word, n, other, other_n), struct(other AS word, other_n AS n, word AS other, n AS other_n)))")
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    common = -F.col("best.rank") >= F.col("n") * dominance
    near = materialize(best.select("word", "n_near", F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")))
    return (
        words.join(near, "word", "left")
        .join(_roots(near.where("form IS NOT NULL")), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
