"""Quality rules: a table of thresholds compiled into one projection of text measures."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that part words.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that it for was on are as with by".split(),
    "de": "der die das und ist in zu den von mit sich im ein eine für auf es".split(),
    "fr": "le la les de des du et en un une est que qui pour dans".split(),
    "es": "de la el los las del y en que un una por con para se no es al lo".split(),
}


class Rule(NamedTuple):
    """A text passes if its measure is neither below `least` nor above `most`."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: What any text must meet.
BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repetitive", "repeat_percent", most=30),
)
#: What tells prose from menus, tables and debris.
RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.2),
    Rule("no_stop_words", "stop_word_share", least=0.02),
    Rule("stutter", "echo_share", most=0.3),
    Rule("repeated_lines", "dup_line_share", most=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it any number of times in `body`."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""
    windows = F.when(
        F.size(hashes) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])),
    ).otherwise(F.expr("array()").cast("array<bigint>"))

    def covered(placed: Column) -> Column:
        found = F.filter(placed, lambda p, k: F.get(placed, k - 1)["h"].eqNullSafe(p["h"]) | F.get(placed, k + 1)["h"].eqNullSafe(p["h"]))
        return _let(
            F.sort_array(F.transform(found, lambda p: p["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))), F.lit(0).cast("long"), lambda total, x: total + x
            ),
        )

    return _let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            _let(F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)
        ),
    )


def _broken(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a row breaks."""
    tests = []
    for rule in rules:
        value, bad = F.col(rule.measure), F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        tests.append(F.when(bad, F.lit(rule.name)))
    return F.array_compact(F.array(*tests))


def text_measures(text: Column) -> dict[str, Column]:
    """Word list, non-blank lines and symbol count that the measures derive from."""
    blanks = F.lit(BLANKS)
    clean = F.btrim(F.coalesce(text.cast("string"), F.lit("")), blanks)
    return {
        "_words": F.when(clean == "", F.expr("array()").cast("array<string>")).otherwise(F.split(clean, r"[ \x09-\x0D]+")),
        "_lines": F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, blanks) != ""),
        "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long"),
    }


def _judged(
    docs: DataFrame, rules: Sequence[Rule], base_rules: Sequence[Rule], text_column: str, language_column: str, stop_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Each row as the struct `doc`, with its measures and the rules it breaks."""
    text = F.col("text")
    language = F.col(language_column) if language_column in docs.columns else F.lit(None)
    known = F.lit(None).cast("array<string>")
    for name, listed in stop_words.items():
        known = F.when(F.col("language") == name, F.array(*[F.lit(w) for w in listed])).otherwise(known)
    out = docs.select(F.struct("*").alias("doc"), F.col(text_column).cast("string").alias("text"), language.cast("string").alias("language"))
    out = out.select("doc", known.alias("_known"), *[c.alias(k) for k, c in text_measures(text).items()])
    words, lines = F.col("_words"), F.col("_lines")
    out = out.select(
        "doc",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size(lines).alias("_n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("_hashes"),
        F.when(F.col("_known").isNotNull(), F.size(F.filter(words, lambda w: F.array_contains("_known", F.lower(w))))).alias("_stop_words"),
    )
    hashes = F.col("_hashes")
    out = out.withColumns(
        {"n_repeat_words": _repeat_words(hashes), "_echoes": F.size(F.filter(hashes, lambda h, i: F.get(hashes, i - 1).eqNullSafe(h)))}
    )
    some = F.greatest("n_words", F.lit(1))
    out = out.withColumns(
        {
            "repeat_percent": 100 * F.col("n_repeat_words") / some,
            "mean_word_chars": F.col("word_chars") / some,
            "symbols_per_word": F.col("n_symbols") / some,
            "stop_word_share": F.col("_stop_words") / some,
            "echo_share": F.col("_echoes") / some,
            "dup_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        }
    )
    return out.withColumns({"_base": _broken(base_rules), "_more": _broken(rules)})


def quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Measure every text and judge it by two tables of thresholds.

    Returns one row per input row: the id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (a base rule is broken), kept (no rule is broken) and
    broken_rules. Words are runs without white space. Repeated words are those inside
    windows of eight words that occur more than once in the text.

    The share of stop words is only judged in languages that `stop_words` lists; a text in
    another language, or without one, passes that rule.

    Null and empty texts have zero words and fail. Repeated rows are judged alike, rows
    with a null id like others; further columns are ignored.
    """
    return _judged(docs, rules, base_rules, text_column, language_column, stop_words).select(
        F.col("doc").getField(id_column).alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size("_base") > 0).alias("base_failed"),
        ((F.size("_base") == 0) & (F.size("_more") == 0)).alias("kept"),
        F.concat("_base", "_more").alias("broken_rules"),
    )


def drop_poor(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    text_column: str = "text",
    language_column: str = "lang",
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """The rows whose text breaks no rule, with all their columns."""
    good = (F.size("_base") == 0) & (F.size("_more") == 0)
    # A plain filter would be moved below the projections, with a copy of every measure for each use.
    kept = _judged(docs, rules, base_rules, text_column, language_column, stop_words).select(F.explode_outer(F.when(good, F.array("doc"))).alias("doc"))
    return kept.where("doc IS NOT NULL").select("doc.*")


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text measures and verdicts of the quality rules for every document."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
