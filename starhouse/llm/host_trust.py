"""URL filter: rules first, then trust and distrust that spread over the links between hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.config import materialize

#: (verdict, host and path); a rule holds for the host and its subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.85
#: Ranks, which sum up to one, are settled when a round changes them by less than this in total.
SETTLED = 1e-6
#: A host is blocked if its distrust exceeds its trust this many times.
RATIO = 2.0

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ://."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) by two personalised PageRanks.

    `seeds` has host, allowed and blocked (weights). `links` has source and target, which
    differ. Trust starts at allowed hosts and follows links; distrust starts at blocked
    hosts and goes from a target back to those that link to it. Each sums up to one at most.
    Rounds go on until the ranks are settled.
    """
    kinds = [("trust", "allowed", "source", "target"), ("distrust", "blocked", "target", "source")]
    start, edges = None, None
    for kind, weight, source, target in kinds:
        total = seeds.agg(F.sum(weight).alias("total"))
        part = seeds.where(F.col(weight) > 0).join(F.broadcast(total)).select(F.lit(kind).alias("kind"), "host", (F.col(weight) / F.col("total")).alias("seed"))
        ways = links.select(F.lit(kind).alias("kind"), F.col(source).alias("host"), F.col(target).alias("to"))
        start, edges = (part, ways) if start is None else (start.union(part), edges.union(ways))
    degree = edges.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    edges = materialize(edges.join(degree, ["kind", "host"]))
    start = materialize(start)
    ranks = start.withColumnRenamed("seed", "rank")
    change = 1.0
    while change >= SETTLED:
        given = edges.join(ranks, ["kind", "host"]).select("kind", F.col("to").alias("host"), (DAMPING * F.col("rank") / F.col("degree")).alias("rank"))
        kept = start.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"))
        after = materialize(given.union(kept).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        both = after.union(ranks.select("kind", "host", -F.col("rank"))).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("change"))
        change, ranks = both.agg(F.sum("change")).first()[0] or 0.0, after
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_column: str = "page_id") -> DataFrame:
    """Allow or block every page by its url, or else by the standing of its host among hosts.

    `pages` has an id, url and html. The longest rule that fits a url decides. Other pages
    take their host's verdict: block if distrust outweighs trust by RATIO. Seeds are the
    hosts' own pages that rules allow or block; links are those in the html that name
    another host.

    Returns one row per input row: the id, host, path, rule, verdict, trust and distrust.
    Null urls, and urls without ://, have an empty host and path. Hosts that nothing is
    known about are allowed. Null html has no links; ids may be null or repeated.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col(id_column), "url", "html").select(id_column, "html", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    is_now = lambda verdict: F.sum((F.col("_rule.verdict") == verdict).cast("long"))
    seeds = judged.where("host <> ''").groupBy("host").agg(is_now("allow").alias("allowed"), is_now("block").alias("blocked"))
    found = F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))
    named = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), F.col("url"))).otherwise(F.col("url"))
    links = (
        parts.where("host <> ''").select(F.col("host").alias("source"), F.explode(found).alias("url"))
        .select("source", host_and_path(named)[0].alias("target"))
        .where("target <> '' AND target <> source")
        .distinct()
    )
    standing = host_trust(seeds, links)
    known = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return judged.drop("html").join(standing, "host", "left").select(
        id_column, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(known[1] > RATIO * known[0], "block").otherwise("allow")).alias("verdict"),
        known[0].alias("trust"), known[1].alias("distrust"),
    )


def host_trust_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page by rules and by the trust of its host."""
    return judge_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
