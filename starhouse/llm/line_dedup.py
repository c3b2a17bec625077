"""Boilerplate lines: those that many sites share, found with mergeable distinct-count sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.quality_rules import BLANKS
from starhouse.llm.shared import join_side

#: Sketches of 2**12 registers estimate within 1.6% of the count in two of three cases.
SKETCH_BITS = 12
#: Estimates this close to the threshold (six standard errors) are counted exactly.
NEAR = 0.1


def line_hash(line: Column) -> Column:
    """Key of a line without the white space around it; null for blank lines."""
    clean = F.btrim(line, F.lit(BLANKS))
    return F.when(clean != "", F.xxhash64(clean))


def spread_lines(docs: DataFrame, min_sites: int, site_column: str = "source", text_column: str = "text") -> DataFrame:
    """Keys of the lines that occur on at least `min_sites` different sites; null is no site."""
    lines = (
        docs.select(F.col(site_column).cast("string").alias("site"), F.explode(F.split(F.col(text_column), "\n")).alias("line"))
        .select("site", line_hash(F.col("line")).alias("line"))
        .where("site IS NOT NULL AND line IS NOT NULL")
        # A line that a site repeats on every page counts once.
        .distinct()
    )
    sites = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    low, high = min_sites * (1 - NEAR) - 1, min_sites * (1 + NEAR) + 1
    sure = sites.where(F.col("sites") > high).select("line")
    near = sites.where(F.col("sites").between(low, high)).select("line")
    exact = lines.join(near, "line").groupBy("line").agg(F.count("*").alias("sites"))
    return sure.union(exact.where(F.col("sites") >= min_sites).select("line"))


def drop_boilerplate(docs: DataFrame, min_sites: int = 5, site_column: str = "source", text_column: str = "text") -> DataFrame:
    """Remove lines that at least `min_sites` sites share from the texts.

    All rows and columns stay; n_removed_lines says how many lines went. A text without
    any line of its own is a copy of a page, not a page with boilerplate around it. It
    stays whole, so that duplicate detection still recognises it.

    Lines compare without the white space around them; blank lines are never removed.
    Null and empty texts stay as they are. Rows with a null site lose lines but give no
    site. Repeated rows change alike. An existing column n_removed_lines is replaced.
    """
    docs = docs.drop("n_removed_lines")
    text, lines = F.col("text"), F.split("text", "\n")
    keyed = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    found = (
        keyed.select("key", F.explode(lines).alias("line"))
        .select("key", line_hash(F.col("line")).alias("line"))
        .join(join_side(spread_lines(docs, min_sites, site_column, text_column)), "line")
        .groupBy("key")
        .agg(F.collect_set("line").alias("spread"))
    )
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("spread", line_hash(line)), F.lit(False)))
    joined = keyed.join(found, "key", "left").withColumn("left", F.when(F.col("spread").isNotNull(), left))
    whole = F.col("left").isNull() | ~F.exists("left", lambda line: line_hash(line).isNotNull())
    cleaned = F.when(whole, text).otherwise(F.array_join("left", "\n"))
    return joined.select(
        *[(cleaned if c == text_column else F.col("doc").getField(c)).alias(c) for c in docs.columns],
        F.when(whole, 0).otherwise(F.size(lines) - F.size("left")).alias("n_removed_lines"),
    )


def line_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_boilerplate(docs).select("doc_id", "n_removed_lines", "text")
