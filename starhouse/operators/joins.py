"""Joins of the warehouse: enrichment, surrogate-key lookups and referential checks.

Text keys are compared in folded form (trailing spaces removed, upper-cased).
Joins are plain equi-joins; Spark picks the strategy from the sizes, converts small
shuffled sides to broadcasts and splits skewed partitions at run time. Tables of many
short rows can be marked with ``shuffled_if_large``. ``lookup`` also
spreads keys that hold a large share of the rows, so no task depends on that split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import fold_key

#: Only tables with at most this many rows are sent whole to every executor; others are shuffled.
SMALL_TABLE_ROWS = 2_000_000
#: Keys with at least this share of the rows are spread over many tasks.
BUSY_SHARE = 0.01


def folded_equal(left: Column, right: Column) -> Column:
    return fold_key(left) == fold_key(right)


def is_small(df: DataFrame) -> bool:
    """True if ``df`` has few enough rows to be sent whole to every executor."""
    return df.count() <= SMALL_TABLE_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for a broadcast join if it has few rows; select only the needed columns before."""
    return F.broadcast(df) if is_small(df) else df


def shuffled_if_large(df: DataFrame, join: str = "merge") -> DataFrame:
    """``df``, marked for the shuffled ``join`` if it has many rows; otherwise Spark chooses.

    Spark judges a table by its compressed files. Those of some million short rows can look
    small enough for a broadcast that takes hundreds of MB. ``shuffle_hash`` spares sorting
    the other side; use it where no key of ``df`` holds many rows, as it can't spill.
    """
    return df.hint(join) if df.count() > SMALL_TABLE_ROWS else df


def busy_keys(df: DataFrame, key: Column) -> list:
    """All values of ``key`` that at least one row in a hundred has, and perhaps a few others."""
    found = df.select(key.alias("_sh_busy")).stat.freqItems(["_sh_busy"], BUSY_SHARE).first()[0]
    return [value for value in found if value is not None]


def lookup(
    df: DataFrame, key: Column, other: DataFrame, other_key: Column, also: Column | None = None, busy: list | None = None
) -> DataFrame:
    """Left join: ``df`` with every row of ``other`` that has the same key and for which ``also`` holds.

    Rows with a busy key or none are dealt over all shuffle partitions by their content, and
    the few rows of ``other`` with a busy key are copied to each. Pass the ``busy`` keys if
    they can be found without computing ``df``. A stream is joined as it is.
    """
    matches = key == other_key if also is None else (key == other_key) & also
    if df.isStreaming:
        return df.join(other, matches, "left")
    busy = busy_keys(df, key) if busy is None else busy
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_content = F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")
    dealt = df.withColumn("_sh_part", F.when(key.isNull() | key.isin(busy), by_content).otherwise(F.lit(0)))
    everywhere = F.when(other_key.isin(busy), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copied = other.withColumn("_sh_copy", F.explode(everywhere))
    return dealt.join(copied, matches & (F.col("_sh_part") == F.col("_sh_copy")), "left").drop("_sh_part", "_sh_copy")


def referenced_rows(df: DataFrame, key: Column, other: DataFrame, other_key: Column) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (EXISTS): never multiplied; NULL keys never match."""
    return df.join(other, key == other_key, "left_semi")


def unmatched_rows(df: DataFrame, key: Column, other: DataFrame, other_key: Column) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``other`` (NOT EXISTS); NULL keys count as unmatched."""
    return df.join(other, key == other_key, "left_anti")


def null_aware_unmatched(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Distinct keys ``k`` with ``k NOT IN (other_key)`` true under three-valued logic.

    A single NULL in ``other`` makes the result empty, and NULL keys of ``df``
    never qualify. The NULL test is an existence check that stops at the first
    NULL; the rest is a hash anti join, so neither side has to be broadcast
    (a ``NOT IN`` subquery falls back to a nested-loop join when the parent
    side is too large to broadcast).
    """
    candidates = df.select(key).where(F.col(key).isNotNull()).distinct()
    if not other.where(F.col(other_key).isNull()).isEmpty():
        return candidates.limit(0)
    parents = other.select(F.col(other_key).alias("_sh_parent"))
    return candidates.join(parents, candidates[key] == parents["_sh_parent"], "left_anti")
