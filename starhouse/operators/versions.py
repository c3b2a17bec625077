"""Operators over record versions: ranking, keeping the latest, superseded rows, derived end dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import minus_one_day
from starhouse.functions._col import ColumnOrName, as_col
from starhouse.operators.joins import lookup
from starhouse.operators.numbering import next_in_group, rank_within


def rank_versions(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column], out: str = "version_rank"
) -> DataFrame:
    """Number each key's rows 1..n in ``order`` (newest first when ordered descending by date).

    NULL keys form one group. Uses the distributed ranking, so one key with a
    large share of the rows does not land in a single task.
    """
    return rank_within(df, keys, order, out)


def keep_latest(df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most one row per key and a busy key
    costs no more than a quiet one.
    """
    rn = "_sh_rn"
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def superseded_rows(df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column]) -> DataFrame:
    """The rows deduplication discards: every row except the first of its key in ``order``."""
    rk = "_sh_version_rank"
    return rank_within(df, keys, order, rk).where(F.col(rk) != 1).drop(rk)


def derive_end_dates(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[Column],
    start: ColumnOrName,
    out: str,
) -> DataFrame:
    """End each version one day before the next version of its key starts; the last gets NULL."""
    nxt = "_sh_next_start"
    with_next = next_in_group(df, keys, order, start, nxt)
    return with_next.withColumn(out, minus_one_day(F.col(nxt))).drop(nxt)


def attach_valid_version(
    df: DataFrame,
    key: Column,
    day: Column,
    versions: DataFrame,
    version_key: str,
    start: str,
    number: str,
    busy: list | None = None,
) -> DataFrame:
    """Add ``number`` of the version of each row's ``key`` that was valid on ``day``; rows are never multiplied.

    The version with the latest ``start`` not after the day counts. A day before all
    starts takes the earliest version, a NULL day the latest. A NULL start is earlier than
    any other; of equal starts the smallest ``number`` counts. Rows whose key is NULL or
    has no version get NULL.

    Starts are distinct per key, so the window that turns them into ranges of days holds
    at most one row per start, however often a version is repeated. ``busy`` is passed
    on to ``lookup``.
    """
    named = versions.select(
        F.col(version_key).alias("_sh_key"), F.col(start).alias("_sh_start"), F.col(number).alias(number)
    ).where(F.col("_sh_key").isNotNull())
    starts = named.groupBy("_sh_key", "_sh_start").agg(F.min(number).alias(number))
    by_start = Window.partitionBy("_sh_key").orderBy(F.col("_sh_start").asc_nulls_first())
    ranges = starts.select(
        "_sh_key",
        number,
        # The earliest version also covers the days before it.
        F.when(F.row_number().over(by_start) > 1, F.to_date("_sh_start")).alias("_sh_from"),
        F.to_date(F.lead("_sh_start").over(by_start)).alias("_sh_until"),
    )
    on_day = F.coalesce(day, F.lit("9999-12-31").cast("date"))
    asked = df.withColumn("_sh_asked", key).withColumn("_sh_day", on_day)
    valid = (F.col("_sh_from").isNull() | (F.col("_sh_day") >= F.col("_sh_from"))) & (
        F.col("_sh_until").isNull() | (F.col("_sh_day") < F.col("_sh_until"))
    )
    return lookup(asked, F.col("_sh_asked"), ranges, F.col("_sh_key"), valid, busy).select(*df.columns, number)
