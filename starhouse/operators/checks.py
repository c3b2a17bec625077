"""Data-quality checks. Each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse import functions as fn
from starhouse.functions._col import ColumnOrName, as_col


def has_edge_spaces(c: ColumnOrName, side: str = "both") -> Column:
    """True where a non-NULL value differs from itself with spaces removed at ``side``."""
    col = as_col(c)
    return F.coalesce(col != fn.trim_spaces(col, side), F.lit(False))


def check_whitespace(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Rows where any listed column carries spaces at the given end(s)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | has_edge_spaces(c, side)
    return df.where(cond)


def whitespace_values(table: str, df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Offending (table_name, column_name, value) triples with the rows holding each value."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("cv")
    ).select("cv.column_name", "cv.value")
    return (
        long.where(has_edge_spaces("value", side))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
    )


def negative_or_null(c: ColumnOrName) -> Column:
    col = as_col(c)
    return col.isNull() | (col < 0)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; zero passes."""
    return df.where(negative_or_null(col))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def ends_before_start(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.coalesce(as_col(end) < as_col(start), F.lit(False))


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose end precedes their start; a NULL on either side passes."""
    return df.where(ends_before_start(start, end))


def int_date_offends(c: ColumnOrName, lo: int = 19000101, hi: int = 20500101) -> Column:
    """Raw integer date that is NULL or outside lo..hi (covers zero, negative and short values)."""
    return ~fn.int_date_in_range(c, lo, hi)


def int_date_unparseable(c: ColumnOrName, lo: int = 19000101, hi: int = 20500101) -> Column:
    """Raw integer date inside lo..hi whose digits name no calendar date."""
    return fn.int_date_in_range(c, lo, hi) & fn.int_to_date(c).isNull()


def int_date_report(df: DataFrame, cols: Sequence[str], rule) -> DataFrame:
    """Per (date_column, raw_value) offending under ``rule``: the rows holding it."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("raw_value")) for c in cols])).alias("d")
    ).select("d.date_column", "d.raw_value")
    return long.where(rule(F.col("raw_value"))).groupBy("date_column", "raw_value").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def date_out_of_range(c: ColumnOrName, lo: dt.date, as_of: dt.datetime) -> Column:
    col = as_col(c)
    return F.coalesce((col < F.lit(lo)) | (col > F.lit(as_of.date())), F.lit(False))


def check_date_range(df: DataFrame, col: str, lo: dt.date, as_of: dt.datetime) -> DataFrame:
    """Distinct dates before ``lo`` or after the as-of date, with the rows holding each."""
    return df.where(date_out_of_range(col, lo, as_of)).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))


def check_amount_consistency(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Distinct offending (sales, quantity, price) with the repaired values and row counts."""
    offenders = df.where(fn.amount_inconsistent(sales, qty, price))
    return offenders.groupBy(
        F.col(sales).alias("raw_sales"), F.col(qty).alias("quantity"), F.col(price).alias("raw_price")
    ).agg(F.count(F.lit(1)).alias("row_count")).select(
        "raw_sales",
        "quantity",
        "raw_price",
        fn.repaired_sales("raw_sales", "quantity", "raw_price").alias("repaired_sales"),
        fn.repaired_price("raw_sales", "quantity", "raw_price").alias("repaired_price"),
        "row_count",
    )


def check_dimension_grain(df: DataFrame, key: str, out: str = "row_count") -> DataFrame:
    """Natural keys occurring in more than one dimension row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)
