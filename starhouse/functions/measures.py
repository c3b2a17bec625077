"""Repairs and rules for the sales measures (amount = quantity x price).

Both repairs read the raw values: apply them in one projection, never one
after the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions._col import ColumnOrName, as_col


def repaired_sales(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """quantity x |price| when the amount is NULL, not positive or differs from it; else the amount.

    Comparisons follow three-valued logic: when quantity x |price| is NULL and
    the amount is positive, the amount stays. A product beyond the integer range gives NULL.
    """
    s, q, p = as_col(sales), as_col(qty), as_col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected.try_cast("int")).otherwise(s)


def truncated_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer quotient truncated toward zero; NULL when the denominator is 0 or NULL."""
    n = as_col(numerator).cast("long")
    d = F.nullif(as_col(denominator), F.lit(0)).cast("long")
    # n - n % d is an exact multiple of d (the remainder keeps the sign of n),
    # so the division below is exact.
    return ((n - n % d) / d).try_cast("int")


def repaired_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Raw amount / quantity, truncated toward zero, when the price is NULL or not positive; else the price."""
    s, q, p = as_col(sales), as_col(qty), as_col(price)
    return F.when(p.isNull() | (p <= 0), truncated_quotient(s, q)).otherwise(p)


def amount_inconsistent(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """True where any measure is NULL or not positive, or amount differs from quantity x price (no abs)."""
    s, q, p = as_col(sales), as_col(qty), as_col(price)
    bad = s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q.cast("long") * p.cast("long"))
    return F.coalesce(bad, F.lit(False))
