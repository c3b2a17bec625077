"""Text cleaning and key normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions._col import ColumnOrName, as_col


def fold_key(c: ColumnOrName) -> Column:
    """Comparison form of a business key: trailing spaces removed, upper-cased.

    Source systems write the same key in different letter case and pad it on
    the right, so joins, groupings and key checks compare this form while the
    output keeps the original text.
    """
    return F.upper(F.rtrim(as_col(c)))


def trim_spaces(c: ColumnOrName, side: str = "both") -> Column:
    """Remove U+0020 spaces (only) from the given side: 'both', 'leading' or 'trailing'."""
    col = as_col(c)
    if side == "both":
        return F.trim(col)
    if side == "leading":
        return F.ltrim(col)
    if side == "trailing":
        return F.rtrim(col)
    raise ValueError(f"side must be 'both', 'leading' or 'trailing', not {side!r}")


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any letter case; other values pass unchanged."""
    col = as_col(c)
    return F.when(
        F.upper(col).startswith(prefix.upper()), F.substring(col, len(prefix) + 1, 2_147_483_647)
    ).otherwise(col)


def remove_char(c: ColumnOrName, char: str) -> Column:
    """Remove every occurrence of ``char``."""
    return F.replace(as_col(c), F.lit(char), F.lit(""))


def text_length(c: ColumnOrName) -> Column:
    """Width of a text value in Unicode characters, spaces included."""
    return F.char_length(as_col(c))


def over_width(c: ColumnOrName, width: int) -> Column:
    """True where a non-NULL text value is longer than ``width`` characters."""
    return F.coalesce(text_length(c) > F.lit(width), F.lit(False))
