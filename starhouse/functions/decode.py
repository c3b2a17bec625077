"""Code-to-label decodes used by the silver cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions._col import ColumnOrName, as_col


def decode(normalized: Column, groups: Mapping[str, Iterable[str]], default: ColumnOrName | None) -> Column:
    """Map a normalised code to a label.

    ``groups`` maps each label to the normalised spellings that mean it
    (compare upper-case literals with an upper-cased value). Values matching no
    group, and NULL, get ``default`` (a literal string, or a Column to pass
    another value through).
    """
    out = None
    for label, spellings in groups.items():
        spellings = list(spellings)
        cond = normalized == F.lit(spellings[0]) if len(spellings) == 1 else normalized.isin(spellings)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = F.lit(default) if isinstance(default, str) or default is None else default
    return out.otherwise(fallback)


def decode_with_fallback(
    value: ColumnOrName,
    normalized: Column,
    groups: Mapping[str, Iterable[str]],
    blank_label: str,
) -> Column:
    """Decode known spellings, give ``blank_label`` to NULL or blank values, pass the rest through unchanged."""
    value = as_col(value)
    blank = value.isNull() | (normalized == F.lit(""))
    return F.when(blank, F.lit(blank_label)).otherwise(decode(normalized, groups, value))


def prefer_source(primary: ColumnOrName, secondary: ColumnOrName, unknown: str = "N/A") -> Column:
    """Take the primary source's value unless it is ``unknown``; then the secondary; then ``unknown``."""
    return F.coalesce(F.nullif(as_col(primary), F.lit(unknown)), as_col(secondary), F.lit(unknown))
