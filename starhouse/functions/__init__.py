"""Column expressions shared by the operators.

Every function returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so several of them compose into one projection that stays inside
whole-stage code generation.
"""

from starhouse.functions.text import (
    fold_key,
    trim_spaces,
    strip_prefix,
    remove_char,
    over_width,
    text_length,
)
from starhouse.functions.decode import decode, decode_with_fallback, prefer_source
from starhouse.functions.dates import int_to_date, int_date_in_range, not_after, date_as_int, minus_one_day, as_of_timestamp
from starhouse.functions.measures import repaired_sales, repaired_price, amount_inconsistent, truncated_quotient

__all__ = [
    "fold_key",
    "trim_spaces",
    "strip_prefix",
    "remove_char",
    "over_width",
    "text_length",
    "decode",
    "decode_with_fallback",
    "prefer_source",
    "int_to_date",
    "int_date_in_range",
    "not_after",
    "date_as_int",
    "minus_one_day",
    "as_of_timestamp",
    "repaired_sales",
    "repaired_price",
    "amount_inconsistent",
    "truncated_quotient",
]
