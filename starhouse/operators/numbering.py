"""Distributed row numbering.

``row_number()`` over a window with no partition (a global surrogate key) or
over a partition holding a large share of the rows (one very busy customer)
runs in a single task. The operators here give the same numbers while
spreading the work:

1. The input is written once to the checkpoint folder, so every later pass
   sees the same rows in the same order.
2. Rows are range-partitioned and sorted on (group, order, copy salt); a hot
   group is split across buckets by its order columns and a group of identical
   rows by the salt.
3. Each bucket numbers its rows locally. A tiny table of per-bucket counts
   (one row per bucket, or per bucket and boundary group) gives the offsets
   that turn local numbers into global ones; it is broadcast, and its size is
   bounded by the bucket count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.config import materialize
from starhouse.functions._col import ColumnOrName, as_col

_SALT = "_sh_salt"
_POS = "_sh_pos"
_BUCKET = "_sh_bucket"
_LOCAL = "_sh_local"
_GROUP = "_sh_group"
_PIECE = "_sh_piece_rank"
_N = "_sh_n"
_OFFSET = "_sh_offset"
_VALUE = "_sh_value"
_AFTER = "_sh_after"
# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def _bucket_count(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return int(num_buckets)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, sort_orders: Sequence[Column], num_buckets: int) -> DataFrame:
    """Range-partition and sort ``df``; add the bucket and the local position of every row."""
    stable = materialize(df)
    salted = stable.withColumn(_SALT, F.monotonically_increasing_id())
    orders = [*sort_orders, F.col(_SALT).asc()]
    ranged = (
        salted.repartitionByRange(num_buckets, *orders)
        .sortWithinPartitions(*orders)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    return ranged.withColumn(_BUCKET, F.shiftrightunsigned(F.col(_POS), _RECORD_BITS)).withColumn(
        _LOCAL, F.col(_POS).bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    )


def sequence_number(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Number all rows 1..N without gaps in the order of ``order`` (sort-order Columns).

    Equals ``row_number().over(Window.orderBy(*order))`` cast to long, without a
    single-partition window. Rows that tie on every order column and differ
    elsewhere get an arbitrary relative order, so pass a total order.
    """
    r = _ranged(df, order, _bucket_count(df, num_buckets))
    counts = r.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_N))
    # One row per bucket: the running total runs on a table the size of the bucket count.
    offsets = counts.select(
        _BUCKET, (F.sum(_N).over(Window.orderBy(_BUCKET)) - F.col(_N)).alias(_OFFSET)
    )
    numbered = r.join(F.broadcast(offsets), _BUCKET).withColumn(
        out, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long")
    )
    return numbered.select(*df.columns, out)


def _group_key(groups: Sequence[ColumnOrName]) -> Column:
    return F.struct(*[as_col(g).alias(f"k{i}") for i, g in enumerate(groups)])


def rank_within(
    df: DataFrame,
    groups: Sequence[ColumnOrName],
    order: Sequence[Column],
    out: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Number the rows of each group 1..n in ``order``; NULL group keys form one group.

    Equals ``row_number().over(Window.partitionBy(*groups).orderBy(*order))``,
    but a group holding a large share of all rows is split over many tasks.
    """
    keyed = df.withColumn(_GROUP, _group_key(groups))
    r = _ranged(keyed, [F.col(_GROUP).asc(), *order], _bucket_count(df, num_buckets))
    # Rank within each (bucket, group) piece; hashing on the bucket spreads a hot group.
    pieces = r.withColumn(_PIECE, F.row_number().over(Window.partitionBy(_BUCKET, _GROUP).orderBy(_POS)))
    # Only a bucket's first or last group can continue in a neighbouring bucket.
    edges = r.groupBy(_BUCKET).agg(
        F.min_by(_GROUP, _POS).alias("first_group"), F.max_by(_GROUP, _POS).alias("last_group")
    )
    boundary = edges.select(F.explode(F.array("first_group", "last_group")).alias(_GROUP)).distinct()
    boundary_pieces = (
        r.join(F.broadcast(boundary), _GROUP, "left_semi").groupBy(_BUCKET, _GROUP).agg(F.count(F.lit(1)).alias(_N))
    )
    carry = boundary_pieces.select(
        _BUCKET,
        _GROUP,
        (F.sum(_N).over(Window.partitionBy(_GROUP).orderBy(_BUCKET)) - F.col(_N)).alias(_OFFSET),
    )
    ranked = pieces.join(F.broadcast(carry), [_BUCKET, _GROUP], "left").withColumn(
        out, (F.col(_PIECE) + F.coalesce(F.col(_OFFSET), F.lit(0))).cast("int")
    )
    return ranked.select(*df.columns, out)


def next_in_group(
    df: DataFrame,
    groups: Sequence[ColumnOrName],
    order: Sequence[Column],
    value: ColumnOrName,
    out: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same group in ``order`` (NULL for the last row).

    Equals ``lead(value)`` over the group window, but a group holding a large share of all
    rows is split over many tasks. The last row of a bucket takes the first one of the next
    bucket, from a table with one row per bucket.
    """
    keyed = df.withColumn(_GROUP, _group_key(groups)).withColumn(_VALUE, as_col(value))
    r = _ranged(keyed, [F.col(_GROUP).asc(), *order], _bucket_count(df, num_buckets))
    row = F.struct(_GROUP, _VALUE)
    firsts = r.where(F.col(_LOCAL) == 0).select(_BUCKET, row.alias(_VALUE))
    after = firsts.select(_BUCKET, F.lead(_VALUE).over(Window.orderBy(_BUCKET)).alias(_AFTER))
    following = F.coalesce(F.lead(row).over(Window.partitionBy(_BUCKET).orderBy(_POS)), F.col(_AFTER))
    found = r.join(F.broadcast(after), _BUCKET).withColumn(_AFTER, following)
    same_group = F.col(_AFTER)[_GROUP].eqNullSafe(F.col(_GROUP))
    return found.select(*df.columns, F.when(same_group, F.col(_AFTER)[_VALUE]).alias(out))
