"""Repeated passages by a sparse suffix array over content-selected positions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.repeats import Finder, documents, later_occurrences, without_ranges
from starhouse.llm.words import Words, grams

#: Words whose hash selects a position.
SEED = 4


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over each full window of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """Positions whose seed has the smallest hash in some run of `window` positions."""
    seeds = grams(words, SEED)
    if len(seeds) < window:
        return np.zeros(0, dtype=np.int64)
    low = _sliding(seeds, window, np.minimum)
    edge = np.zeros(window - 1, dtype=np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), window, np.maximum) == seeds)


def _suffixes(length: int) -> Finder:
    # Any passage of `length` words has a selected position in its first `window` places,
    # with `prefix` more words behind it.
    prefix = length * 3 // 8
    window = length - prefix - SEED + 1

    def find(words: Words):
        at = minimisers(words.hashes, window)
        row = np.searchsorted(words.bounds, at, side="right") - 1
        inside = at + prefix <= words.bounds[row + 1]
        at, row = at[inside], row[inside]
        short = np.concatenate([(words.hashes % np.uint64(255)).astype(np.uint8) + np.uint8(1), [np.uint8(0)]])
        left, right = at[:, None] - 1 - np.arange(window - 1), at[:, None] + prefix + np.arange(length - prefix)
        before = short[np.where(left >= words.bounds[row][:, None], left, -1)]
        after = short[np.where(right < words.bounds[row + 1][:, None], right, -1)]
        start = at - words.bounds[row]
        keys = grams(words.hashes, prefix)
        return (keys[at] if len(at) else keys[:0]), row, start, start + prefix, before, after

    return find


def suffix_dedup(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut passages of at least `length` words that an earlier document, or the same one earlier, has.

    Suffixes are kept only at positions that their content selects, about one in sixteen,
    so that equal passages keep equal positions. They are sorted by their first words, and
    equal ones by the words around them. Each match is extended left and right as far as
    all passages of `length` words around it occurred before. Every such passage holds a
    selected position near its start, so none is missed, whatever else quotes a part of it.

    Returns the documents that change: the id, n_removed_words, removed (word ranges),
    first_in (documents where the passages occurred before) and the text left. Words
    compare without case. Rows with a null id or text take no part. Rows that repeat id
    and text are one document and lose the same; different texts under one id are
    different documents. Next to the words that match exactly, one differing word in 255
    is taken as equal.
    """
    rows = documents(docs, id_column, text_column)
    return without_ranges(rows, later_occurrences(rows, _suffixes(length)), lambda words: lambda start, end: end - start >= length).withColumnRenamed("id", id_column)


def suffix_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that lose passages of 50 or more words which occurred before."""
    return suffix_dedup(spark.read.parquet(f"{sf_dir}/documents.parquet"))
