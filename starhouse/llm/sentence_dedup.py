"""Repeated runs of consecutive sentences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.repeats import Enough, Finder, documents, later_occurrences, without_ranges
from starhouse.llm.words import Words, grams, run_hashes

#: Long passages without full stops are parted too: after one pair of words in PART, which
#: the words themselves decide, and then every LONGEST words. This keeps copies aligned.
PART, LONGEST = 20, 12
_STOPS = np.isin(np.arange(256), list(b".!?"))


def sentence_starts(words: Words, parted: bool) -> np.ndarray:
    """Positions in `words` where a sentence, or if `parted` a part of a long one, begins."""
    count = len(words.hashes)
    new = np.zeros(count, dtype=bool)
    new[words.bounds[:-1][words.bounds[:-1] < count]] = True
    if count:
        lines = np.searchsorted(np.flatnonzero(words.data == 10), words.first)
        new[1:] |= _STOPS[words.data[words.end[:-1] - 1]] | (lines[1:] != lines[:-1])
        if parted:
            new[1:] |= grams(words.hashes, 2) % np.uint64(PART) == 0
    starts = np.flatnonzero(new)
    if not parted:
        return starts
    since = np.arange(count) - np.repeat(starts, np.diff(np.append(starts, count)))
    return np.flatnonzero(since % LONGEST == 0)


def _run_ends(words: Words, starts: np.ndarray, sentences: int, run_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the run from each start on."""
    ends = np.append(starts[1:], len(words.hashes))
    last = np.maximum(np.arange(len(starts)) + sentences - 1, np.searchsorted(ends, starts + run_words))
    return starts[last < len(ends)], ends[last[last < len(ends)]]


def _runs(sentences: int, run_words: int) -> Finder:
    def find(words: Words):
        whole = _run_ends(words, sentence_starts(words, parted=False), sentences, 0)
        parts = _run_ends(words, sentence_starts(words, parted=True), sentences, run_words)
        # Many runs of parts are runs of whole sentences; each is compared once.
        start, end = np.unique(np.concatenate([whole, parts], axis=1), axis=1)
        row = np.searchsorted(words.bounds, start, side="right") - 1
        good = end <= words.bounds[row + 1]
        start, end, row = start[good], end[good], row[good]
        none = np.zeros((len(start), 0), dtype=np.uint8)
        return run_hashes(words.hashes, start, end), row, start - words.bounds[row], end - words.bounds[row], none, none

    return find


def _enough(sentences: int, least_words: int) -> Enough:
    def of(words: Words) -> Callable[[int, int], bool]:
        edges = np.append(sentence_starts(words, parted=False), len(words.hashes))
        return lambda start, end: bool(end - start >= least_words or np.searchsorted(edges, end, side="right") - np.searchsorted(edges, start) > sentences)

    return of


def sentence_dedup(docs: DataFrame, sentences: int = 3, run_words: int = 12, least_words: int = 25, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut sentences covered by a run of `sentences` sentences that occurred before.

    From every sentence on, a run of `sentences` sentences is compared with all others,
    however short it is; its first occurrence, by id and place, stays. To find passages
    inside long sentences too, these are also parted, and runs of as many parts, or of more
    until they have `run_words` words, are compared. Repeated runs that touch are taken
    together, and cut if they hold `sentences` whole sentences or have `least_words` words.

    Returns the documents that change: the id, n_removed_words, removed (word ranges),
    first_in (documents where the runs occurred before) and the text left. Words compare
    without case. Rows with a null id or text take no part. Rows that repeat id and text are
    one document and lose the same; different texts under one id are different documents.
    """
    rows = documents(docs, id_column, text_column)
    return without_ranges(rows, later_occurrences(rows, _runs(sentences, run_words)), _enough(sentences, least_words)).withColumnRenamed("id", id_column)


def sentence_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that lose runs of three or more sentences which occurred before."""
    return sentence_dedup(spark.read.parquet(f"{sf_dir}/documents.parquet"))
