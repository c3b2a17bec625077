"""Stupid-backoff language-model scores of documents against the whole corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.words import Words, grams

#: Characters of text in a block, whose n-grams a task holds, and per slice of the count table.
BLOCK_CHARS, SLICE_CHARS = 8_000_000, 25_000_000
BACKOFF = 0.4
#: Stands for any word, so that its count is that of all words.
_ALL = np.zeros(1, dtype=np.uint64)


def _block_grams(words: Words, n: int, shorter: np.ndarray | None, least_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of a block that may be frequent: their sorted hashes, counts, and places by last word.

    `shorter` has the corpus count of the n-gram one word shorter that ends at each word.
    An n-gram is at most as frequent as the two such ones in it. Where no n-gram may be
    frequent, the place is -1.
    """
    since = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    ends = np.flatnonzero(since >= n - 1)
    if shorter is not None:
        frequent = shorter >= least_count
        ends = ends[frequent[ends] & frequent[ends - 1]]
    key, inverse, count = np.unique(grams(words.hashes, n)[ends - n + 1] if len(ends) else _ALL[:0], return_inverse=True, return_counts=True)
    if n == 1:
        key, inverse, count = np.concatenate([_ALL, key]), inverse + 1, np.concatenate([[len(words.hashes)], count])
    place = np.full(len(words.hashes), -1)
    place[ends] = inverse
    return key, count, place


def _corpus_counts(words: Words, answers: pa.Table | None, order: int, least_count: int) -> tuple[int, list[np.ndarray]]:
    """Number of all words, and for each order the corpus count of the n-gram that ends at each word, 0 if it is rare."""
    total, found = 0, []
    for n in range(1, order + 1):
        _, _, place = _block_grams(words, n, found[-1] if found else None, least_count)
        rows = answers.filter(pc.equal(answers["n"], n)).sort_by("slice")["totals"]
        totals = np.concatenate([_unpacked(x.as_py()) for x in rows]).astype(np.int64)
        if n == 1:
            total = int(totals[0])
        found.append(np.where(place < 0, 0, totals[place]) if len(totals) else np.zeros(len(place), dtype=np.int64))
    return total, found


def _cuts(key: np.ndarray, slices: int) -> np.ndarray:
    """Bounds of the slices of the hash space in sorted hashes."""
    step = (1 << 64) // slices + 1
    edges = np.array([k * step for k in range(1, slices)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(key, edges), [len(key)]])


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers as all their lowest bytes, then all the next ones: the zeros of small numbers compress well."""
    return np.ascontiguousarray(numbers.astype(np.uint64, copy=False)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _asked(n: int, least_count: int, slices: int) -> Callable[..., pa.Table]:
    """The distinct n-grams of a block that may be frequent with their counts in it, a row for each slice of the hash space."""

    def run(block: pa.Table, answers: pa.Table | None) -> pa.Table:
        words = Words(block["text"])
        shorter = _corpus_counts(words, answers, n - 1, least_count)[1][-1] if n > 1 else None
        key, count, _ = _block_grams(words, n, shorter, least_count)
        bounds = _cuts(key, slices)
        parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table(
            {
                "slice": pa.array(np.arange(slices), pa.int32()),
                "block": pa.array(np.full(slices, block["block"][0].as_py()), pa.int32()),
                "grams": pa.array([_packed(np.diff(key[part], prepend=_ALL)) for part in parts], pa.binary()),
                "counts": pa.array([_packed(count[part]) for part in parts], pa.binary()),
            }
        )

    return run if n > 1 else lambda block: run(block, None)


def _counted(n: int, least_count: int) -> Callable[[pa.Table], pa.Table]:
    """The count table of a slice joined to the n-grams of each block, in their order; rare n-grams of several words get 0."""

    def run(rows: pa.Table) -> pa.Table:
        # Sorted n-grams travel as differences.
        asked = [np.cumsum(_unpacked(x.as_py()), dtype=np.uint64) for x in rows["grams"]]
        key, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(inverse, np.concatenate([_unpacked(x.as_py()) for x in rows["counts"]]), len(key)).astype(np.int64)
        if n > 1:
            total[total < least_count] = 0
        cuts = np.cumsum([0, *map(len, asked)])
        answers = [_packed(total[inverse[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"block": rows["block"], "n": pa.array([n] * len(rows), pa.int32()), "slice": rows["slice"], "totals": pa.array(answers, pa.binary())})

    return run


def _scored(order: int, least_count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words(block["text"])
        total, counts = _corpus_counts(words, answers, order, least_count)
        # An n-gram's probability is its count over that of the words before it; rarer ones back off.
        score = np.log(counts[0] / max(1, total)) + (order - 1) * np.log(BACKOFF)
        for n in range(2, order + 1):
            at = np.flatnonzero(counts[n - 1] >= least_count)
            at = at[counts[n - 1][at] > 0]
            score[at] = np.log(counts[n - 1][at] / counts[n - 2][at - 1]) + (order - n) * np.log(BACKOFF)
        # A text's first words have no longer n-grams to back off from.
        since = np.arange(len(score)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
        score -= np.maximum(0, order - 1 - since) * np.log(BACKOFF)
        total = np.concatenate([[0.0], np.cumsum(score)])[words.bounds]
        return pa.table({"id": block["id"], "n_words": pa.array(np.diff(words.bounds)), "log_score": pa.array(np.diff(total))})

    return run


def language_scores(docs: DataFrame, order: int = 2, least_count: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document by the n-gram counts of all documents.

    The probability of a word is the count of the n-gram that it ends over the count of
    the words before it. An n-gram with fewer than `least_count` occurrences gives way to
    the next shorter one, at 0.4 of its value. Returns one row per input row: the id,
    n_words, log_score (the sum of logarithms) and mean_log_score.

    Documents are dealt into blocks. Order by order, the n-grams of the blocks are summed
    into a count table, parted by hash, and joined to it. An n-gram is only counted if both
    n-grams in it that are a word shorter are frequent; otherwise it can't be. A word in
    every text thus sends one row per block.

    Words compare without case. Null, empty and wordless texts have zero words and null
    scores. Ids may be null or repeated; repeated rows count as often as they stand.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, slices = 1 + chars // BLOCK_CHARS, 1 + chars // SLICE_CHARS
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    texts, answers = blocked.groupBy("block"), None
    for n in range(1, order + 1):
        known = texts.cogroup(answers.groupBy("block")) if answers is not None else texts
        asked = known.applyInArrow(_asked(n, least_count, slices), "slice int, block int, grams binary, counts binary")
        # Dealt by block here, the answers are kept for the orders after this one.
        counted = asked.groupBy("slice").applyInArrow(_counted(n, least_count), "block int, n int, slice int, totals binary").repartition("block")
        answers = answers.union(counted) if answers is not None else counted
    scored = texts.cogroup(answers.groupBy("block")).applyInArrow(_scored(order, least_count), "id long, n_words long, log_score double")
    some = F.col("n_words") > 0
    return scored.select(F.col("id").alias(id_column), "n_words", F.when(some, F.col("log_score")).alias("log_score"), F.when(some, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def language_score_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document by the runs of up to three words in the corpus."""
    return language_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), order=3)
