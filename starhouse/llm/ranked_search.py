"""Ranked search for whole queries over bit-sliced Bloom signatures.

The index has a signature of every document: a term sets a few bits, and one that occurs
at least 2, 4, 8, … times sets further ones. Signatures of documents of like length are
kept as slices: one bitmap over the documents for each bit. A query reads the slices of
its terms only. They never miss a term, so the weighted sum of what they show is an upper
bound of each document's score. Documents whose bound reaches a score that enough known
documents have are scored exactly from their texts; all others are proven worse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.config import materialize
from starhouse.llm.shared import key_filter, may_contain
from starhouse.llm.words import Words, groups, mix

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
BLANK = np.ones(256, dtype=bool)
BLANK[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Bits that an entry sets, and bits per entry of a signature, which is rounded up to a power of two.
HASHES, BITS = 4, 10
#: Text in a group, documents in a row of the index, and distinct terms and queries that are searched at once.
GROUP_BYTES, ROW_DOCS, QUERY_TERMS, QUERIES = 16 << 20, 1024, 8192, 4096
#: Documents with the highest bounds that are scored first, as a multiple of the results wanted.
FIRST = 3
INDEX = "ids array<long>, lengths array<long>, slices binary"


def _counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of each distinct term of each row."""
    rows = words.rows()
    order = np.lexsort((words.hashes, rows))
    rows, terms = rows[order], words.hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])])[: len(rows)])
    return rows[new], terms[new], np.diff(np.append(new, len(rows)))


def _bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits (one row per hash) of terms that occur at least 2**level times, in a signature of `width` bits."""
    mixed = mix(terms + np.uint64(2 * level + 1))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return np.stack([((mixed + np.uint64(k) * step) & np.uint64(width - 1)).astype(np.int64) for k in range(HASHES)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, size=GROUP_BYTES):
        words = Words(batch.column("text"), BLANK)
        rows, terms, found = _counts(words)
        lengths, ids = np.diff(words.bounds), batch.column("id")
        levels = np.frexp(found)[1]  # 1 for one occurrence, 2 for two or three, …
        entries = np.bincount(rows, levels, len(batch))
        widths = 1 << np.ceil(np.log2(np.maximum(entries * BITS, 64))).astype(np.int64)
        for width in np.unique(widths[lengths > 0]):
            members = np.flatnonzero((widths == width) & (lengths > 0))
            for at in range(0, len(members), ROW_DOCS):
                some = members[at : at + ROW_DOCS]
                place = np.full(len(batch), -1)
                place[some] = np.arange(len(some))
                mine = place[rows] >= 0
                column, term, level = place[rows[mine]], terms[mine], levels[mine]
                bits = np.zeros((width, len(some)), dtype=bool)
                for k in range(int(level.max())):
                    high = level > k
                    bits[_bits(term[high], k, int(width)), column[high]] = True
                yield pa.record_batch(
                    [
                        pa.array([ids.take(pa.array(some)).to_pylist()], pa.list_(pa.int64())),
                        pa.array([lengths[some]], pa.list_(pa.int64())),
                        pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
                    ],
                    ["ids", "lengths", "slices"],
                )


def signature_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Signatures of all documents that have a term: a row for up to ROW_DOCS documents of like length."""
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(_signatures, INDEX)


class Queries(NamedTuple):
    """Queries that are searched at once; query i has the terms `at[bounds[i]:bounds[i + 1]]`."""

    ids: list[int | None]
    terms: np.ndarray
    at: np.ndarray
    times: np.ndarray
    bounds: np.ndarray


class Corpus(NamedTuple):
    """What scores need of all documents: their number, their terms in total, and a weight for each query term."""

    docs: int
    length: int
    weights: np.ndarray

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        return 25 + 75 * lengths * self.docs // self.length


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches):
        rows, terms, found = _counts(Words(batch.column("text"), BLANK))
        cuts = np.searchsorted(rows, np.arange(len(batch) + 1))
        packed = [[x[a:b].astype(np.int64, copy=False).tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in (terms.view(np.int64), found)]
        yield pa.record_batch([batch.column("id"), *(pa.array(x, pa.binary()) for x in packed)], ["id", "terms", "times"])


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size; a longer one is a block of its own."""

    def block(rows: list) -> Queries:
        terms = [np.frombuffer(row.terms, dtype=np.uint64) for row in rows]
        known, at = np.unique(np.concatenate(terms), return_inverse=True)
        times = np.concatenate([np.frombuffer(row.times, dtype=np.int64) for row in rows])
        return Queries([row.id for row in rows], known, at, times, np.cumsum([0, *map(len, terms)]))

    held, size = [], 0
    for row in items.mapInArrow(_query_terms, "id long, terms binary, times binary").where("length(terms) > 0").toLocalIterator():
        if held and (size + len(row.terms) // 8 > QUERY_TERMS or len(held) == QUERIES):
            yield block(held)
            held, size = [], 0
        held.append(row)
        size += len(row.terms) // 8
    if held:
        yield block(held)


def _places(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are query terms, and their places in `terms`."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[at] == hashes
    return hit, at[hit]


def _document_frequencies(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in groups(batches):
            words = Words(batch.column("text"), BLANK)
            hit, at = _places(terms, words.hashes)
            pairs = np.unique(words.rows()[hit] * len(terms) + at)
            total += np.bincount(pairs % len(terms), minlength=len(terms))
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["term", "docs"])

    return run


def _bounds(row: dict, queries: Queries, corpus: Corpus) -> np.ndarray:
    """An upper bound of the score of each document of an index row (columns) for each query (rows)."""
    lengths = np.array(row["lengths"])
    norm, slices = corpus.norm(lengths), np.frombuffer(row["slices"], dtype=np.uint8).reshape(-1, (len(lengths) + 7) // 8)
    parts, before = np.zeros((len(queries.terms), len(lengths))), 0
    live, shown = np.arange(len(queries.terms)), np.uint8(255)
    for level in count():
        shown = shown & np.bitwise_and.reduce(slices[_bits(queries.terms[live], level, len(slices))])
        some = shown.any(axis=1)
        live, shown = live[some], shown[some]
        if not len(live):
            break
        most = np.minimum(2.0 ** (level + 1) - 1, lengths)
        part = 1e9 * most / (1000 * most + 8 * norm)
        parts[live] += np.unpackbits(shown, axis=1, count=len(lengths)) * (part - before)
        before = part
    weights = corpus.weights[queries.at] * queries.times
    # A little more than the sum, for rounding.
    return np.stack([weights[a:b] @ parts[queries.at[a:b]] for a, b in zip(queries.bounds[:-1], queries.bounds[1:])]) * (1 + 1e-9)


def _highest(queries: Queries, corpus: Corpus, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The `most` documents with the highest bounds for each query, of those that a task sees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, ids = np.zeros((len(queries.ids), 0)), np.zeros((len(queries.ids), 0), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                named = np.array([i is not None for i in row["ids"]])
                top = np.concatenate([top, _bounds(row, queries, corpus)[:, named]], axis=1)
                ids = np.concatenate([ids, np.broadcast_to(np.array([i for i in row["ids"] if i is not None], dtype=np.int64), (len(ids), named.sum()))], axis=1)
                if top.shape[1] > most:
                    best = np.argpartition(-top, most - 1, axis=1)[:, :most]
                    top, ids = np.take_along_axis(top, best, 1), np.take_along_axis(ids, best, 1)
        query, place = np.nonzero(top)
        yield pa.record_batch([pa.array(query), pa.array(ids[query, place]), pa.array(top[query, place])], ["query", "id", "bound"])

    return run


def _reaching(queries: Queries, corpus: Corpus, least: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The documents whose bound reaches the query's entry in `least`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query, place = np.nonzero(_bounds(row, queries, corpus) >= least[:, None])
                yield pa.record_batch([pa.array(query), pa.array(row["ids"], pa.int64()).take(pa.array(place))], ["query", "id"])

    return run


def _occurrences(terms: np.ndarray, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Length, query terms and their occurrences of the documents that may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            batch = batch.filter(pa.array(may_contain(wanted, np.asarray(batch.column("id")))))
            if len(batch):
                words = Words(batch.column("text"), BLANK)
                hit, at = _places(terms, words.hashes)
                pairs, times = np.unique(words.rows()[hit] * len(terms) + at, return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(len(batch) + 1) * len(terms))
                packed = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in (pairs % len(terms), times)]
                yield pa.record_batch([batch.column("id"), pa.array(np.diff(words.bounds)), *(pa.array(x, pa.binary()) for x in packed)], ["id", "length", "terms", "times"])

    return run


def _exact(queries: Queries, corpus: Corpus) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, of = corpus.weights[queries.at] * queries.times, np.zeros(len(queries.terms), dtype=np.int64)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                times = np.frombuffer(row["times"], dtype=np.int64)
                terms = np.frombuffer(row["terms"], dtype=np.int64)
                of[terms] = 1_000_000_000 * times // (1000 * times + 8 * corpus.norm(np.int64(row["length"])))
                for query in row["queries"]:
                    part = slice(queries.bounds[query], queries.bounds[query + 1])
                    out.append((query, row["id"], int(weights[part] @ of[queries.at[part]])))
                of[terms] = 0
            if out:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], ["query", "id", "score"])

    return run


def _scores(docs: DataFrame, pairs: DataFrame, queries: Queries, corpus: Corpus, results: int) -> DataFrame:
    """The best `results` documents per query of the pairs (query, id), scored from their texts."""
    wanted = materialize(pairs.where("id IS NOT NULL").groupBy("id").agg(F.collect_set("query").alias("queries")))
    found = docs.where("id IS NOT NULL").mapInArrow(_occurrences(queries.terms, key_filter(wanted, F.col("id"))), "id long, length long, terms binary, times binary")
    scored = found.join(wanted, "id").mapInArrow(_exact(queries, corpus), "query long, id long, score long").where("score > 0")
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= results)


def _search(docs: DataFrame, index: DataFrame, queries: Queries, size: tuple[int, int], results: int) -> DataFrame:
    frequency = np.zeros(len(queries.terms), dtype=np.int64)
    for term, found in docs.mapInArrow(_document_frequencies(queries.terms), "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():  # a row per query term
        frequency[term] = found
    corpus = Corpus(*size, np.floor(1000 * np.log((2 * size[0] + 2) / (2 * frequency + 1))).astype(np.int64))
    first = index.mapInArrow(_highest(queries, corpus, FIRST * results), "query long, id long, bound double")
    first = first.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "id"))).where(F.col("place") <= FIRST * results)
    least = np.ones(len(queries.ids))
    for query, score in _scores(docs, first, queries, corpus, results).where(F.col("rank") == results).select("query", "score").collect():  # a row per query
        least[query] = score
    found = _scores(docs, index.mapInArrow(_reaching(queries, corpus, least), "query long, id long"), queries, corpus, results)
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item long")
    return found.join(F.broadcast(names), "query").select("item", F.col("rank").cast("int"), "id", "score")


def ranked_search(
    docs: DataFrame,
    index: DataFrame,
    items: DataFrame,
    results: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The documents with the highest scores for each item's text.

    `index` is the written `signature_index` of the same documents. A term's weight w is
    floor(1000 * ln((2N + 2) / (2 df + 1))) for N documents with a term, df of them with
    this one. A document of n terms, L / N being the mean, scores the sum over the item's
    terms, repeats included, of w * (10^9 tf div (1000 tf + 8 m)), where tf counts the
    term in it and m is 25 + 75 n N div L.

    Returns the item, rank (from 1; equal scores by ascending id), the document's id and
    the score, for up to `results` documents with a score above 0. Items are searched in
    blocks of bounded size. Every row is an item or document of its own, also if it
    repeats another; documents without an id count in the statistics but are not
    returned. Null, empty and termless texts match nothing.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).cast("string").alias("text"))
    size = index.select(F.size("lengths").cast("long").alias("docs"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("length")).agg(F.sum("docs"), F.sum("length")).first()
    found = [_search(docs, index, queries, tuple(size), results) for queries in _blocks(items)] if size[0] else []
    empty = docs.sparkSession.createDataFrame([], "item long, rank int, id long, score long")
    return reduce(DataFrame.union, found or [empty]).select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def ranked_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return ranked_search(docs, materialize(signature_index(docs)), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
