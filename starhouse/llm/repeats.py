"""Passages that occurred before: find each later occurrence of a key and cut it from the texts.

An occurrence is a range of words of a document with a key that stands for its content.
It may bring the words around it, and then stands for every passage of a given length
that contains it. Equal passages are sorted together and each is compared with the first
one in the order of document and place. That happens once inside each block of text and
once, for the first ones of each block, across all blocks. A passage in a third of all
documents thus sends one row per block.

A document is known by its id and a hash of its text: rows that repeat one are the same
document, and texts under one id are different ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.words import Words, groups, mix

#: Text handled at once.
BLOCK_BYTES = 16 << 20
#: Occurrences handed on at once.
ROWS = 1 << 16
KINDS = {"key": pa.int64(), "id": pa.int64(), "version": pa.int64(), "start": pa.int32(), "end": pa.int32(), "other": pa.int64(), "before": pa.binary(), "after": pa.binary()}
SCHEMA = "key long, id long, version long, start int, end int, other long, before binary, after binary"
RANGES = "id long, version long, start int, end int, other long"

#: A random number for each byte at each place around an occurrence.
_LEFT, _RIGHT = mix(np.arange(1, 2 * 256 * 256 + 1, dtype=np.uint64)).reshape(2, 256, 256)


def _sums(around: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of the first 0, 1, 2, … bytes of each row."""
    out = np.zeros((len(around), around.shape[1] + 1), dtype=np.uint64)
    np.cumsum(codes[np.arange(around.shape[1]), around], axis=1, out=out[:, 1:])
    return out


def _reach(around: np.ndarray) -> np.ndarray:
    """How many words of the text stand in each row, before the zeros behind its end."""
    return (around != 0).sum(axis=1)


class Occurrences:
    """Occurrences sorted by key, document and place; `before` and `after` hold a byte per word around them."""

    def __init__(self, columns: dict[str, np.ndarray]):
        order = np.lexsort(tuple(columns[c] for c in ("start", "version", "id", "key")))
        self.columns = {name: column[order] for name, column in columns.items()}

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def take(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        return {name: column[rows] for name, column in self.columns.items()}

    def _passages(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each passage that contains an occurrence, by the number of words before it, and which ones there are."""
        before, after, key = self["before"][rows], self["after"][rows], self["key"][rows].view(np.uint64)
        left = np.arange(before.shape[1] + 1)
        right = after.shape[1] - left if after.shape[1] else left
        there = (left <= _reach(before)[:, None]) & (right <= _reach(after)[:, None])
        return mix(key[:, None] + _sums(before, _LEFT) + _sums(after, _RIGHT)[:, right] + left.astype(np.uint64)), there

    def compare(self) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """The ranges that occurred before, the rows they come from, and the rows with a passage that is the first of its kind."""
        key = self["key"]
        same = key[1:] == key[:-1]
        rows = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False)) if len(key) else np.zeros(0, dtype=np.int64)
        alone = np.ones(len(key), dtype=bool)
        alone[rows] = False
        passages, there = self._passages(rows)
        at, left = np.nonzero(there)
        _, first, kind = np.unique(passages[there], return_index=True, return_inverse=True)
        first = at[first][kind]  # in the order of rows, as `np.nonzero` goes by rows
        ids, versions, starts = (self[c][rows] for c in ("id", "version", "start"))
        again = (ids[at] != ids[first]) | (versions[at] != versions[first]) | (starts[at] != starts[first])
        leading = np.concatenate([np.flatnonzero(alone), rows[np.unique(first)]])
        # The passages of one occurrence overlap in it, so together they are one range.
        at, left, first = at[again], left[again], first[again]
        some, low = np.unique(at, return_index=True)
        high = np.append(low[1:], len(at)) - 1 if len(at) else low
        found = {
            "id": ids[some],
            "version": versions[some],
            "start": starts[some] - left[high],
            "end": self["end"][rows][some] + (self["after"].shape[1] - left[low] if self["after"].shape[1] else 0),
            "other": ids[first[high]] if len(at) else ids[:0],
        }
        return found, rows[some], np.sort(leading)


def _batch(columns: dict[str, np.ndarray], names: str) -> pa.RecordBatch:
    """The columns as a batch with the given layout; missing ones are null."""
    count, out = len(columns["id"]), {}
    for name in (part.split()[0] for part in names.split(", ")):
        column = columns.get(name)
        if column is None:
            out[name] = pa.nulls(count, KINDS[name])
        elif column.ndim == 2:
            offsets = pa.array(np.arange(count + 1) * column.shape[1], pa.int32())
            out[name] = pa.Array.from_buffers(pa.binary(), count, [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(column).tobytes())])
        else:
            out[name] = pa.array(column.astype(KINDS[name].to_pandas_dtype(), copy=False))
    return pa.record_batch(out)


#: Gives the key, row, first word and word after the last one of each occurrence in a block, and the words
#: before and after it as bytes (never 0), nearest first, padded with 0.
Finder = Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _occurrences(batch: pa.RecordBatch, find: Finder) -> Occurrences:
    key, row, start, end, before, after = find(Words(batch.column("text")))
    # An occurrence too near to both ends of its text is in no passage.
    long = _reach(before) + _reach(after) >= after.shape[1]
    ids, versions = (np.asarray(batch.column(c))[row[long]] for c in ("id", "version"))
    places = {"start": start[long].astype(np.int32), "end": end[long].astype(np.int32)}
    return Occurrences({"key": key[long].view(np.int64), "id": ids, "version": versions, **places, "before": before[long], "after": after[long]})


def _inside(find: Finder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, size=BLOCK_BYTES):
            block = _occurrences(batch, find)
            found, _, leading = block.compare()
            if len(found["id"]):
                yield _batch(found, SCHEMA)
            for at in range(0, len(leading), ROWS):
                yield _batch(block.take(leading[at : at + ROWS]), SCHEMA)

    return run


def _columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    out = {name: np.asarray(batch.column(name)) for name in ("key", "id", "version", "start", "end")}
    for name in ("before", "after"):
        rows = batch.column(name).to_pylist()
        out[name] = np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), len(rows[0]))
    return out


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted occurrences of all blocks; ranges found before pass through.

    Of the last key, the rows that lead are carried on to the next batch.
    """
    carried: dict[str, np.ndarray] | None = None
    for batch in batches:
        ready = batch.filter(batch.column("key").is_null())
        if len(ready):
            yield ready.select([part.split()[0] for part in RANGES.split(", ")])
        batch = batch.filter(batch.column("key").is_valid())
        if not len(batch):
            continue
        columns = _columns(batch)
        columns["new"] = np.ones(len(batch), dtype=bool)
        if carried is not None:
            columns = {name: np.concatenate([carried[name], column]) for name, column in columns.items()}
        rows = Occurrences(columns)
        found, at, leading = rows.compare()
        new = rows["new"][at]
        if new.any():
            yield _batch({name: column[new] for name, column in found.items()}, RANGES)
        carried = rows.take(leading[rows["key"][leading] == rows["key"][-1]])
        carried["new"] = np.zeros(len(carried["key"]), dtype=bool)


def documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, version, text): the rows with an id, and a hash that tells texts under one id apart."""
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("version"), text.alias("text")).where("id IS NOT NULL")


def later_occurrences(docs: DataFrame, find: Finder) -> DataFrame:
    """(id, version, start, end, other): word ranges of the `documents` that occurred before, in `other`."""
    found = docs.mapInArrow(_inside(find), SCHEMA)
    # Ranges that are ready have no key; their ids spread them.
    dealt = found.repartition(F.coalesce("key", F.xxhash64("id", "start"))).sortWithinPartitions("key", "id", "version", "start")
    return dealt.mapInArrow(_across, RANGES)


#: Gives for a block of words a test whether the range from one word up to another may be cut.
Enough = Callable[[Words], Callable[[int, int], bool]]


def _cut(enough: Enough) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words, out = Words(batch.column("text")), []
            may_go = enough(words)
            for i, ranges in enumerate(batch.column("ranges").to_pylist()):
                first, end = (x[words.bounds[i] : words.bounds[i + 1]] for x in (words.first, words.end))
                merged: list[list] = []
                for r in sorted(ranges, key=lambda r: (r["start"], r["end"])):
                    if merged and r["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], r["end"])
                        merged[-1][2].add(r["other"])
                    else:
                        merged.append([r["start"], r["end"], {r["other"]}])
                merged = [m for m in merged if may_go(words.bounds[i] + m[0], words.bounds[i] + m[1])]
                if merged:
                    parts, at = [], words.offsets[i]
                    for a, b, _ in merged:
                        parts.append(words.data[at : first[a]].tobytes())
                        at = end[b - 1]
                    parts.append(words.data[at : words.offsets[i + 1]].tobytes())
                    out.append((batch.column("id")[i].as_py(), sum(b - a for a, b, _ in merged), [{"start": a, "end": b} for a, b, _ in merged], sorted(set().union(*(m[2] for m in merged))), b"".join(parts).decode()))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})), pa.list_(pa.int64()), pa.string()]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], ["id", "n_removed_words", "removed", "first_in", "text"])

    return run


def without_ranges(docs: DataFrame, ranges: DataFrame, enough: Enough) -> DataFrame:
    """The `documents` that lose the ranges which `enough` accepts, touching ranges taken together.

    Returns id, n_removed_words, removed (word ranges), first_in (where they occurred before) and the text left.
    """
    per_text = ranges.groupBy("id", "version").agg(F.collect_set(F.struct("start", "end", "other")).alias("ranges"))
    return docs.join(per_text, ["id", "version"]).mapInArrow(
        _cut(enough), "id long, n_removed_words long, removed array<struct<start:int,end:int>>, first_in array<long>, text string"
    )
