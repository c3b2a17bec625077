"""Pack tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tokens import encoding, read_vocabulary, token_bytes
from starhouse.llm.words import groups

#: Partly filled windows that a task keeps (8 MB of ids at 2,048 per window).
OPEN = 1024
SCHEMA = "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

#: A piece of a document: id, start, token bytes, tokens of the document.
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Fills windows of `size` tokens; finished ones gather in `rows`.

    `levels[h]` counts the windows that hold h tokens. A piece goes where the sum of the
    squared counts becomes smallest, the fullest window winning ties, so no level gathers
    windows that no later piece fits.
    """

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence, self.rows = size, first_sequence, []
        # With these ends, opening or completing a window costs as much as it changes the sum.
        self.levels = np.zeros(size + 1)
        self.levels[0], self.levels[size] = 0.5, -0.5
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.open = 0

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        total, at = len(tokens) // 4, 0
        while total - at >= self.size:
            self._finish([(doc_id, at, tokens[4 * at : 4 * (at + self.size)], total)])
            at += self.size
        if at < total:
            self._place((doc_id, at, tokens[4 * at :], total))
        if self.open > OPEN:
            self.string_together()

    def _place(self, piece: Piece) -> None:
        length = len(piece[2]) // 4
        here = self.levels[: self.size - length + 1]
        cost = np.where(here > 0, self.levels[length:] - here, np.inf)
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))
        window = []
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.open -= 1
        window.append(piece)
        if level + length == self.size:
            self._finish(window)
        else:
            self.windows[level + length].append(window)
            self.levels[level + length] += 1
            self.open += 1

    def _finish(self, window: list[Piece]) -> None:
        offset = 0
        for doc_id, start, tokens, total in window:
            length = len(tokens) // 4
            self.rows.append((doc_id, start, length, tokens, total, self.sequence, offset))
            offset += length
        self.sequence += 1

    def string_together(self, last: bool = False) -> None:
        """Join the partly filled windows and cut them anew, so that at most one stays open.

        At the end its rest goes into sequences whose lengths are powers of two.
        """
        pieces = [piece for level in reversed(self.windows) for window in level for piece in window]
        self.windows = [[] for _ in range(self.size)]
        self.levels[1 : self.size] = 0
        self.open = 0
        rest = sum(len(piece[2]) // 4 for piece in pieces)
        window, room = [], self._next_length(rest, last)
        for doc_id, start, tokens, total in pieces:
            while tokens:
                part = tokens[: 4 * room]
                window.append((doc_id, start, part, total))
                taken = len(part) // 4
                start, tokens, room, rest = start + taken, tokens[4 * taken :], room - taken, rest - taken
                if not room:
                    self._finish(window)
                    window, room = [], self._next_length(rest, last)
        if window:
            filled = self.size - room
            self.windows[filled].append(window)
            self.levels[filled] += 1
            self.open = 1

    def _next_length(self, rest: int, last: bool) -> int:
        return self.size if rest >= self.size or not last else 1 << max(0, rest.bit_length() - 1)

    def take(self) -> pa.RecordBatch:
        columns, self.rows = list(zip(*self.rows)), []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], [part.split()[0] for part in SCHEMA.split(", ")])


def _packed(vocabulary: str, special: dict[str, int], end_id: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary, special)
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        for batch in groups(batches):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                packer.add(doc_id, token_bytes(encoder, text.as_py() or "") + end)
            if packer.rows:
                yield packer.take()
        packer.string_together(last=True)
        if packer.rows:
            yield packer.take()

    return run


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    special: dict[str, int] | None = None,
    size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack whole documents, each ended by `end_id`, into sequences of `size` tokens.

    `vocabulary_path` names a file with the tokens of a byte-level BPE tokenizer in base64
    and their ids; `special` has the ids of its special tokens, which count as such where a
    text holds them. `size` is a power of two. Documents fill windows of their own as long as they
    can. What is left of them is placed online: into the window where the sum of squared
    counts of equally filled windows becomes smallest. Each task packs its own partition
    with at most OPEN windows open; if there are more, and at the end, those are strung
    together and cut anew. All sequences are full, except up to log2(size) a task, whose
    lengths are smaller powers of two; so none needs padding.

    Returns a row per piece: the id, start (tokens of the document before it), length,
    tokens (ids as unsigned 32-bit little-endian integers, as in token files), doc_tokens,
    sequence_id (unique, with gaps) and offset in the sequence.

    Null and empty texts have only the end id. Ids may be null or repeated; each row is
    packed on its own. The packing follows the order of rows in a partition: write the
    result once and read the written rows.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_packed(vocabulary, special or {}, end_id, size), SCHEMA).withColumnRenamed("id", id_column)


def packed_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of their ids.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", end_id=1, special={"<|endoftext|>": 50256})
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
