"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64

import tiktoken
from pyspark.sql import SparkSession

#: How such vocabularies split a text before they join bytes: endings, words, numbers, other signs, white space.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

_ready: dict[tuple, tiktoken.Encoding] = {}


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """A vocabulary file with a token in base64 and its id on each line, about 1 MB, from any path that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encoding(vocabulary: str, special: dict[str, int]) -> tiktoken.Encoding:
    """The encoder of a vocabulary, kept between the tasks of a worker."""
    key = (hash(vocabulary), *sorted(special.items()))
    if key not in _ready:
        ranks = {base64.b64decode(token): int(number) for token, number in map(str.split, vocabulary.splitlines())}
        _ready.clear()
        _ready[key] = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _ready[key]


def token_bytes(encoder: tiktoken.Encoding, text: str) -> bytes:
    """Ids of the text as unsigned 32-bit little-endian integers; special tokens in it count as such."""
    return encoder.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
