"""Packing: exact round trip of token ids, full sequences, odd rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm.packing import OPEN, Packer, pack_documents
from starhouse.llm.tokens import encoding, read_vocabulary, token_bytes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH, SPECIAL = f"{FOLDER}/byte_bpe_50k.tiktoken", {"<|endoftext|>": 50256}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def test_ids_are_those_of_the_tokenizer(spark, tokenizer):
    pick = random.Random(5)
    alphabet = [*"ab 's't,.!1\u00b2\u00bd_-\n\t\r\x0b\x1c\x1f\x85\xa0\u2003\u3000\u00e9e\u0301\u0416\u4e2d\U0001f642\u00d7\u00aa", "  ", "don't", "'re", "<|endoftext|>"]
    encoder = encoding(read_vocabulary(spark, PATH), SPECIAL)
    for _ in range(20_000):
        text = "".join(pick.choices(alphabet, k=pick.randrange(12)))
        assert np.frombuffer(token_bytes(encoder, text), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_id_lies_in_one_full_sequence(spark, tokenizer):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(["alpha", "beta", "of", "the", "\n", "Größe"], k=pick.choice([1, 5, 40, 90, 700]))) for _ in range(300)]
    rows = [(i, x) for i, x in enumerate([*texts, None, "", "word " * 20_000, "same", "same"])] + [(7, "a second text under one id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("x")).withColumn("id", F.lit("y"))
    pieces = pack_documents(docs.repartition(3), PATH, end_id=1, special=SPECIAL, size=256).collect()
    expected = sorted(tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for _, text in rows if _ not in (7, None))
    found = defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
    got = []
    for doc_id, parts in found.items():
        if doc_id in (7, None):
            continue
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        got.append(np.frombuffer(b"".join(p.tokens for p in parts), dtype="<u4").tolist())
        assert {p.doc_tokens for p in parts} == {len(got[-1])}
    assert sorted(got) == expected
    assert sum(p.length for p in found[None]) == found[None][0].doc_tokens
    assert sum(p.length for p in found[7]) == sum({p.doc_tokens: p.doc_tokens for p in found[7]}.values())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    short = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        length = sum(p.length for p in parts)
        assert length <= 256 and length & (length - 1) == 0
        short += length < 256
    assert short <= 3 * 8


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH, end_id=1, special=SPECIAL).count() == 0


def test_pieces_that_never_fit_together_stay_bounded():
    packer = Packer(64, 0)
    for k in range(3 * OPEN):
        packer.add(k, b"\1\0\0\0" * 40)
        assert packer.open <= OPEN
    packer.string_together(last=True)
    assert sum(row[2] for row in packer.rows) == 3 * OPEN * 40


def test_placement_takes_the_smallest_sum_of_squares():
    pick, packer = random.Random(3), Packer(32, 0)
    for k in range(400):
        length = pick.randrange(1, 32)
        counts = [len(x) for x in packer.windows]
        options = []
        for level in range(0, 32 - length + 1):
            if level and not counts[level]:
                continue
            after = counts[:] + [0]
            if level:
                after[level] -= 1
            after[level + length] += 1
            options.append(sum(x * x for x in after[1:32]))
        packer.add(k, b"\1\0\0\0" * length)
        assert sum(len(x) ** 2 for x in packer.windows) == min(options)
