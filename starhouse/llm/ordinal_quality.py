"""Expected grade of a text by ordinal regression on hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.words import PUNCTUATION, Words, groups, mix

#: Weights that all words share by their hashes.
SIZE = 1 << 18
#: First bytes of a word that are a feature of their own.
PREFIX = 5
#: Features of fewer rated documents are not learned from.
LEAST_DOCS = 4
#: Rated documents to learn from, at most; they are chosen by a hash of their ids.
SAMPLE = 8_000
STEPS, RATE, DECAY = 120, 0.05, 1e-4


class Model(NamedTuple):
    """Grade k or better has the probability sigmoid(score - thresholds[k - 1])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade above 0, or a better one: a column per grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


# Letters and digits count as one kind of character behind a word.
_KINDS = np.where(PUNCTUATION, np.arange(256), ord("a")).astype(np.uint64)


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value: the hashed words, their beginnings and what stands behind them.

    A word equal to the one before it is a feature too. Values are logarithms of counts.
    """
    data = np.append(words.data, np.full(2, 10, dtype=np.uint8))
    begin = np.zeros(len(words.hashes), dtype=np.uint64)
    for k in range(PREFIX):
        at = words.first + k
        begin = begin * np.uint64(257) + np.where(at < words.end, data[at.clip(max=len(words.data))] | np.uint8(32), 0)
    behind = _KINDS[data[words.end]] * np.uint64(256) + _KINDS[data[words.end + 1]]
    echo = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    row = words.rows().astype(np.int64)
    hashes = [words.hashes, mix(begin + np.uint64(1 << 60)), mix(behind + np.uint64(1 << 61)), np.zeros(len(echo), dtype=np.uint64)]
    low = np.uint64(SIZE - 1)
    key = np.concatenate([(r * SIZE) + (h & low).astype(np.int64) for r, h in zip([row, row, row, row[echo]], hashes)])
    key, count = np.unique(key, return_counts=True)
    return key // SIZE, key % SIZE, np.log1p(count).astype(np.float32)


def fit(row: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray) -> Model:
    """Maximum likelihood of the cumulative-link model by gradient steps of adaptive size."""
    known = np.bincount(feature, minlength=SIZE)[feature] >= LEAST_DOCS
    row, value = row[known], value[known]
    used, feature = np.unique(feature[known], return_inverse=True)
    levels = int(grades.max()) + 1
    share = np.array([(grades >= k).mean() for k in range(1, levels)]).clip(0.001, 0.999)
    cuts = np.log((1 - share) / share)
    params = np.concatenate([np.zeros(len(used)), cuts])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, value * params[feature], len(grades))
        edges = np.concatenate([[-np.inf], params[len(used) :], [np.inf]])
        below, above = (1 / (1 + np.exp(np.clip(score - edges[grades + k], -50, 50))) for k in (0, 1))
        likely = np.maximum(above - below, 1e-9)
        slope = np.zeros_like(params)
        slope[: len(used)] = np.bincount(feature, value * (1 - below - above)[row], len(used))
        for k in range(1, levels):
            slope[len(used) + k - 1] = (below * (1 - below) / likely)[grades == k].sum() - (above * (1 - above) / likely)[grades == k - 1].sum()
        slope = slope / len(grades) + DECAY * params * (np.arange(len(params)) < len(used))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        params[len(used) :] = np.maximum.accumulate(params[len(used) :])
    weights = np.zeros(SIZE, dtype=np.float32)
    weights[used] = params[: len(used)]
    return Model(weights, params[len(used) :])


def learn(docs: DataFrame, grades: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model | None:
    """Fit the model to rated documents; `grades` has the id and grade (0, 1, ... upwards).

    Null grades and ids are left out, of several grades for an id the lowest counts. At
    most SAMPLE ratings are used. Returns None without any rated text.
    """
    rated = grades.where(F.col(id_column).isNotNull() & F.col("grade").isNotNull() & (F.col("grade") >= 0)).groupBy(F.col(id_column).alias("id")).agg(F.min("grade").cast("int").alias("grade"))
    sample = F.broadcast(rated.orderBy(F.xxhash64("id"), "id").limit(SAMPLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            row, feature, value = features(Words(batch.column("text"), PUNCTUATION))
            bounds = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (feature.astype(np.int32), value)]
            yield pa.record_batch([batch.column("id"), batch.column("grade"), *lists], ["id", "grade", "feature", "value"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text IS NOT NULL")
    table = texts.join(sample, "id").select(F.col("id").cast("long").alias("id"), "grade", "text").mapInArrow(run, "id long, grade int, feature array<int>, value array<float>").toArrow()
    if not len(table):
        return None
    table = table.combine_chunks().sort_by("id")
    feature, value = (table[c].combine_chunks() for c in ("feature", "value"))
    row = np.repeat(np.arange(len(table)), np.asarray(feature.value_lengths()))
    return fit(row, np.asarray(feature.flatten()).astype(np.int64), np.asarray(value.flatten()), np.asarray(table["grade"]).astype(np.int64))


def _scorer(model: Model, least_grade: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = Words(batch.column("text"), PUNCTUATION)
            row, feature, value = features(words)
            tails = model.tails(np.bincount(row, value * model.weights[feature], len(batch)))
            tails[np.diff(words.bounds) == 0] = 0
            chosen = tails[:, least_grade - 1] if 0 < least_grade <= tails.shape[1] else np.full(len(batch), float(least_grade <= 0))
            yield pa.record_batch([batch.column("id"), pa.array(tails.sum(axis=1)), pa.array(chosen)], ["id", "expected_grade", "p_selected"])

    return run


def ordinal_quality(docs: DataFrame, grades: DataFrame, least_grade: int, least_probability: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document with a model learned from rated ones.

    Returns one row per input row: the id, expected_grade, p_selected (probability of
    `least_grade` or better) and kept (that probability is at least `least_probability`).

    Null, empty and wordless texts get grade 0 and are not kept. Ids may be null or
    repeated. Without any rated text there is nothing to judge by: the first two are null
    and all documents are kept.
    """
    model = learn(docs, grades, id_column, text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    if model is None:
        none = F.lit(None).cast("double")
        return rows.select(F.col("id").alias(id_column), none.alias("expected_grade"), none.alias("p_selected"), F.lit(True).alias("kept"))
    scored = rows.mapInArrow(_scorer(model, least_grade), "id long, expected_grade double, p_selected double")
    return scored.select(F.col("id").alias(id_column), "expected_grade", "p_selected", (F.col("p_selected") >= least_probability).alias("kept"))


def grade(quality: Column, toxic: Column) -> Column:
    """Grades of the labels table: 0 toxic, 1 poor, 2 good."""
    return F.when(toxic > 0, 0).when(quality.isNotNull() & toxic.isNotNull(), F.least(quality, F.lit(1)) + 1)


def ordinal_quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade of every document, learned from the labels; kept are those that are probably good and not toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    grades = labels.select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return ordinal_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), grades, least_grade=2)
