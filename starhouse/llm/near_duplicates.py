"""Near-duplicate documents: SuperMinHash signatures, banding, verification, union-find."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.config import materialize
from starhouse.llm.shared import key_filter, may_contain
from starhouse.llm.superminhash import signatures
from starhouse.llm.words import Words, grams, groups, mix
from starhouse.operators.components import components

#: With these, a pair of similarity 0.85 shares no band once in two million pairs, one of 0.8 once in 20,000.
SLOTS, BAND = 128, 5


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of `width` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    return np.unique(grams(words, min(width, len(words))))


def _as_long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), _as_long(values))


def _sketches(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            words = Words(batch.column("text"))
            sets = [shingles(words.row(i), width) for i in range(len(batch))]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            elements = np.concatenate(sets)
            mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(elements))])
            plain = np.concatenate([[np.uint64(0)], np.cumsum(elements)])
            slots = signatures(elements, bounds, SLOTS)
            n = SLOTS // BAND
            bands = np.stack([grams(np.append(slots[:, k * BAND : (k + 1) * BAND], np.full((len(sets), 1), k, dtype=np.uint64), axis=1).ravel(), BAND + 1)[:: BAND + 1] for k in range(n)], axis=1)
            yield pa.record_batch(
                [
                    batch.column("id"),
                    pa.array(sizes),
                    _as_long(plain[bounds[1:]] - plain[bounds[:-1]]),
                    _as_long(mixed[bounds[1:]] - mixed[bounds[:-1]]),
                    _lists(bands.ravel(), np.arange(len(sets) + 1) * n),
                ],
                ["id", "n", "sum_a", "sum_b", "bands"],
            )

    return run


def _sets(width: int, wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches):
            ids = np.asarray(batch.column("id"))
            batch = batch.filter(pa.array(may_contain(wanted, ids)))
            if len(batch):
                words = Words(batch.column("text"))
                sets = [shingles(words.row(i), width) for i in range(len(batch))]
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                sums = np.array([s.sum() for s in sets], dtype=np.uint64)
                yield pa.record_batch([batch.column("id"), _as_long(sums), _lists(np.concatenate(sets), bounds)], ["id", "sum_a", "elements"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are linked by similar sets of word shingles.

    Two documents are linked if 100 * (shared shingles) >= `percent` * (shingles in
    either). Returns one row per id: the id, n_shingles, component_id (the smallest id
    reachable over links) and kept (true for that smallest id, so one document of each
    group stays).

    Documents with equal sets become one representative first, however many they are.
    Representatives that share a band of their signatures are candidates. Within a band
    they are compared with one centre, not with each other. A pair that this leaves in
    different groups is compared too, unless a bound on its overlap already rules the
    link out; the bound counts shingles that no other candidate has and the overlap
    with the centre. So no candidate pair is dropped, and few need their full sets.

    Null and empty texts have no shingles and are linked with nothing. Rows that repeat
    an id count as one document, with the largest of their sets. Rows without an id are
    never linked and always kept; each returns a row with a null component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = materialize(docs.mapInArrow(_sketches(width), "id long, n long, sum_a long, sum_b long, bands array<long>"))
    known = sketches.where("id IS NOT NULL").groupBy("id").agg(F.max(F.struct("n", "sum_a", "sum_b", "bands")).alias("own")).select("id", "own.*")
    classes = materialize(known.where("n > 0").groupBy("n", "sum_a", "sum_b").agg(F.min("id").alias("rep"), F.any_value("bands").alias("bands")))
    links = _links(docs, classes, percent, width)
    # The union-find runs on representatives; copies take the group of theirs.
    groups_of = classes.join(components(links), F.col("rep") == F.col("id"), "left").select("n", "sum_a", "sum_b", F.coalesce("component", "rep").alias("component_id"))
    found = known.join(groups_of, ["n", "sum_a", "sum_b"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
    nameless = sketches.where("id IS NULL").select("id", F.col("n").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return found.union(nameless).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that are near copies of one with a smaller id. Rows without an id stay."""
    copies = near_duplicates(docs, percent, width, id_column, text_column).where("NOT kept").select(id_column)
    return docs.join(copies, id_column, "left_anti").select(docs.columns)


def _links(docs: DataFrame, classes: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (a, b) between representatives that join exactly the groups that all links would."""
    members = classes.select("rep", "n", "sum_a", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    members = materialize(members.join(crowded, "bucket"))
    candidates = members.select("rep", F.col("sum_a").alias("own_sum")).distinct()
    sets = materialize(
        docs.where("id IS NOT NULL")
        .mapInArrow(_sets(width, key_filter(candidates, F.col("rep"))), "id long, sum_a long, elements array<long>")
        .join(candidates, (F.col("id") == F.col("rep")) & (F.col("sum_a") == F.col("own_sum")))
        .select("rep", "elements")
        .dropDuplicates(["rep"])
    )
    # A shingle that only one candidate has can't be shared, so it bounds every overlap of its set.
    lone = (
        sets.select("rep", F.explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.count("*").alias("sets"), F.min("rep").alias("rep"))
        .where("sets = 1")
        .groupBy("rep")
        .agg(F.count("*").alias("lone"))
    )
    members = members.join(lone, "rep", "left").withColumn("common", F.col("n") - F.coalesce("lone", F.lit(0))).drop("lone")
    members = materialize(members.where(F.col("common") * 100 >= F.col("n") * percent))
    centre = members.groupBy("bucket").agg(F.max(F.struct(F.col("common") - F.col("n"), -F.col("rep"))).alias("best")).select("bucket", (-F.col("best.col2")).alias("centre"))
    members = members.join(centre, "bucket")
    spokes = materialize(_overlaps(members.where("rep <> centre").select(F.col("rep").alias("a"), F.col("centre").alias("b")).distinct(), sets))
    linked = _linked(spokes, percent)
    group = components(linked)
    placed = (
        members.join(group.select(F.col("id").alias("rep"), F.col("component").alias("own")), "rep", "left")
        .join(group.select(F.col("id").alias("centre"), F.col("component").alias("main")), "centre", "left")
        .join(spokes.select(F.col("a").alias("rep"), F.col("b").alias("centre"), "overlap"), ["rep", "centre"], "left")
        .select(
            "bucket", "rep", "n", "common",
            F.coalesce("own", "rep").alias("own"), F.coalesce("main", "centre").alias("main"),
            F.coalesce("overlap", "n").alias("overlap"),
        )
    )
    placed = materialize(placed)
    stray = placed.where("own <> main").select(*[F.col(c).alias("s_" + c) for c in placed.columns])
    most = F.least("overlap", "s_overlap") + F.least(F.col("common") - F.col("overlap"), F.col("s_common") - F.col("s_overlap"))
    rest = stray.join(
        placed,
        (F.col("bucket") == F.col("s_bucket"))
        & (F.col("own") != F.col("s_own"))
        & ((F.col("own") == F.col("main")) | (F.col("rep") < F.col("s_rep")))
        & (most * (100 + percent) >= (F.col("n") + F.col("s_n")) * percent),
    ).select(F.greatest("rep", "s_rep").alias("a"), F.least("rep", "s_rep").alias("b"))
    return linked.union(_linked(_overlaps(rest.distinct(), sets), percent))


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Both sizes and the number of shared shingles of each pair, from the full sets."""
    left = sets.select(F.col("rep").alias("a"), F.col("elements").alias("of_a"))
    right = sets.select(F.col("rep").alias("b"), F.col("elements").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("overlap"))


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    return pairs.where(F.col("overlap") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("overlap")) * percent).select("a", "b")


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
