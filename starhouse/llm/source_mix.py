"""Interleave sources in proportion to target weights by splitting the stream in two again and again."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights are whole multiples of this part of their sum, one at least.
PARTS = 1 << 40
#: Documents per slot.
BLOCK = 16
#: Documents of a source that are numbered together.
BUCKET = 20_000
#: Keys per source in joins.
SALTS = 64


def split_paths(weights: dict[str, float]) -> dict[str, list[dict[str, int]]]:
    """For each source the splits of the stream that lead to it, its own first.

    The two lightest parts of the stream are joined until one is left, as in a Huffman
    code. Each split has the weight `own` of the source's side, `whole` of both, and
    `first`, 1 for one side and 0 for the other.
    """
    least = min((w for w in weights.values() if w > 0), default=1.0)
    total = sum(w if w > 0 else least for w in weights.values())
    heap = [(max(1, round((w if w > 0 else least) / total * PARTS)), k) for k, (_, w) in enumerate(sorted(weights.items()))]
    heapq.heapify(heap)
    above, node = {}, len(heap)
    while len(heap) > 1:
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left], above[right] = (node, {"own": a, "whole": a + b, "first": 1}), (node, {"own": b, "whole": a + b, "first": 0})
        heapq.heappush(heap, (a + b, node))
        node += 1
    paths = {}
    for k, source in enumerate(sorted(weights)):
        paths[source] = []
        while k in above:
            k, split = above[k]
            paths[source].append(split)
    return paths


def slot(block: Column, path: Column) -> Column:
    """Place in the stream of a source's block (from 0).

    Of the first k places of a split, one side has k * own / whole, rounded, and the other
    the rest. This gives each block's place directly, in exact arithmetic.
    """
    exact = lambda x: x.cast("decimal(19,0)")
    up = lambda at, split: F.call_function("div", exact(split["whole"]) * exact(2 * at + 1) - split["first"], exact(2 * split["own"]))
    return F.aggregate(path, block.cast("long"), up)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Give every document its place in a stream that mixes the sources by weight.

    `weights` has the columns source and weight. A source without a positive weight gets
    the smallest weight of the others. Without `weights`, each source weighs the square root of its
    number of documents, which lifts small sources. All rows and columns stay; position
    orders the stream (unique, with gaps). In every prefix each source has its share of
    16-document blocks, less than 1.7 blocks away however long the stream and however many
    the sources, until the first source runs out; the others then go on in proportion.

    Documents of a source are numbered in hashed buckets, so that a large source is never
    sorted in one place. A null source counts as the source ''. Rows with a null id and
    repeated rows get places like others. An existing column position is replaced.
    """
    docs = docs.drop("position")
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("_id"), source.alias("_source"), F.xxhash64(id_column).alias("_hash"))
    counts = rows.groupBy(F.col("_source").alias("source")).agg(F.count("*").alias("docs"))
    if weights is None:
        weighed = counts.withColumn("weight", F.sqrt("docs"))
    else:
        given = weights.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")).agg(F.sum("weight").alias("weight"))
        weighed = counts.join(given, "source", "left").withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    found = weighed.select("source", "docs", "weight").collect()  # one row per source
    paths = split_paths({r.source: r.weight for r in found})
    split = pa.struct([("own", pa.int64()), ("whole", pa.int64()), ("first", pa.int64())])
    columns = [pa.array([r.source for r in found], pa.string()), pa.array([r.docs for r in found], pa.int64()), pa.array([paths[r.source] for r in found], pa.list_(split))]
    shares = docs.sparkSession.createDataFrame(pa.table(columns, ["source", "docs", "path"]))
    # One source may hold a third of all rows, so its facts are joined under SALTS keys.
    facts = shares.select(
        F.col("source").alias("_source"), F.ceil(F.col("docs") / BUCKET).alias("_buckets"), F.col("path").alias("_path"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"),
    )
    rows = rows.withColumn("_salt", F.pmod(F.shiftright("_hash", 32), F.lit(SALTS)).cast("int")).join(facts, ["_source", "_salt"])
    rows = rows.withColumn("_bucket", F.pmod("_hash", "_buckets"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_n")).select("_source", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_id")
    placed = rows.withColumn("_number", F.row_number().over(inside) - 1).join(offsets, ["_source", "_bucket"]).withColumn("_number", F.col("_number") + F.col("_before"))
    position = slot(F.floor(F.col("_number") / BLOCK), F.col("_path")) * BLOCK + F.col("_number") % BLOCK
    return placed.select("doc.*", position.alias("position"))


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a stream that mixes all sources by target weight."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source"))
