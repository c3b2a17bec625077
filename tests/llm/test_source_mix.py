"""Long streams and many sources keep to uneven weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.llm.source_mix import BLOCK, mix_sources, slot, split_paths


@pytest.mark.parametrize("weights, length", [([11**0.5, 7**0.5, 5**0.5, 3**0.5, 2**0.5, 1.0], 60_000), ([900.0] + [1.0 + k % 7 / 10 for k in range(700)], 20_000)])
def test_streams_do_not_drift_from_the_weights(spark, weights, length):
    named = {f"s{k:03}": w for k, w in enumerate(weights)}
    total = sum(weights)
    rows = [(s, path, int(length * named[s] / total) + 3) for s, path in split_paths(named).items()]
    sources = spark.createDataFrame(rows, "source string, path array<struct<own:long,whole:long,first:long>>, blocks long")
    placed = sources.select("source", "path", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).select("source", slot(F.col("block"), F.col("path")).alias("slot"))
    stream = [r.source for r in placed.where(F.col("slot") < length).orderBy("slot").collect()]
    assert len(stream) == length
    seen = Counter()
    for k, source in enumerate(stream):
        # A source is furthest from its share just before and just after its own blocks.
        assert abs(seen[source] - k * named[source] / total) < 1.7
        seen[source] += 1
        assert abs(seen[source] - (k + 1) * named[source] / total) < 1.7


def test_small_weights_do_not_displace_a_large_one(spark):
    docs = spark.range(16_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 8000, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 1000)).alias("source"))
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source") == "big", 1000.0).otherwise(0.1))
    first = mix_sources(docs, weights).where(F.col("position") < 100 * BLOCK)
    assert first.where("source = 'big'").count() >= 89 * BLOCK
