"""The whole corpus pipeline over a small corpus with known faults."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_faulty_documents_go_and_clean_ones_stay(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    corpus_pipeline.quality(spark, docs, small_dir).write.parquet(f"{tmp_path}/good")
    good = spark.read.parquet(f"{tmp_path}/good")
    top, one = docs.agg(F.max("doc_id")).first()[0], good.orderBy(F.length("text").desc(), "doc_id").first()
    item = benchmark.orderBy(F.length("text").desc(), "item_id").first().text
    copy, leak, short, empty = top + 1, top + 2, top + 3, top + 4
    added = [(copy, one.text), (leak, f"{one.text[:2000]} {item}"), (short, "Too short to keep."), (empty, None)]
    rows = [{**one.asDict(), "doc_id": key, "text": text} for key, text in added]
    docs.unionByName(spark.createDataFrame(rows, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    out = corpus_pipeline.run(spark, str(tmp_path)).cache()
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert out.columns == [*docs.columns, "position"]
    assert out.select("position").distinct().count() == out.count() == len(kept)
    assert kept <= {r.doc_id for r in good.select("doc_id").collect()} | {copy, leak}
    assert not kept & {copy, leak, short, empty}
    assert out.select("text").distinct().count() == len(kept) > good.count() / 3
