"""All stages of the corpus pipeline, on stored odd documents and on columns whose names the stages use."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_unique_texts(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(150)
    for name in ("measures", "text_id", "line_host", "kept", "n_words", "personal_data", "document", "row", "leak", "a.b"):
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), F.col("doc_id")))
    own = " ".join(f"word{k}" for k in range(80))  # two made-up texts under one id, a copy and a row without id
    extra = docs.limit(1).drop("doc_id", "text").crossJoin(
        spark.createDataFrame([(-5, own), (-5, own.replace("word", "other")), (None, own), (None, f"{own.replace('word', 'third')} write to a.b@example.org")], "doc_id long, text string")
    )
    docs = docs.unionByName(extra)
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        path = f"{scratch}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.schema.names == before.schema.names and 0 < docs.count() <= before.count()
        assert docs.filter("measures <> concat('measures ', doc_id) and doc_id >= 0").isEmpty() and docs.filter("n_chars <> length(text)").isEmpty()
    left = [(r.doc_id, r.text) for r in docs.filter("doc_id is null or doc_id < 0").collect()]
    assert sorted(left, key=str) == sorted([(-5, own), (-5, own.replace("word", "other")), (None, f"{own.replace('word', 'third')} write to [EMAIL]")], key=str)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.filter("start = 0").count() == docs.count()
    assert all(np.frombuffer(r.ids, "<u4").size == r.length for r in pieces.limit(20).collect())


def test_an_empty_table(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
