"""The whole corpus pipeline over documents whose columns clash with its own names."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

CLASHING = {"shard": "old", "slot": 7, "doc": "d", "score": 0.5, "size": 1, "key": "k"}


def test_every_stage_takes_clashing_columns(spark):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs, kept = docs.select("*", *[F.lit(v).alias(c) for c, v in CLASHING.items()]), docs
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, root), f"test-{name}")
    assert set(docs.columns) == {*kept.columns, *CLASHING} and len(docs.columns) == len(set(docs.columns))
    assert docs.count() > 0 and docs.select("doc_id").join(kept, "doc_id", "left_anti").isEmpty()
    assert [r.n for r in docs.groupBy("shard").agg((F.max("slot") + 1 - F.count("*")).alias("n")).collect()] == [0] * 8
