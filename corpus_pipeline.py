"""From raw documents to a sharded training mix.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it left; ``folder`` holds the tables that a stage needs besides
them.  Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.decontamination import without_items
from lakeferry.llm.jobs import GOOD_SCORE, SHARDS, training_labels
from lakeferry.llm.mixing import fair_queue, mixed_documents
from lakeferry.llm.quality_classifier import score_quality, train_quality
from lakeferry.llm.sharding import assign_shards
from lakeferry.llm.simhash import one_per_group
from lakeferry.llm.tables import store, word_count
from lakeferry.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, training_labels(spark, root))
    return score_quality(docs, model, least=GOOD_SCORE).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, read_table(spark, root, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take whole documents, some twice, until each source meets its target."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed_documents(fair_queue(sized)).select("row.*")


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its shard and its slot in the shard, in place of any
    columns of these names."""
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return assign_shards(docs, shards=SHARDS).select(*own, "shard", "slot")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", weighted_mix),
    ("sharding", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name)
    return docs
