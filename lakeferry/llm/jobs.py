"""Corpus jobs of ``(spark, folder)``, where the folder holds the tables as
``<name>.parquet``.  Every job reads its whole table and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.decontamination import find_items
from lakeferry.llm.hard_negatives import mine_negatives
from lakeferry.llm.language_model import score_texts
from lakeferry.llm.mixing import fair_queue
from lakeferry.llm.quality_classifier import score_quality, train_quality
from lakeferry.llm.quality_rules import learn_rules, text_counts, unpack_counts, verdict
from lakeferry.llm.repeats import Windows, remove_repeats
from lakeferry.llm.secret_scan import scan_secrets
from lakeferry.llm.sharding import assign_shards
from lakeferry.llm.simhash import fingerprints, near_duplicates
from lakeferry.llm.tables import store, word_count
from lakeferry.llm.vectors import whole_vector
from lakeferry.llm.whitening import fit_whitening, whiten
from lakeferry.sources.tables import read_table

# Documents scoring at least this are predicted to be good.
GOOD_SCORE = 0.7
SHARDS = 8


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each
    document, in training order."""
    docs = read_table(spark, root, "documents")
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return (
        fair_queue(sized)
        .select("doc.doc_id", "size", "source_size", "target", "taken", "finish")
        .orderBy("finish", "doc_id")
    )


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Quality labels outside the held-out quarter of document ids."""
    return read_table(spark, root, "labels").where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out
    labels."""
    docs = read_table(spark, root, "documents")
    model = train_quality(docs, training_labels(spark, root))
    scored = score_quality(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, shards=SHARDS).select(
        "doc.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with edits and place."""
    found = find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc.doc_id", F.col("item").alias("item_id"), "distance", "end")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it is kept: fixed limits
    first, then rules learned from the quality labels."""
    docs = read_table(spark, root, "documents")
    counted = store(docs.select("doc_id", text_counts(F.col("text")).alias("counts")), "text-counts")
    counts = unpack_counts(counted, "counts", "doc_id").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    labels = read_table(spark, root, "labels").where("quality in (0, 1)")
    rules = learn_rules(
        counts.where("not base_failed").join(labels.select("doc_id", (1 - F.col("quality")).alias("bad")), "doc_id")
    )
    return counts.withColumn("kept", ~F.col("base_failed") & verdict(rules)).drop("n_capitals").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, their digest,
    and all spans including strings that only their token efficiency exposes."""
    found = scan_secrets(read_table(spark, root, "documents"), keep=["doc_id"])

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc.doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it is in."""
    docs = read_table(spark, root, "documents")
    prints = store(fingerprints(docs, keep=["doc_id"]).select("doc.doc_id", "fingerprint"), "document-prints")
    return near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


# Windows of repeated passages: words with the grams that file them, and bytes.
WORD_WINDOWS = Windows(words=True, size=20, gram=6)
BYTE_WINDOWS = Windows(words=False, size=100, gram=20)

def _removed():
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin)


def without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier."""
    return remove_repeats(read_table(spark, root, "documents"), WORD_WINDOWS).select(
        "doc_id", F.col("size").alias("n_words"), _removed().alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 100-byte strings that occur earlier."""
    return remove_repeats(read_table(spark, root, "documents"), BYTE_WINDOWS).select(
        "doc_id", F.col("size").alias("n_bytes"), _removed().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


# Components of embeddings are taken in steps of one 256th.
VECTOR_SCALE = 256


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.  Every seventh row has its
    label moved on by one, so that labels are not all alike within a cluster."""
    rows = read_table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long").alias("label"),
        whole_vector(F.col("embedding"), VECTOR_SCALE).alias("vector"),
    )
    return mine_negatives(rows, F.col("id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four largest principal components, at unit variance."""
    rows = read_table(spark, root, "embeddings").select("vec_id", whole_vector(F.col("embedding"), VECTOR_SCALE).alias("vector"))
    model = fit_whitening(rows)
    n, shares, error = (model.n, model.variances / model.total, model.error) if model else (0, [0.0], 0.0)
    values = whiten(rows, model, keep=["vec_id"]).select("doc.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return values.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model that never saw the held-out seventh."""
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, root, "documents"), ~unseen, keep=["doc_id"])
    return scored.select("doc.doc_id", "tokens", "known", "train_tokens", "base", "score").select(
        "doc_id", unseen.alias("held_out"), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        "train_tokens", F.col("base").alias("base_score"), "score",
    )
