"""Hard negatives for contrastive training.

For an anchor vector, the positives are its nearest rows of the same label.  A
hard negative of a positive has another label and a score, as an inner product,
within a window below that of the positive: near enough to teach something, far
enough not to be a mislabelled positive.

Scores are made block by block, all rows against the anchors.  A block passes on
only what can still count: first its best positives of each anchor, then, once
these are settled, the first negatives within their windows.  These pairs are
shuffled by anchor and sorted within partitions by (anchor, descending score,
id).  A single pass over the sorted pairs opens a window at each positive and
emits negatives as they come, so no anchor's pairs are ever held together.

Rows with a null id, label or vector take no part.  Rows that repeat an id are
rows of their own, but an anchor's id is never among its own positives or
negatives.  A shorter vector ends in zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.deploy import ship_package
from lakeferry.llm.tables import store
from lakeferry.llm.vectors import inner_products, matrices

# Rows and anchors scored at once, and the number of row blocks that even a small table gets.
BLOCK = 4096
LEAST_BLOCKS = 16

PAIRS = "anchor long, score long, id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

# Of an anchor (a row of the anchor table) and the scores, ids and labels of a block, the positions to pass on.
Choose = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _first(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Of the positions ``among``, the ``count`` first by falling score; ties stay in order."""
    if len(among) > count:
        among = among[scores[among] >= np.partition(scores[among], -count)[-count]]
    return among[np.argsort(-scores[among], kind="stable")][:count]


def _score_blocks(rows: DataFrame, anchors: DataFrame, choose: Choose) -> DataFrame:
    """``anchor, score, id`` of the pairs that ``choose`` passes on from each block."""
    cells = max(LEAST_BLOCKS, -(-rows.count() // BLOCK))
    blocks = max(1, -(-anchors.count() // BLOCK))
    left = rows.select("id", "label", "vector", (F.col("row") % cells).alias("cell"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = anchors.withColumn("block", (F.xxhash64("row") % blocks + blocks) % blocks).withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))

    def run(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("id")
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        scores = inner_products(*matrices(others["anchor_vector"], own["vector"]))
        parts = [(np.zeros(0, np.int64),) * 3]
        for anchor, score in zip(others.drop_columns("anchor_vector").to_pylist(), scores, strict=True):
            at = choose(anchor, score, ids, labels)
            parts.append((np.full(len(at), anchor["row"]), score[at], ids[at]))
        return pa.table([np.concatenate(c) for c in zip(*parts, strict=True)], names=["anchor", "score", "id"])

    pairs = left.groupBy("cell", "block").cogroup(right.groupBy(F.col("cell").cast("long"), F.col("block").cast("int")))
    return pairs.applyInArrow(run, PAIRS)


def bounds(score: int, window: tuple[int, int]) -> tuple[int, int]:
    """Least and greatest negative score, given the window in hundredths of the positive's score."""
    return -(-window[0] * score // 100), window[1] * score // 100


def _emit(batches: Iterator[pa.RecordBatch], negatives: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Walk over pairs sorted by anchor and falling score, positives first."""
    anchor, windows = None, []
    for b in batches:
        out = []
        for row, anchor_id, score, other, positive in zip(*(c.to_pylist() for c in b.columns), strict=True):
            if row != anchor:
                anchor, windows = row, []
            if positive:
                windows.append([other, score, *bounds(score, window), 0])
                continue
            for w in windows:
                if w[2] <= score <= w[3] and w[4] < negatives:
                    w[4] += 1
                    out.append((anchor_id, w[0], w[4], other, w[1], score))
        if out:
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = [field.split()[0] for field in FOUND.split(", ")]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=names)


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor (rows that meet ``is_anchor``) and each of its first
    ``positives`` rows of the same label, the first ``negatives`` rows of other
    labels whose score is within ``window``, in hundredths of the positive's.
    Higher scores come first, then smaller ids.  ``rows`` holds ``id`` and
    ``label`` as long and ``vector`` as array<long>."""
    ship_package(rows.sparkSession)
    usable = rows.select("id", "label", "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    rows = store(usable.withColumn("row", F.monotonically_increasing_id()), "vectors")
    anchors = rows.where("is_anchor").select("row", F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"))

    def best(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return _first(scores, np.flatnonzero((labels == anchor["anchor_label"]) & (ids != anchor["anchor_id"])), positives)

    def within(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        others, found = (labels != anchor["anchor_label"]) & (ids != anchor["anchor_id"]), []
        for goal in anchor["goals"]:
            least, most = bounds(goal, window)
            found.append(_first(scores, np.flatnonzero(others & (scores >= least) & (scores <= most)), negatives))
        return np.unique(np.concatenate(found))

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = store(
        _score_blocks(rows, anchors, best).withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives),
        "positives",
    )
    goals = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("goals"))  # ``positives`` at most
    far = _score_blocks(rows, anchors.join(goals, "row"), within)
    pairs = near.select("anchor", "score", "id", F.lit(True).alias("positive")).unionByName(far.withColumn("positive", F.lit(False)))
    named = pairs.join(anchors.select(F.col("row").alias("anchor"), "anchor_id"), "anchor")
    ordered = named.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), F.desc("positive"), "id")
    return ordered.select("anchor", "anchor_id", "score", "id", "positive").mapInArrow(lambda b: _emit(b, negatives, window), FOUND)
