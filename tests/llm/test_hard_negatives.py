"""Hard negatives against all pairs, on made-up vectors with ties, repeated rows and gaps."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import hard_negatives, jobs, vectors
from tests.conftest import data_dir

SCHEMA = "id long, label long, vector array<long>, row string, score int, anchor int"


def mined(rows, is_anchor, positives=5, negatives=10):
    """The same by looking at every pair."""
    out = []
    rows = [r for r in rows if None not in r[:3]]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, label, x in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted((-score(x, v), i, own) for i, own, v in rows if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and Fraction(-30 * p, 100) <= -r[0] <= Fraction(-90 * p, 100)]
            out += [(a, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 4096])
def test_every_pair_is_considered(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = random.Random(1)
    rows = [(i, rng.randrange(3), [rng.randrange(-4, 9) for _ in range(3)]) for i in range(90)]
    rows += [(100 + i, 1, [5, 5, 5]) for i in range(40)] + [(150 + i, 2, [4, 4, 4]) for i in range(40)]
    rows += [(200, None, [1, 1, 1]), (None, 1, [1, 1, 1]), (202, 1, None), (203, 1, []), (204, 2, [9]), (210, 0, [0, 0, 0])]
    rows += [(220, 9, [3, 3, 3]), (230, 0, [1 << 40] * 3), (231, 1, [1 << 19, 0, 0])]
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = hard_negatives.mine_negatives(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows, lambda i: i % 10 == 0)


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(0, 1, [2, 2]), (0, 1, [2, 2]), (1, 1, [3, 3]), (1, 1, [3, 3]), (2, 2, [2, 2]), (2, 2, [2, 2])]
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine_negatives(df, F.col("id") == 0).collect()]
    assert sorted(got) == mined(rows, lambda i: i == 0) and len(got) == 8


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1, 2], "x", 1, 2)], SCHEMA)
    assert hard_negatives.mine_negatives(rows.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.mine_negatives(rows, F.lit(False)).count() == 0


def test_components_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,), ([],), ([3e38],)]
    got = spark.createDataFrame(rows, "v array<float>").select(vectors.whole_vector(F.col("v"), 256)).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, [], [(1 << 63) - 1]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recorded_embeddings(spark, scale):
    rows = []
    for r in spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").collect():
        whole = r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)
        label = r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10
        rows.append((r.vec_id, label, [int(np.floor(256 * c)) for c in r.embedding] if whole else None))
    assert sorted(map(tuple, jobs.hard_negatives(spark, data_dir(scale)).collect())) == mined(rows, lambda i: i % 100 == 0)
