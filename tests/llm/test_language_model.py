"""The language model against counts made token by token, on made-up texts."""

import math
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from lakeferry.llm import jobs, language_model
from tests.conftest import data_dir


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def by_hand(texts, learned, weights):
    """Known tokens, base and model score of every text, from plain counts."""
    single, pair = Counter(), Counter()
    for own in (split(t) for t, yes in zip(texts, learned) if yes):
        single.update(own)
        pair.update(zip([None, *own], own))
    n, v, out = sum(single.values()), len(single), []
    for own in map(split, texts):
        p = 0.0
        for before, t in zip([None, *own], own):
            c = single[before]
            w = weights[c.bit_length()]
            p += math.log10(w[0] * (pair[before, t] / c if c else 0) + w[1] * single[t] / n + w[2] / (v + 1))
        out.append((len(own), sum(t in single for t in own), sum(math.log10((single[t] + 1) / (n + v + 1)) for t in own), p))
    return n, out


def test_weights_follow_the_held_out_tokens():
    shares = np.array([[0.5, 0.01, 1e-4], [0, 0.01, 1e-4], [0, 0, 1e-4]])
    context = np.array([3, 3, 3, 5, 5, 0])
    counts = np.array([700, 200, 100, 10, 990, 50])
    w = language_model.learn_weights(context, np.vstack([shares, shares[:2], shares[2:]]), counts)
    assert w.sum(axis=1) == pytest.approx(np.ones(64)) and (w[1:] > 0).all() and w[0, 0] == 0
    assert w[3, 0] > 0.6 and w[5, 1] > 0.9 and (w[4] == w[3]).all() and (w[9] == w[5]).all()


def test_a_block_is_looked_up_in_little_memory():
    """A block has over a million tokens, and each core has one at a time."""
    rng = np.random.default_rng(1)
    texts = [b" ".join(b"w%d" % w for w in rng.zipf(1.2, 1000) % 100_000) for _ in range(1000)]
    own, _ = language_model.tokens(texts)
    grams, counts = np.unique(language_model._grams(own), return_counts=True)
    answers = pa.table({"bucket": [0], "kept": pa.array([language_model._pack(counts)], pa.binary())})
    tracemalloc.start()
    try:
        single, context, pair, _ = language_model._look_up(texts, answers, "kept")
        looked_up = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        held = tracemalloc.get_traced_memory()[0]
        cells = language_model._cells(single, context, pair, len(own))
        counted = tracemalloc.get_traced_memory()[1] - held
    finally:
        tracemalloc.stop()
    assert looked_up < 75 * len(own) and counted < 40 * len(own)
    assert single.sum() == (counts[grams & np.uint64(1) == 0] ** 2).sum() and (context[1:] == single[:-1]).all()
    assert cells[-1].sum() == len(own)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recorded_documents(spark, scale):
    """Held-out texts are likelier under the model than by single tokens."""
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    got = jobs.text_probabilities(spark, data_dir(scale)).collect()
    assert {r.doc_id for r in got} == set(texts)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 7 == 2) and r.n_tokens == len(split(texts[r.doc_id])) for r in got)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)
