"""Log probability of texts under a bigram model learned from the corpus itself.

Deleted interpolation: the probability of a token mixes its share among the
followers of the token before it, its share of all tokens, and a uniform one.
How much each counts depends on how often the context occurs, in steps of
powers of two.  These weights are learned by expectation-maximisation on texts
held out of the counts; the final counts are of all training texts.

Tokens are words in lower case (A-Z only) and an end after each text.  Counting
and looking up n-grams one by one would shuffle several times the corpus.  So
texts are dealt into blocks.  A block lists each of its n-grams once, as sorted
64-bit hashes, cut into buckets.  A bucket's task adds up the counts of all
blocks and answers each block in the order of its list.  Blocks are then made
anew, list the same n-grams, and read the answers off by position.

A null text is empty and has one token, its end.  Repeated rows count each time.
Without training texts, every text has probability one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.llm.tables import store

# Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20

# One training text in so many is held out to learn the weights.
HELD_OUT = 8

# Bytes hashed, or tokens looked up and weighed, at once: working arrays of a piece are many times its size.
PIECE = 1 << 18

# Steps per power of two to which held-out probabilities are rounded while weights are learned.
STEPS = 4

KEPT, DELETED, UNSEEN = 0, 1, 2

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x5851F42D4C957F2C)
_ONE = np.uint64(1)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A random number for each byte, the same for both cases of a letter, and 0 for white space."""
    codes = np.array([xxhash.xxh64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    found, begin = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while begin < len(data):
        cut = _SPACE.search(data, begin + PIECE)
        end = cut.start() if cut else len(data)
        codes = _byte_codes()[np.frombuffer(data, np.uint8, end - begin, begin)]
        inside = codes != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(starts):
            codes = codes[starts[0]:]
            own = starts - starts[0]
            place = np.arange(len(codes)) - np.repeat(own, np.diff(np.append(own, len(codes))))
            powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
            found.append((starts + begin, _mix(np.add.reduceat(codes * powers[place], own))))
        begin = end
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each with its end, and the number of tokens of each text."""
    starts, codes = _words(b"\n".join(texts))
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    text = np.searchsorted(offsets, starts, "right") - 1
    out = np.full(len(codes) + len(texts), _END)
    out[np.arange(len(codes)) + text] = codes
    return out, np.bincount(text, minlength=len(texts)) + 1


def _grams(own: np.ndarray) -> np.ndarray:
    """Hashes of all tokens (even), then of all pairs with the token before (odd).  Before a text stands an end."""
    before = np.concatenate([own[-1:], own[:-1]])
    return np.concatenate([own & ~_ONE, _mix(before * _BASE + own) | _ONE])


def _pack(x: np.ndarray) -> bytes:
    """Numbers as eight planes of bytes.  Small numbers leave most planes empty, which compresses well."""
    return x.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


LISTS = "part int, block int, bucket int, grams binary, counts binary"
ANSWERS = "part int, block int, bucket int, kept binary, learned binary, tokens long, types long, kept_tokens long, kept_types long"


def _list_grams(texts: DataFrame, buckets: int) -> DataFrame:
    """Every block's different n-grams and their counts, cut into buckets."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        part, block = (k.as_py() for k in key)
        grams, counts = np.unique(_grams(tokens(table["text"].to_pylist())[0]), return_counts=True)
        cuts = np.searchsorted(grams, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
        rows = []
        for bucket, (own, n) in enumerate(zip(np.split(grams, cuts), np.split(counts, cuts), strict=True)):
            if len(own):
                rows.append({"part": part, "block": block, "bucket": bucket, "grams": _pack(np.diff(own, prepend=np.uint64(0))), "counts": _pack(n)})
        return pa.Table.from_pylist(rows, pa.schema(
            [("part", pa.int32()), ("block", pa.int32()), ("bucket", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())]
        ))

    return texts.select("part", "block", "text").groupBy("part", "block").applyInArrow(run, LISTS)


def _add_up(lists: DataFrame) -> DataFrame:
    """Each list's n-grams with their counts over all kept and over all training texts."""

    def run(table: pa.Table) -> pa.Table:
        parts = table["part"].to_numpy()
        own = [np.cumsum(_unpack(g), dtype=np.uint64) for g in table["grams"].to_pylist()]
        sizes = [len(g) for g in own]
        grams, at = np.unique(np.concatenate(own), return_inverse=True)
        counts, part = np.concatenate([_unpack(c) for c in table["counts"].to_pylist()]), np.repeat(parts, sizes)
        kept = np.bincount(at, counts * (part == KEPT), len(grams)).astype(np.uint64)
        learned = np.bincount(at, counts * (part != UNSEEN), len(grams)).astype(np.uint64)
        single = (grams & _ONE) == 0
        totals = {"tokens": learned[single].sum(), "types": (learned[single] > 0).sum(), "kept_tokens": kept[single].sum(), "kept_types": (kept[single] > 0).sum()}
        cuts = np.cumsum(sizes)[:-1]
        columns = {c: table[c] for c in ("part", "block", "bucket")}
        columns |= {n: pa.array([_pack(x) for x in np.split(c[at], cuts)], pa.binary()) for n, c in (("kept", kept), ("learned", learned))}
        # The bucket's totals stand in its first row.
        columns |= {n: pa.array([int(t)] + [0] * (len(sizes) - 1), pa.int64()) for n, t in totals.items()}
        return pa.table(columns)

    return lists.groupBy("bucket").applyInArrow(run, ANSWERS)


def _pieces(n: int) -> Iterator[slice]:
    return (slice(begin, begin + PIECE) for begin in range(0, n, PIECE))


def _look_up(texts: list[bytes], answers: pa.Table, column: str) -> tuple[np.ndarray, ...]:
    """For every token of a block: its count, that of the token before, that of the pair; and tokens per text."""
    own, lengths = tokens(texts)
    grams = _grams(own)
    found = np.concatenate([_unpack(c) for c in answers.select(["bucket", column]).sort_by("bucket")[column].to_pylist()])
    counts, done = np.empty(len(grams), np.int64), 0
    eighth = (grams >> np.uint64(61)).astype(np.uint8)
    for e in range(8):  # sorting an eighth of the hashes at a time takes an eighth of the memory
        at = np.flatnonzero(eighth == e)
        listed, place = np.unique(grams[at], return_inverse=True)
        counts[at] = found[done:done + len(listed)][place]
        done += len(listed)
    single, pair = counts[:len(own)], counts[len(own):]
    return single, np.concatenate([single[-1:], single[:-1]]), pair, lengths


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context that never occurs, then one more with each power of two."""
    return np.frexp(context.astype(float))[1]


def learn_weights(context: np.ndarray, shares: np.ndarray, count: np.ndarray, buckets: int = 64) -> np.ndarray:
    """Weights of pair, single and uniform shares for each bucket of context
    frequency, by expectation-maximisation: ``count`` held-out tokens have these
    ``shares`` (three columns) and that ``context`` bucket.  One imagined token
    for each weight keeps all of them above zero; a context that never occurs has
    no pairs.  Buckets without tokens take the weights of the one below."""
    prior = np.ones((buckets, 3)) / 3
    prior[0, 0] = 0
    weights = prior / prior.sum(axis=1, keepdims=True)
    for _ in range(1000):
        joint = weights[context] * shares
        joint *= (count / joint.sum(axis=1))[:, None]
        total = prior + np.stack([np.bincount(context, joint[:, i], buckets) for i in range(3)], axis=1)
        before, weights = weights, total / total.sum(axis=1, keepdims=True)
        if np.abs(weights - before).max() < 1e-6:
            break
    seen = np.bincount(context, count, buckets) > 0
    for b in range(2, buckets):
        weights[b] = weights[b] if seen[b] else weights[b - 1]
    return weights


@dataclass(frozen=True)
class Model:
    """Training tokens, different ones among them, and the weights."""

    tokens: int
    types: int
    weights: np.ndarray

    def probabilities(self, single: np.ndarray, context: np.ndarray, pair: np.ndarray) -> np.ndarray:
        if not self.tokens:
            return np.ones(len(single))
        w = self.weights[_bucket(context)]
        return w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * single / self.tokens + w[:, 2] / (self.types + 1)


    def logs(self, single: np.ndarray, context: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Log10 probability of every token."""
        out = np.empty(len(single))
        for piece in _pieces(len(out)):
            out[piece] = np.log10(self.probabilities(single[piece], context[piece], pair[piece]))
        return out


def _together(texts: DataFrame, answers: DataFrame, column: str):
    """Each block's texts with this ``column`` of its answers."""
    return texts.groupBy("part", "block").cogroup(answers.select("part", "block", "bucket", column).groupBy("part", "block"))


def _cells(single: np.ndarray, context: np.ndarray, pair: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
    """Different combinations among the tokens, and how many tokens have each: bucket
    of the context, rounded logs of the pair's and the single token's share (of
    ``total`` tokens), and whether there is such a pair and token."""
    codes = np.empty(len(single), np.int64)
    for piece in _pieces(len(codes)):
        c, m, p = single[piece], context[piece], pair[piece]
        codes[piece] = _bucket(m)
        for count, whole in ((p, m), (c, total)):  # shares of 64-bit counts: logs from -65 to 64
            log = np.round(STEPS * np.log2(np.maximum(count, 0.5) / np.maximum(whole, 1))).astype(np.int64)
            codes[piece] = codes[piece] * (256 * STEPS) + log + 128 * STEPS
        codes[piece] = codes[piece] * 4 + 2 * (p > 0) + (c > 0)
    codes, count = np.unique(codes, return_counts=True)
    logs = codes >> 2
    return (
        logs // (256 * STEPS) ** 2,
        logs // (256 * STEPS) % (256 * STEPS) - 128 * STEPS,
        logs % (256 * STEPS) - 128 * STEPS,
        codes >> 1 & 1,
        codes & 1,
        count,
    )


def _fit(texts: DataFrame, answers: DataFrame) -> Model:
    """The weights, from the held-out texts and the counts of the kept ones."""
    n = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types", "kept_tokens", "kept_types")]).first()

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        single, context, pair, _ = _look_up(own["text"].to_pylist(), found, "kept")
        return pa.table([*_cells(single, context, pair, n[2])], names=["context", "pair", "single", "has_pair", "has_single", "count"])

    schema = "context long, pair long, single long, has_pair long, has_single long, count long"
    deleted = F.col("part") == DELETED
    cells = _together(texts.where(deleted).select("part", "block", "text"), answers.where(deleted), "kept").applyInArrow(run, schema)
    # Rounded probabilities, so the number of rows does not grow with the texts.
    rows = cells.groupBy(*cells.columns[:-1]).agg(F.sum("count").alias("count")).collect()
    x = np.array(rows, float).reshape(-1, 6)
    shares = np.stack([2 ** (x[:, 1] / STEPS) * x[:, 3], 2 ** (x[:, 2] / STEPS) * x[:, 4], np.full(len(x), 1 / (n[3] + 1))], axis=1)
    return Model(n[0], n[1], learn_weights(x[:, 0].astype(int), shares, x[:, 5]))


def _deal(docs: DataFrame, learn: Column, text: str, keep: Sequence[str]) -> tuple[DataFrame, int]:
    """Texts by part and block, and the number of blocks.  Copies of a text are
    all held out or none, so that they do not vouch for each other; they are dealt
    into different blocks by their other columns."""
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    deleted = F.pmod(F.xxhash64(data), F.lit(HELD_OUT)) == 0
    part = F.when(F.coalesce(learn, F.lit(False)), F.when(deleted, DELETED).otherwise(KEPT)).otherwise(UNSEEN)
    texts = docs.select(F.struct(*keep).alias("doc"), data.alias("text"), part.alias("part"))
    sizes = {r["part"]: r["size"] for r in texts.groupBy("part").agg(F.sum(F.length("text") + 1).alias("size")).collect()}
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Even a small corpus is dealt to all tasks.
    size = min(BLOCK_BYTES, sum(sizes.values()) / least) if sizes else 1
    blocks = [max(1, round(sizes.get(p, 0) / size)) for p in (KEPT, DELETED, UNSEEN)]
    own = F.element_at(F.array(*map(F.lit, blocks)), F.col("part") + 1)
    return texts.withColumn("block", F.pmod(F.xxhash64("doc", "text"), own).cast("int")), sum(blocks)


def score_texts(docs: DataFrame, learn: Column, text: str = "text", keep: Sequence[str] = ("*",)) -> DataFrame:
    """``doc`` (the row's columns named in ``keep``) with ``tokens``, ``known``
    (tokens seen in training), ``train_tokens``, ``base`` (log10 probability by
    single tokens with one added to each count) and ``score`` (log10 probability by
    the model).  Rows that meet ``learn`` are training texts."""
    ship_package(docs.sparkSession)
    texts, blocks = _deal(docs, learn, text, keep)
    answers = store(_add_up(_list_grams(texts, blocks)), "gram-counts")
    model = _fit(texts, answers)
    schema = T.StructType([texts.schema["doc"]]).add("tokens", "long").add("known", "long").add("base", "double").add("score", "double")

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        single, context, pair, lengths = _look_up(own["text"].to_pylist(), found, "learned")
        row = np.repeat(np.arange(len(lengths)), lengths)
        base = np.log10((single + 1) / (model.tokens + model.types + 1))
        sums = [np.bincount(row, x, len(lengths)) for x in (single > 0, base, model.logs(single, context, pair))]
        return pa.table([own["doc"], lengths, sums[0].astype(np.int64), *sums[1:]], names=schema.names)

    scored = _together(texts.select("part", "block", "doc", "text"), answers, "learned").applyInArrow(run, schema)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
