"""Removing passages that repeat anywhere earlier in a corpus, exactly.

A window is a run of tokens (words or bytes) of fixed length.  Every token
covered by a window that also starts earlier, in a document with a smaller key
or further up in the same one, is removed.

Comparing all windows would move the corpus many times over.  Instead, each
window is filed under its minimiser: the short gram inside it with the smallest
hash.  Consecutive windows with the same minimiser form one run, and equal
windows always fall under equal minimisers.  So:

1. Every run is listed with two hashes, of its minimiser and of its tokens.
   Runs whose minimiser occurs once in the corpus are unique and drop out.
2. Runs with equal tokens repeat each other whole; only the first goes on.
3. Where different runs share a minimiser, they may still have windows in
   common.  Each travels once, as one packed string, to its minimiser's bucket.
   There, windows of words are sorted.  For bytes, where runs are long and
   overlap heavily, a run-length index of many buckets at a time yields the
   long matches.  No match is missed between two indexes, since equal windows
   share a bucket.

A bucket is one task's work as long as it holds a bounded number of different
runs.  A larger one (a short passage in a great many contexts) is split into
single windows, which are grouped by digest.

Null texts are empty.  Rows with the same key and different texts are separate
documents, in order of a hash of the text; rows equal in both are one document.
Null keys count as equal and come before all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.llm.run_index import MAX_SYMBOLS, repeated_strings
from lakeferry.llm.tables import store

# Windows handled at once, so that very long texts take bounded memory.
CHUNK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)

# Different runs of one minimiser compared in one task, at most.
MAX_BUCKET = 10_000

# Bytes of packed runs in one run-length index, unless a bucket holds more.
INDEX_BYTES = 1 << 20

# Rows after which a task hands on its results.
OUTPUT_ROWS = 10_000

_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Windows:
    """What a token is, and the sizes of windows and of the grams inside them."""

    words: bool
    size: int
    gram: int

    @property
    def bucket_runs(self) -> int:
        """Different runs that one bucket may hold.  A run has fewer than
        twice ``size`` tokens, and a bucket of bytes must fit into an index."""
        return MAX_BUCKET if self.words else min(MAX_BUCKET, MAX_SYMBOLS // (2 * self.size))

    def tokens(self, data: bytes) -> Sequence:
        return data.split() if self.words else data

    def codes(self, tokens: Sequence) -> np.ndarray:
        if self.words:
            return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
        return _byte_codes()[np.frombuffer(tokens, np.uint8)]

    def join(self, tokens: Sequence) -> bytes:
        return b" ".join(tokens) if self.words else bytes(tokens)

    def split(self, packed: bytes) -> list[bytes]:
        """The windows of one packed run."""
        if not self.words:
            return [packed[i:i + self.size] for i in range(len(packed) - self.size + 1)]
        tokens = packed.split()
        ends = np.cumsum([len(t) + 1 for t in tokens]).tolist()
        begins = [0, *ends]
        return [packed[begins[i]:ends[i + self.size - 1] - 1] for i in range(len(tokens) - self.size + 1)]


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.array([1] + [b] * (size - 1), np.uint64)) for b in (_BASE, inverse))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:])


def runs(codes: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: first window, number of windows,
    hash of the minimiser, hash of the run's tokens.  Of equal smallest grams
    in a window the leftmost counts, so a run has no two equal windows."""
    size, gram, found = windows.size, windows.gram, []
    for begin in range(0, len(codes) - size + 1, CHUNK):
        own = codes[begin:begin + CHUNK + size - 1]
        power, inverse = _powers(CHUNK + size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * power[:len(own)])])
        grams = _mix((sums[gram:] - sums[:-gram]) * inverse[:len(own) - gram + 1])
        placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        at = (_sliding_min(placed, size - gram + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        count = np.diff(np.append(first, len(at)))
        whole = (sums[first + count + size - 1] - sums[first]) * inverse[first]
        found.append((first + begin, count, grams[at[first]].view(np.int64), _mix(whole + count.astype(np.uint64)).view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(key).alias("key"), F.xxhash64(data).alias("twin"), data.alias("data"))


def _list_runs(texts: DataFrame, windows: Windows) -> DataFrame:
    schema = T.StructType([texts.schema["key"], texts.schema["twin"]])
    for name in ("first", "count", "anchor", "run"):
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [runs(windows.codes(windows.tokens(d)), windows) for d in b.column("data").to_pylist()]
            if found:
                row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                numbers = [pa.array(np.concatenate([f[i] for f in found])) for i in range(4)]
                yield pa.record_batch([b.column("key").take(row), b.column("twin").take(row), *numbers], names=schema.names)

    return texts.mapInArrow(run, schema)


def _join_documents(texts: DataFrame, found: DataFrame, column: str, how: str) -> DataFrame:
    """``texts`` with ``column`` of ``found``, which has one row a document."""
    own = found.select(F.col("key").alias("own_key"), F.col("twin").alias("own_twin"), column)
    same = F.col("key").eqNullSafe(F.col("own_key")) & (F.col("twin") == F.col("own_twin"))
    return texts.join(own, same, how).select("key", "twin", "data", column)


def _pack(texts: DataFrame, first: DataFrame, windows: Windows) -> DataFrame:
    """``first`` (runs by document) with each run's tokens as one string.  A
    document that stands in several rows is packed once by each task at most."""
    wanted = first.groupBy("key", "twin").agg(F.collect_list(F.struct("first", "count", "anchor", "large")).alias("runs"))
    schema = T.StructType([texts.schema["key"], texts.schema["twin"]]).add("first", "long").add("anchor", "long")
    schema = schema.add("large", "boolean").add("packed", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for b in batches:
            rows, out = [], []
            for i, (key, twin, data, own) in enumerate(zip(*(b.column(c).to_pylist() for c in ("key", "twin", "data", "runs")), strict=True)):
                if (key, twin) in seen:
                    continue
                seen.add((key, twin))
                tokens = windows.tokens(data)
                for r in own:
                    packed = windows.join(tokens[r["first"]:r["first"] + r["count"] + windows.size - 1])
                    rows.append(i)
                    out.append((r["first"], r["anchor"], r["large"], packed))
            if rows:
                at = pa.array(rows)
                kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.record_batch([b.column("key").take(at), b.column("twin").take(at), *columns], names=schema.names)

    return _join_documents(texts, wanted, "runs", "inner").mapInArrow(run, schema)


def _stretches(flags: Sequence[bool]) -> list[tuple[int, int]]:
    at, out = 0, []
    for flag, same in groupby(flags):
        size = len(list(same))
        if flag:
            out.append((at, at + size))
        at += size
    return out


def repeated_in_bucket(packed: Sequence[bytes], windows: Windows) -> list[list[tuple[int, int]]]:
    """Per run of one bucket, in corpus order, the stretches of windows that
    also occur in an earlier run."""
    own = [windows.split(p) for p in packed]
    flat = [w for split in own for w in split]
    order = sorted(range(len(flat)), key=flat.__getitem__)
    repeats = [False] * len(flat)
    for before, at in zip(order, order[1:], strict=False):
        repeats[at] = flat[before] == flat[at]
    out, at = [], 0
    for split in own:
        out.append(_stretches(repeats[at:at + len(split)]))
        at += len(split)
    return out


def _blocks(rows: Iterator[dict], most: int) -> Iterator[list[dict]]:
    """Rows, sorted by bucket, in blocks of whole buckets: as many as fit into
    ``most`` bytes, and one at least."""
    block, held = [], 0
    for _, own in groupby(rows, key=itemgetter("anchor")):
        bucket = list(own)
        size = sum(len(r["packed"]) + 1 for r in bucket)
        if block and held + size > most:
            yield block
            block, held = [], 0
        block += bucket
        held += size
    if block:
        yield block


def _compare_buckets(packed: DataFrame, windows: Windows) -> DataFrame:
    """Windows of packed runs that repeat an earlier run of their bucket.  A
    run that was packed more than once is no repeat of itself."""
    schema = T.StructType([packed.schema["key"], packed.schema["twin"]]).add("begin", "long").add("end", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[dict]:
            nonlocal kind
            place, before = itemgetter("anchor", "key", "twin", "first"), None
            for b in batches:
                kind = b.schema.field("key").type
                for r in b.to_pylist():
                    if place(r) != before:
                        yield r
                    before = place(r)

        def batch(out: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*out, strict=True), (kind, pa.int64(), pa.int64(), pa.int64()), strict=True)
            return pa.record_batch([pa.array(c, t) for c, t in columns], names=schema.names)

        out: list[tuple] = []
        for block in _blocks(rows(), 0 if windows.words else INDEX_BYTES):
            texts = [r["packed"] for r in block]
            repeated = repeated_in_bucket(texts, windows) if windows.words else repeated_strings(texts, windows.size)
            for r, found in zip(block, repeated, strict=True):
                out += [(r["key"], r["twin"], r["first"] + b, r["first"] + e) for b, e in found]
            if len(out) >= OUTPUT_ROWS:
                yield batch(out)
                out = []
        if out:
            yield batch(out)

    ordered = packed.repartition("anchor").sortWithinPartitions("anchor", "key", "twin", "first")
    return ordered.select("key", "twin", "first", "anchor", "packed").mapInArrow(run, schema)


def _compare_windows(packed: DataFrame, windows: Windows) -> DataFrame:
    """The same for buckets that are too large for one task, window by window."""
    schema = T.StructType([packed.schema["key"], packed.schema["twin"]]).add("begin", "long").add("digest", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            split = [[xxhash.xxh3_128_digest(w) for w in windows.split(p)] for p in b.column("packed").to_pylist()]
            row = pa.array([i for i, s in enumerate(split) for _ in s], pa.int64())
            begin = [f + i for f, s in zip(b.column("first").to_pylist(), split, strict=True) for i in range(len(s))]
            yield pa.record_batch(
                [b.column("key").take(row), b.column("twin").take(row), pa.array(begin, pa.int64()),
                 pa.array([d for s in split for d in s], pa.binary())], names=schema.names)

    single = store(packed.select("key", "twin", "first", "packed").mapInArrow(run, schema), "single-windows")
    place = F.struct("key", "twin", "begin")
    earliest = store(
        single.groupBy("digest").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1"), "earliest-windows")
    later = single.join(earliest, "digest").where(place > F.col("earliest"))
    return later.select("key", "twin", "begin", (F.col("begin") + 1).alias("end"))


def repeated_windows(texts: DataFrame, windows: Windows) -> DataFrame:
    """Stretches ``[begin, end)`` of windows that also start earlier, by
    document (``key``, ``twin``)."""
    listed = store(_list_runs(texts, windows), "runs")
    shared = store(
        listed.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("run") != F.max("run")).alias("mixed")).where("n > 1"),
        "shared-anchors",
    )
    repeated = store(listed.join(shared.select("anchor", "mixed"), "anchor"), "repeated-runs")
    place = F.struct("key", "twin", "first")
    first = store(
        repeated.groupBy("anchor", "run").agg(F.min(place).alias("at"), F.first("count").alias("count"), F.first("mixed").alias("mixed")),
        "first-runs",
    )
    # All other occurrences repeat the first one.  They are told apart by place, of which no two are alike.
    kept = first.select(F.col("at.key").alias("own_key"), F.col("at.twin").alias("own_twin"), F.col("at.first").alias("own_first"))
    same = F.col("key").eqNullSafe(F.col("own_key")) & (F.col("twin") == F.col("own_twin")) & (F.col("first") == F.col("own_first"))
    whole = repeated.join(kept, same, "left_anti").select(
        "key", "twin", F.col("first").alias("begin"), (F.col("first") + F.col("count")).alias("end")
    )
    mixed = first.where("mixed")
    large = store(mixed.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > windows.bucket_runs).select("anchor"), "large-buckets")
    marked = mixed.join(large.withColumn("large", F.lit(True)), "anchor", "left").select(
        "at.*", "count", "anchor", F.coalesce("large", F.lit(False)).alias("large")
    )
    packed = store(_pack(texts, marked, windows), "packed-runs")
    return whole.unionByName(_compare_buckets(packed.where("not large"), windows)).unionByName(
        _compare_windows(packed.where("large"), windows)
    )


def _merged(stretches: list[dict], size: int) -> list[tuple[int, int]]:
    """Tokens covered by stretches of windows, as maximal runs."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"] + size - 1) for s in stretches):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def remove_repeats(docs: DataFrame, windows: Windows, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its ``key``, ``size`` in tokens, the removed ``spans`` of tokens
    and the ``kept`` text in UTF-8 (words joined by one space)."""
    ship_package(docs.sparkSession)
    texts = _keyed(docs, key, text)
    spans = store(
        repeated_windows(texts, windows).groupBy("key", "twin").agg(F.collect_list(F.struct("begin", "end")).alias("stretches")),
        "repeats",
    )
    span = T.ArrayType(T.StructType().add("begin", "long").add("end", "long"))
    schema = T.StructType([T.StructField(key, texts.schema["key"].dataType)]).add("size", "long").add("spans", span).add("kept", "binary")
    arrow = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, removed, kept = [], [], []
            for data, stretches in zip(b.column("data").to_pylist(), b.column("stretches").to_pylist(), strict=True):
                tokens = windows.tokens(data)
                found = _merged(stretches or [], windows.size)
                edges = [0, *[x for s in found for x in s], len(tokens)]
                left = [tokens[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)]
                kept.append(windows.join([w for part in left for w in part]) if windows.words else b"".join(left))
                sizes.append(len(tokens))
                removed.append([{"begin": i, "end": j} for i, j in found])
            yield pa.record_batch(
                [b.column("key"), pa.array(sizes, pa.int64()), pa.array(removed, arrow), pa.array(kept, pa.binary())], names=schema.names)

    return _join_documents(texts, spans, "stretches", "left").mapInArrow(run, schema)
