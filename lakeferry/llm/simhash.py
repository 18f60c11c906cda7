"""Near-duplicate search on SimHash fingerprints by generalised pigeonhole.

Two fingerprints that differ in at most ``distance`` bits must, on at least one
part of their bits, differ by no more than that part's threshold, as long as
the thresholds plus one add up to ``distance + 1``.  Bits that vary together are
grouped into one part, so the other parts stay selective.  Parts and thresholds
come from a dynamic programme over the candidates that each would give, counted
on all fingerprints.  A part with a threshold of 1 is probed with every one-bit
change; an unused part has threshold -1.

Fingerprints that share a probe are verified together in blocks of bounded
size.  Groups beyond that are linked without comparing pairs: fingerprints two
bits apart share the value halfway between them, so each is joined to its
one-bit neighbours, and the links run through those.

Equal fingerprints are joined before all this, so exact copies cost one row.
Null and empty texts have fingerprint 0 and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.llm.components import components
from lakeferry.llm.tables import store

BITS = 64

# Shingles hashed at once, so that very long texts take bounded memory.
CHUNK = 50_000

# Fingerprints compared pair by pair within one probe, at most.
MAX_BLOCK = 512

# Numbers of parts tried.
PARTS = (2, 3, 4)


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the text's word shingles: a bit is set if it is
    set in over half of their XXH64 values.  ASCII capitals count as small."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=seed)
    for begin in range(0, total, CHUNK):
        part = words[begin:begin + CHUNK + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(digest, map(b" ".join, grams)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("*",), shingle: int = 3) -> DataFrame:
    """``doc`` (the row's columns named in ``keep``) and its ``fingerprint``."""
    ship_package(docs.sparkSession)
    packed = docs.select(F.struct(*keep).alias("doc"), F.col(text).cast("string").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [simhash(t, shingle) for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("doc"), pa.array(prints, pa.int64())], names=["doc", "fingerprint"])

    return packed.mapInArrow(run, T.StructType([packed.schema["doc"]]).add("fingerprint", "long"))


@dataclass(frozen=True)
class Part:
    bits: tuple[int, ...]

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def changes(self, threshold: int) -> list[int]:
        """Masks that change up to ``threshold`` of the part's bits."""
        return [_signed(sum(1 << b for b in c)) for n in range(threshold + 1) for c in combinations(self.bits, n)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two fingerprint bits over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        for b in batches:
            values = b.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.record_batch([pa.array(range(BITS * BITS), pa.int32()), pa.array(both.ravel())], names=["at", "n"])

    ship_package(prints.sparkSession)
    sums = prints.select("fingerprint").mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for r in sums.collect():
        both[r["at"]] = r["n"]
    both = both.reshape(BITS, BITS) / max(1, prints.count())
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    return np.abs(both - np.outer(p, p)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[Part]:
    """Parts of near equal size: each starts with the free bit most correlated
    to the other free ones and takes the bits closest to its own."""
    free, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(free) // (parts - i)
        rest = sorted(free)
        own = [max(rest, key=lambda b: correlation[b, rest].sum())]
        free.remove(own[0])
        while len(own) < size:
            best = max(sorted(free), key=lambda b: correlation[b, own].sum())
            own.append(best)
            free.remove(best)
        groups.append(Part(tuple(sorted(own))))
    return groups


def best_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Least total cost and thresholds, where ``costs[i][t + 1]`` is that of
    threshold ``t`` for part ``i`` and the thresholds plus one add up to
    ``distance + 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more, extra in enumerate(part[: distance + 2 - used]):
                found = (cost + extra, [*chosen, more - 1])
                if used + more not in step or found < step[used + more]:
                    step[used + more] = found
        best = step
    return best[distance + 1]


def plan_probes(prints: DataFrame, distance: int) -> list[tuple[Part, int]]:
    """Parts with their thresholds, from the pairs that agree on each part.
    A threshold's cost is its probes plus its candidates, which grow with the
    number of changes probed."""
    correlation, rows = bit_correlation(prints), prints.count()
    layouts = [group_bits(correlation, n) for n in PARTS]
    flat = [part for layout in layouts for part in layout]
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(p.mask)).alias("value"))
        for i, p in enumerate(flat)
    ])).alias("k")
    shared = prints.select(keys).groupBy("k").count().where("count > 1").groupBy("k.part").agg(
        F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs"))
    pairs = {r["part"]: r["pairs"] for r in shared.collect()}
    plans, at = [], 0
    for layout in layouts:
        costs = []
        for i, part in enumerate(layout):
            probes = [len(part.changes(t)) for t in range(distance + 1)]
            costs.append([0.0] + [n * (1 + rows + pairs.get(at + i, 0.0)) for n in probes])
        cost, thresholds = best_thresholds(costs, distance)
        plans.append((cost, [(p, t) for p, t in zip(layout, thresholds, strict=True) if t >= 0]))
        at += len(layout)
    return min(plans, key=lambda p: p[0])[1]


def _probes(plan: list[tuple[Part, int]]) -> Column:
    """(part, value) keys of a fingerprint."""
    return F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(part.mask)).bitwiseXOR(F.lit(change)).alias("value"))
        for i, (part, threshold) in enumerate(plan) for change in part.changes(threshold)
    ])


def _linked(values: list[int], distance: int) -> list[tuple[int, int]]:
    """(value, smallest value linked to it) within one block."""
    own = np.unique(np.array(values, np.int64))
    near = np.bitwise_count((own[:, None] ^ own[None, :]).view(np.uint64)) <= distance
    label = np.arange(len(own))
    while True:
        least = np.where(near, label[None, :], len(own)).min(axis=1)
        if (least == label).all():
            return [(int(own[i]), int(own[j])) for i, j in enumerate(label) if i != j]
        label = least


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values
    within ``distance`` bits, which must be even.  Large groups are connected
    through values that need not be fingerprints themselves."""
    if distance % 2:
        raise ValueError("distance must be even")
    ship_package(prints.sparkSession)
    entries = prints.select("fingerprint", F.explode(_probes(plan_probes(prints, distance))).alias("k"))
    shared = store(entries.groupBy("k").agg(F.count("*").alias("n")).where("n > 1"), "shared-probes")
    met = store(entries.join(shared, "k"), "candidates")
    blocks = met.where(F.col("n") <= MAX_BLOCK).groupBy("k").agg(F.collect_list("fingerprint").alias("values"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [link for values in b.column("values").to_pylist() for link in _linked(values, distance)]
            yield pa.record_batch(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    checked = blocks.select("values").mapInArrow(verify, "a long, b long")
    around = F.array(*[F.lit(c) for c in Part(tuple(range(BITS))).changes(distance // 2)])
    large = met.where(F.col("n") > MAX_BLOCK).select("fingerprint").distinct()
    halfway = large.select(
        F.col("fingerprint").alias("a"), F.explode(F.transform(around, lambda c: F.col("fingerprint").bitwiseXOR(c))).alias("b")
    )
    used = halfway.groupBy("b").agg(F.count("*").alias("n")).where("n > 1").select("b")
    return checked.unionByName(halfway.join(used, "b", "left_semi").select("a", "b"))


def near_duplicates(prints: DataFrame, key: str = "doc_id", distance: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, the smallest key among
    all documents that links reach, for rows of ``key`` and ``fingerprint``."""
    distinct = store(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprints")
    linked = components(link_fingerprints(distinct, distance))
    rooted = store(distinct.join(linked, F.col("fingerprint") == F.col("node")).select("fingerprint", "first", "root"), "linked")
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    joined = rooted.join(least, "root").select("fingerprint", "least")
    component = F.coalesce("least", "first").alias("component_id")
    by_print = store(distinct.join(joined, "fingerprint", "left").select("fingerprint", component), "components")
    return prints.join(by_print, "fingerprint", "left").select(key, "fingerprint", "component_id")


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near duplicates: exactly one row of each group
    stays, that with the smallest key.  Rows are told apart by more than their
    key, so different texts under one key, or under none, are judged each on
    its own.  Rows without a key come last."""
    others = F.to_json(F.struct(*[c for c in docs.columns if c != text]))
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("twin"), F.xxhash64(others).alias("others"))
    placed = docs.select(place.alias("place"), F.col(text).alias("text"))
    prints = store(fingerprints(placed, keep=["place"], shingle=shingle).select("doc.place", "fingerprint"), "document-prints")
    first = store(near_duplicates(prints, "place", distance).where("place = component_id").select("place"), "first-of-group")
    # Both sides need one type, down to which fields may be null: a cast in the join would have texts shuffled again.
    rows = docs.select(place.cast(first.schema["place"].dataType).alias("place"), F.struct("*").alias("doc"))
    return rows.join(first, "place", "left_semi").dropDuplicates(["place"]).select("doc.*")
