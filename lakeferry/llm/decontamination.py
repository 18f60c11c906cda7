"""Benchmark decontamination by pigeonhole edit matching.

A test item may appear in a document with a few edits.  An item with an error
budget of k is split into k + 1 pieces: however k edits fall, one piece stays
whole.  One automaton finds all pieces of all items in a single pass over a
text.  Each hit is then verified with Myers' bit-parallel edit distance, first
on the piece and its neighbour with their share of the budget, then on ever
larger parts up to the whole item, so chance hits end early.

Texts and items are compared in lower case with white space collapsed.  Null,
blank and empty items match nothing; null and empty texts hold nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package
from lakeferry.settings import shared_folder
from lakeferry.sources.arrow_types import arrow_type
from lakeferry.sources.storage import Connect, connector

# Edits allowed per character of an item.
ERROR_RATE = 0.1

# Characters of items that a task holds at once; more items are scanned block by block.
BLOCK_CHARS = 16_000_000


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_match(pattern: str, masks: dict[str, int], text: str, budget: int) -> tuple[int, int] | None:
    """(distance, end) of the best place in ``text`` where ``pattern`` ends
    with at most ``budget`` edits.  ``masks`` holds the pattern's positions per
    character; one step per character updates a whole column of the edit
    matrix at once."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, None
    for end, char in enumerate(text, 1):
        same = masks.get(char, 0)
        zero = (((same & up) + up) ^ up) | same | down
        plus, minus = down | (full & ~(zero | up)), up & zero
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        if score <= budget and (best is None or score < best[0]):
            best = (score, end)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (full & ~(zero | plus)), plus & zero
    return best


@dataclass(frozen=True)
class Part:
    """Characters ``[low, high)`` of an item with their share of its budget."""

    low: int
    high: int
    budget: int


def split_item(low: int, high: int, budget: int) -> list[list[Part]]:
    """For each of the ``budget + 1`` pieces, the piece and the parts around it
    up to the whole.  Both halves' budgets add up to one less than the whole's,
    so a match of the whole always has a half that matches within its own."""
    whole = Part(low, high, budget)
    if budget == 0:
        return [[whole]]
    left = (budget - 1) // 2
    middle = low + (high - low) * (left + 1) // (budget + 1)
    halves = split_item(low, middle, left) + split_item(middle, high, budget - 1 - left)
    return [[*path, whole] for path in halves]


# Items shorter than this do not identify a text: "Yes" or "4" stand in many.
LEAST_CHARS = 10


class ItemMatcher:
    """Finds items within their error budget in texts.  A short item is found only
    in a text that consists of it."""

    def __init__(self, items: Sequence[tuple[object, str]], rate: float):
        self.items = [(key, text) for key, text in ((k, normal(t)) for k, t in items) if text]
        pieces: dict[str, list[tuple[int, list[Part]]]] = {}
        self.short: dict[str, list[int]] = {}
        for i, (_, text) in enumerate(self.items):
            if len(text) < LEAST_CHARS:
                self.short.setdefault(text, []).append(i)
                continue
            for path in split_item(0, len(text), int(len(text) * rate)):
                pieces.setdefault(text[path[0].low:path[0].high], []).append((i, path))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()
        self._masks: dict[tuple[int, Part], dict[str, int]] = {}

    def _part_masks(self, item: int, part: Part) -> dict[str, int]:
        masks = self._masks.get((item, part))
        if masks is None:
            masks = self._masks[item, part] = {}
            for i, char in enumerate(self.items[item][1][part.low:part.high]):
                masks[char] = masks.get(char, 0) | 1 << i
        return masks

    def _verify(self, text: str, at: int, item: int, path: list[Part]) -> tuple[int, int] | None:
        found = (0, at + path[0].high - path[0].low)
        for part in path[1:]:
            begin = max(0, at - (path[0].low - part.low) - part.budget)
            window = text[begin:at + (part.high - path[0].low) + part.budget]
            pattern = self.items[item][1][part.low:part.high]
            found = edit_match(pattern, self._part_masks(item, part), window, part.budget)
            if found is None:
                return None
            found = found[0], begin + found[1]
        return found

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Best (distance, end) per item, in the normalised text."""
        best = {item: (0, len(text)) for item in self.short.get(text, [])}
        if not len(self.pieces) or not text:
            return best
        for last, (size, places) in self.pieces.iter(text):
            for item, path in places:
                if best.get(item, (1, 0))[0] == 0:
                    continue
                found = self._verify(text, last + 1 - size, item, path)
                if found and (item not in best or found < best[item]):
                    best[item] = found
        return best


@lru_cache(maxsize=2)
def _matcher(path: str | None, connect: Connect, rate: float) -> ItemMatcher:
    """Matcher of one stored block of items, read by the task itself."""
    if path is None:
        return ItemMatcher([], rate)
    fs, base = connect(path)
    rows = pq.read_table(base, columns=["key", "text"], filesystem=fs, partitioning=None).to_pylist()
    return ItemMatcher([(r["key"], r["text"]) for r in rows], rate)


def original_offset(text: str, at: int) -> int:
    """Offset in ``text`` of position ``at`` in its normalised form."""
    for word in re.finditer(r"\S+", text):
        size = len(word[0].lower())
        if at <= size:
            return word.start() + min(at, len(word[0]))
        at -= size + 1
    return len(text)


def _item_blocks(items: DataFrame, key: str, text: str) -> list[str | None]:
    """Store the items in blocks of about ``BLOCK_CHARS`` and return their paths, or
    None alone when there are no items.  The driver sees only the paths."""
    spark = items.sparkSession
    chars = items.agg(F.sum(F.char_length(text))).first()[0] or 0
    count = -(-chars // BLOCK_CHARS) or 1
    block = F.pmod(F.xxhash64(key, text), F.lit(count)).alias("block")
    path = f"{shared_folder(spark)}/lakeferry-llm/items-{uuid.uuid4().hex[:12]}"
    named = items.select(F.col(key).alias("key"), F.col(text).alias("text"), block).where("text is not null")
    named.repartition("block").write.partitionBy("block").parquet(path)
    stored = spark.read.schema("block long").parquet(path)
    return [f"{path}/block={r['block']}" for r in stored.select("block").distinct().collect()] or [None]


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", keep: Sequence[str] = ("*",), item_key: str = "item_id",
    item_text: str = "text", rate: float = ERROR_RATE,
) -> DataFrame:
    """One row per document and item it holds: ``doc`` (the row's columns named
    in ``keep``), ``item``, ``distance`` in edits, and ``end``, the code point
    of the text at which the best match ends."""
    ship_package(docs.sparkSession)
    packed = docs.select(F.struct(*keep).alias("doc"), F.col(text).alias("text"))
    item_type = T.StructField("item", items.schema[item_key].dataType)
    key_type = arrow_type(item_type.dataType)
    schema = T.StructType([packed.schema["doc"], item_type]).add("distance", "integer").add("end", "integer")

    connect = connector(docs.sparkSession)

    def scan(block: str | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(block, connect, rate)
            for b in batches:
                rows, found = [], []
                for row, t in enumerate(b.column("text").to_pylist()):
                    for item, (distance, end) in sorted(matcher.find(normal(t)).items()):
                        rows.append(row)
                        found.append((matcher.items[item][0], distance, original_offset(t, end)))
                if rows:
                    keys, distances, ends = zip(*found, strict=True)
                    yield pa.record_batch(
                        [b.column("doc").take(pa.array(rows)), pa.array(keys, key_type), pa.array(distances, pa.int32()),
                         pa.array(ends, pa.int32())], names=["doc", "item", "distance", "end"])

        return packed.mapInArrow(run, schema)

    out = None
    for block in _item_blocks(items, item_key, item_text):
        out = scan(block) if out is None else out.unionByName(scan(block))
    return out


def without_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    rate: float = ERROR_RATE,
) -> DataFrame:
    """The documents that hold none of the items."""
    ship_package(docs.sparkSession)
    connect = connector(docs.sparkSession)
    for block in _item_blocks(items, item_key, item_text):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(block, connect, rate)
            for b in batches:
                clean = [not matcher.find(normal(t)) for t in b.column("text").to_pylist()]
                yield pa.record_batch([b.column("doc")], names=["doc"]).filter(pa.array(clean, pa.bool_()))

        packed = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
        docs = packed.mapInArrow(run, T.StructType([packed.schema["doc"]])).select("doc.*")
    return docs
