"""Secret scan by token efficiency.

A tokenizer's vocabulary is made of strings that occur in text.  Words take few
tokens for their length; random strings take many.  Long unbroken strings with
few characters per token are therefore reported as secrets, unless they are
digests or identifiers of a known form.  Three fixed patterns (assigned values,
access keys, long hexadecimal strings) are always reported.

Positions count code points and ends are exclusive.  A null text is empty.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry.deploy import ship_package

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Digests (MD5, SHA-1, SHA-2), UUIDs, plain numbers and dashed dates or codes.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+=_/-]+)", re.IGNORECASE)

KINDS = ("assign", "access", "hex", "random")

# Characters per token below which a string counts as random.
MIN_EFFICIENCY = 2.4

# The same for strings without digits or inner changes of case.  Long compound
# words look like that and can fall below the other limit; of random strings of
# 24 letters, 94% of the small and 99% of the capital ones fall below this one.
MIN_SINGLE_CASE = 2.0

# How the vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Span = tuple[int, int, int]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "secrets", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def fixed_spans(text: str) -> list[Span]:
    """(start, kind, end) of the three fixed patterns."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_spans(
    text: str, encoding: tiktoken.Encoding, least: float = MIN_EFFICIENCY, single_case: float = MIN_SINGLE_CASE
) -> list[Span]:
    """(start, kind, end) of long strings that the vocabulary compresses
    badly.  Strings that could be plain words, all in one case, have a stricter
    limit."""
    found = []
    for m in LONG.finditer(text):
        s = m[0]
        mixed = any(c.isdigit() for c in s) or not (s[1:].islower() or s.isupper())
        if not KNOWN.fullmatch(s) and len(s) < (least if mixed else single_case) * len(encoding.encode_ordinary(s)):
            found.append((m.start(), 3, m.end()))
    return found


def scan_secrets(
    docs: DataFrame, text: str = "text", keep: Sequence[str] = ("*",), vocabulary: str | None = None
) -> DataFrame:
    """``doc`` (the row's columns named in ``keep``) and ``spans``, an array of
    (kind, start, end) in order of start, then kind.  ``vocabulary`` is the
    path of a rank file; by default the one in the folder TOKENIZER_DIR."""
    ship_package(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = f.read()  # under 1 MB, sent with the tasks
    packed = docs.select(F.struct(*keep).alias("doc"), F.col(text).alias("text"))
    spans = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
    schema = T.StructType([packed.schema["doc"], T.StructField("spans", spans)])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans_of(text: str, encoding: tiktoken.Encoding) -> list[dict]:
        fixed = fixed_spans(text)
        extra = [x for x in random_spans(text, encoding) if not any(s <= x[0] and x[2] <= e for s, _, e in fixed)]
        return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(fixed + extra)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for b in batches:
            found = [spans_of(t or "", encoding) for t in b.column("text").to_pylist()]
            yield pa.record_batch([b.column("doc"), pa.array(found, arrow)], names=["doc", "spans"])

    return packed.mapInArrow(run, schema)
