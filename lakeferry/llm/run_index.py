"""Long matches inside a collection of byte strings, by a run-length index.

The Burrows-Wheeler transform of a text lists the byte before each suffix, in
the sorted order of the suffixes.  In a repetitive collection it falls into few
runs of equal bytes.  The index keeps one sample per run: where its first
suffix starts, where the suffix sorted just before it starts (the end of the
previous run), and how many bytes the two share.

That is enough to stream the matching statistics of the text against itself.
Inside a run, stepping one byte to the left in both suffixes leads to two
suffixes that are neighbours again and share one byte more.  So from one sample
to the next, the place a suffix matches moves along with it, and the length of
the match falls by one per byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Bytes of one collection, with one more per string: three positions of this
# size must fit into one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1

# Symbols that the first sort compares, at 9 bits each.
_GRAM = 4


def joined_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All strings in one row, as byte values plus 2 with a 1 after each
    string, and where each string's 1 stands.  0 is past the end."""
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint64) + np.uint64(2)
    symbols[ends] = 1
    return symbols, ends


def _grams(symbols: np.ndarray) -> np.ndarray:
    """The first symbols of every suffix as one number."""
    padded = np.concatenate([symbols, np.zeros(_GRAM, np.uint64)])
    grams = np.zeros(len(symbols) + 1, np.uint64)
    for i in range(_GRAM):
        grams = grams << np.uint64(9) | padded[i:i + len(grams)]
    return grams


def suffix_order(grams: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order.  Suffixes are ranked by their
    first symbols; each further sort doubles the length compared."""
    size = len(grams) - 1
    if size > MAX_SYMBOLS:
        raise ValueError(f"{size} symbols are too many for one index")
    bits = np.uint64(size.bit_length())
    place = np.arange(size, dtype=np.uint64)
    keys, width = grams[:-1] << bits | place, _GRAM
    ranks = np.zeros(size, np.uint64)
    while True:
        keys.sort()
        order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        keys >>= bits
        new = np.ones(size, np.uint64)
        new[1:] = keys[1:] != keys[:-1]
        sorted_ranks = np.cumsum(new, dtype=np.uint64)
        if sorted_ranks[-1] == size:
            return order
        ranks[order] = sorted_ranks
        keys = ranks << bits
        keys[:-width] |= ranks[width:]
        keys = keys << bits | place
        width *= 2


@dataclass(frozen=True)
class RunIndex:
    """Samples of the runs, in text order: where a run's first suffix starts,
    where the suffix sorted before it starts, and the symbols both share."""

    size: int
    starts: np.ndarray
    sources: np.ndarray
    shared: np.ndarray

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For every suffix of the text, where the suffix sorted before it
        starts and how many symbols they share."""
        spans = np.diff(np.append(self.starts, self.size))
        place = np.arange(self.size)
        return place + np.repeat(self.sources - self.starts, spans), np.repeat(self.shared + self.starts, spans) - place


def build_index(symbols: np.ndarray) -> RunIndex:
    grams = _grams(symbols)
    order = suffix_order(grams)
    before = symbols[order - 1]
    first = np.ones(len(order), bool)
    # The whole text has no symbol before it, so it is a run of its own.
    first[1:] = (before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0)
    rows = np.flatnonzero(first)
    starts, sources = order[rows], order[rows - 1]
    shared = np.zeros(len(rows), np.int64)
    for values, step in ((grams, _GRAM), (symbols, 1)):
        left = np.flatnonzero(rows > 0)  # the smallest suffix has none before it
        while len(left):
            a, b = starts[left] + shared[left], sources[left] + shared[left]
            left = left[(np.maximum(a, b) < len(symbols)) & (values.take(a, mode="clip") == values.take(b, mode="clip"))]
            shared[left] += step
    at = np.argsort(starts)
    return RunIndex(len(symbols), starts[at], sources[at], shared[at])


def repeated_strings(texts: Sequence[bytes], size: int) -> list[list[tuple[int, int]]]:
    """Per text, the stretches ``[begin, end)`` of starts of ``size``-byte
    strings that also start earlier, in a text before it or further up in it."""
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    if not texts:
        return out
    symbols, ends = joined_symbols(texts)
    source, shared = build_index(symbols).matching_statistics()
    room = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))
    long = np.flatnonzero((shared >= size) & (room >= size))
    # Equal strings form a chain of matches.  All of a chain are led to its
    # end; the one that starts first is the original.
    head = np.arange(len(symbols))
    head[long] = source[long]
    while True:
        further = head[head[long]]
        if (further == head[long]).all():
            break
        head[long] = further
    earliest = np.arange(len(symbols))
    np.minimum.at(earliest, head[long], long)
    repeated = np.zeros(len(symbols) + 1, np.int8)
    repeated[long] = long > earliest[head[long]]
    chain_ends = np.unique(head[long])
    repeated[chain_ends] = chain_ends > earliest[chain_ends]
    edges = np.flatnonzero(np.diff(repeated, prepend=0)).reshape(-1, 2)
    owner = np.searchsorted(ends, edges[:, 0])
    begins = np.concatenate([[0], ends[:-1] + 1])
    for text, (begin, end) in zip(owner.tolist(), (edges - begins[owner][:, None]).tolist(), strict=True):
        out[text].append((begin, end))
    return out
