"""Values of the corpus jobs on whole tables, against plain versions that hold
everything in memory."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pytest
import xxhash

from lakeferry.llm import jobs
from tests.conftest import data_dir
from tests.helpers import rows

WORD = re.compile(r"[^ \t-\r]+")
SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def texts(scale):
    """(doc_id, text) in order of doc_id; a null text is empty."""
    return sorted((r["doc_id"], r["text"] or "") for r in rows(data_dir(scale), "documents"))


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def results(job, spark, scale, *columns):
    """Rows of a job by their first column, in order."""
    return sorted(map(tuple, job(spark, data_dir(scale)).select(*columns).collect()))


def repeats(sequences, size):
    """Per sequence, which elements lie in a window of ``size`` that also starts earlier."""
    seen = set()
    for s in sequences:
        repeated = bytearray(len(s))
        for i in range(len(s) - size + 1):
            window = s[i:i + size]
            if window in seen:
                repeated[i:i + size] = b"\1" * size
            seen.add(window)
        yield s, repeated


@SCALES
def test_bytes_that_occur_earlier_are_removed(spark, scale):
    docs, expected = texts(scale), []
    for (i, _), (data, gone) in zip(docs, repeats([t.encode() for _, t in docs], 100), strict=True):
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected.append((i, len(data), sum(gone), sum(k for k, _ in groupby(gone)), sha(kept)))
    got = results(jobs.without_repeated_bytes, spark, scale, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == expected and any(r[2] for r in expected)


@SCALES
def test_words_that_occur_earlier_are_removed(spark, scale):
    docs, expected = texts(scale), []
    for (i, _), (own, gone) in zip(docs, repeats([tuple(WORD.findall(t)) for _, t in docs], 20), strict=True):
        kept = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
        expected.append((i, len(own), sum(gone), sha(kept)))
    got = results(jobs.without_repeated_words, spark, scale, "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == expected and any(r[2] for r in expected)


def fingerprint(text):
    own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    grams = [own[i:i + 3] for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(" ".join(g), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@SCALES
def test_near_copies_share_the_smallest_id(spark, scale):
    prints = {i: fingerprint(t) for i, t in texts(scale)}
    group = {}
    for start in sorted(prints):
        reached = [] if start in group else [start]
        while reached:
            at = reached.pop()
            group[at] = start
            reached += [i for i, p in prints.items() if i not in group and i not in reached and (p ^ prints[at]).bit_count() <= 2]
    expected = [(i, f"{p:016x}", group[i]) for i, p in sorted(prints.items())]
    assert results(jobs.near_duplicate_groups, spark, scale, "doc_id", "fingerprint", "component_id") == expected
    assert any(i != g for i, g in group.items())


@SCALES
def test_mix_takes_the_target_of_each_source(spark, scale):
    docs = rows(data_dir(scale), "documents")
    size = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs}
    of = {r["doc_id"]: r["source"] for r in docs}
    total = Counter()
    for i, s in of.items():
        total[s] += size[i]
    ordered = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(ordered)}
    target, left = {}, 1.5 * sum(size.values())
    while True:  # sources at their limit leave the rest to the others
        share = left / max(1, sum(w for s, w in weight.items() if s not in target))
        full = [s for s in weight if s not in target and share * weight[s] > 2 * total[s]]
        if not full:
            break
        for s in full:
            target[s] = 2.0 * total[s]
            left -= target[s]
    target = {s: target.get(s, share * w) for s, w in weight.items()}
    got = jobs.mix_sources(spark, data_dir(scale)).collect()
    assert sorted((r.doc_id, r["size"], r.source_size) for r in got) == sorted((i, n, total[of[i]]) for i, n in size.items())
    taken = Counter()
    for r in got:
        assert r.target == pytest.approx(target[of[r.doc_id]]) and 0 <= r.taken <= 2 * r["size"]
        taken[of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


@SCALES
def test_fixed_secret_patterns(spark, scale):
    expected = []
    for i, text in texts(scale):
        found = [(m.start(), n, m.end()) for n, (_, pattern, group, least) in enumerate(PATTERNS)
                 for m in pattern.finditer(text) if len(m[group]) >= least]
        digest = sha(",".join(f"{PATTERNS[n][0]}:{begin}:{end}" for begin, n, end in sorted(found)))
        expected.append((i, *(sum(n == k for _, n, _ in found) for k in range(3)), digest))
    assert results(jobs.secret_spans, spark, scale, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


@SCALES
def test_quality_counts_and_fixed_limits(spark, scale):
    expected = []
    for i, text in texts(scale):
        own = WORD.findall(text)
        grams = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        often = Counter(grams)
        repeated = {k + j for k, g in enumerate(grams) if often[g] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        expected.append((i, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated), failed))
    got = jobs.quality_rules(spark, data_dir(scale)).collect()
    assert sorted(tuple(r)[:7] for r in got) == expected
    assert not any(r.kept and r.base_failed for r in got)


@SCALES
def test_quality_scores_agree_with_labels_never_seen(spark, scale):
    ids = [i for i, _ in texts(scale)]
    got = jobs.classify_quality(spark, data_dir(scale)).collect()
    assert sorted((r.doc_id, r.held_out) for r in got) == [(i, zlib.crc32(str(i).encode()) % 4 == 2) for i in ids]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    labels = {r["doc_id"]: r["quality"] for r in rows(data_dir(scale), "labels") if r["quality"] in (0, 1)}
    right = [labels[r.doc_id] == r.predicted for r in got if r.held_out and r.doc_id in labels]
    assert sum(right) >= 0.9 * len(right) > 0


@SCALES
def test_shards_hold_every_document_once(spark, scale):
    got = jobs.shard_documents(spark, data_dir(scale)).collect()
    expected = [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts(scale)]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == expected
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    counts = [len(slots[k]) for k in range(8)]
    assert max(counts) - min(counts) <= 1


@SCALES
def test_items_quoted_in_full_are_found(spark, scale):
    items = [(r["item_id"], r["text"]) for r in rows(data_dir(scale), "benchmark") if r["text"] and len(r["text"]) >= 10]
    quoted = {(i, k) for i, text in texts(scale) for k, item in items if item in text}
    found = {(r.doc_id, r.item_id): r.distance for r in jobs.contaminated_documents(spark, data_dir(scale)).collect()}
    assert quoted and all(found.get(q) == 0 for q in quoted)
