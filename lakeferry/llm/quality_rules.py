"""Quality rules learned as a decision list.

``text_counts`` measures a text with built-in functions only.  ``learn_rules``
finds, by sequential covering, conjunctions of thresholds on shares of those
counts that mark bad documents: a rule grows condition by condition on two
thirds of the labelled rows, is pruned on the rest, and the rows it covers are
set aside for the next rule.  Spark counts the labels per feature and
threshold; the driver only picks the best condition from that small table.
The rules become one ordered conditional expression.

Null and empty texts have no words, so all their counts are 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.tables import WORD, store

# Characters that prose rarely holds.
SYMBOLS = "#*$%&|<>"

# Quantiles of each class between which thresholds are tried.
QUANTILES = [i / 24 for i in range(25)]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice: windows are
    sorted by hash, so equal ones stand next to each other, and the covered
    words are counted from the sorted positions."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(1), F.size(words) - 2)).otherwise(F.array().cast("array<int>"))
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("at"))))

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h))
        return _bind(F.sort_array(F.transform(twice, lambda x: x.at)), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    return _bind(windows, covered)


def text_counts(text: Column) -> Column:
    """Counts of one text as a struct of longs: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``n_capitals``."""
    whole = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": _bind(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("r"))),
        "word_chars": F.length(F.translate(whole, " \t\n\x0b\f\r", "")),
        "n_symbols": F.length(whole) - F.length(F.translate(whole, SYMBOLS, "")),
        "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_capitals": F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")),
    }
    return F.struct(*[c.alias(n) for n, c in counts.items()])


def unpack_counts(df: DataFrame, counts: str, *keep: str) -> DataFrame:
    """``keep`` and the counts as long columns."""
    c = F.col(counts)
    return df.select(
        *keep, c.n_words.n.cast("long").alias("n_words"), c.word_chars.cast("long").alias("word_chars"),
        c.n_symbols.cast("long").alias("n_symbols"), c.n_dup_lines.cast("long").alias("n_dup_lines"),
        c.n_words.r.cast("long").alias("n_repeat_words"), c.n_capitals.cast("long").alias("n_capitals"),
    )


def features() -> dict[str, Column]:
    """The shares that rules may test, from the count columns."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols per word": F.col("n_symbols") / words,
        "repeated words": F.col("n_repeat_words") / words,
        "repeated lines per word": F.col("n_dup_lines") / words,
        "characters per word": F.col("word_chars") / words,
        "capitals": F.col("n_capitals") / chars,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, columns: dict[str, Column]) -> Column:
        value = columns[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = list[Condition]


def _all(rule: Rule, columns: dict[str, Column]) -> Column:
    test = F.lit(True)
    for condition in rule:
        test = test & condition.holds(columns)
    return test


def verdict(rules: list[Rule]) -> Column:
    """Whether a document is kept, as an ordered conditional expression over
    the count columns: the first rule that holds rejects it."""
    out = None
    for rule in rules:
        test = _all(rule, features())
        out = F.when(test, F.lit(False)) if out is None else out.when(test, F.lit(False))
    return F.lit(True) if out is None else out.otherwise(F.lit(True))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The condition with the largest information gain, with the bad and good
    rows it leaves."""
    below = [  # how many thresholds a row's value reaches
        F.struct(F.lit(name).alias("f"), F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda t: t <= F.col(f"`{name}`"))).alias("c"))
        for name in cuts if cuts[name]
    ]
    if not below:
        return None
    counts = rows.select("bad", F.explode(F.array(*below)).alias("at")).groupBy("at.f", "at.c").agg(
        F.sum("bad").alias("p"), F.sum(1 - F.col("bad")).alias("n")
    ).collect()
    best, gain = None, 1e-9
    for name, points in cuts.items():
        own = sorted((r["c"], r["p"], r["n"]) for r in counts if r["f"] == name)
        total_p, total_n = sum(p for _, p, _ in own), sum(n for _, _, n in own)
        for i, threshold in enumerate(points):
            high_p, high_n = sum(p for c, p, _ in own if c > i), sum(n for c, _, n in own if c > i)
            for at_least, p, n in ((True, high_p, high_n), (False, total_p - high_p, total_n - high_n)):
                if p and (g := p * (math.log2(p / (p + n)) - math.log2(total_p / (total_p + total_n)))) > gain:
                    best, gain = (Condition(name, at_least, threshold), p, n), g
    return best


def learn_rules(
    labelled: DataFrame, key: str = "doc_id", bad: str = "bad", max_rules: int = 8, max_conditions: int = 3,
    min_precision: float = 0.95, min_rows: int = 5,
) -> list[Rule]:
    """Rules that mark bad documents (``bad`` is 1), best first.  A rule must
    reach ``min_precision`` on the pruning rows and cover ``min_rows`` bad rows
    of the growing ones."""
    columns = features()
    rows = store(labelled.select(
        F.col(bad).cast("int").alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("prune"),
        *[c.alias(n) for n, c in columns.items()],
    ), "labelled-shares")
    points = rows.groupBy("bad").agg(*[F.percentile_approx(f"`{n}`", QUANTILES, 10_000).alias(n) for n in columns]).collect()
    cuts = {n: [(a + b) / 2 for a, b in pairwise(sorted({x for r in points for x in r[n] or []}))] for n in columns}
    plain = {n: F.col(f"`{n}`") for n in columns}
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules:
        rule: Rule = []
        grown = left.where(~F.col("prune"))
        while len(rule) < max_conditions and (found := _best_condition(grown, cuts)):
            condition, p, n = found
            if p < min_rows:
                break
            rule.append(condition)
            grown = grown.where(condition.holds(plain))
            if not n:
                break
        if not rule:
            break
        prefixes = [_all(rule[: i + 1], plain) for i in range(len(rule))]
        held = left.where("prune").agg(*[
            F.struct(F.count_if(t & (F.col("bad") == 1)).alias("p"), F.count_if(t & (F.col("bad") == 0)).alias("n")).alias(f"r{i}")
            for i, t in enumerate(prefixes)
        ]).first()
        precise = [i for i, x in enumerate(held) if x.p and x.p >= min_precision * (x.p + x.n)]
        if not precise:
            break
        best = max(precise, key=lambda i: (held[i].p - held[i].n, -i))
        rules.append(rule[: best + 1])
        left = left.where(~_all(rules[-1], plain))
    return rules
