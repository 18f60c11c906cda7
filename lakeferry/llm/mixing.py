"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the number of words its source has sent by its end,
divided by the source's target.  Taking documents by finish time interleaves
the sources in proportion to their targets.  The targets add up to the budget,
so the budget is used up at virtual time 1 for every source at once, and the
cut needs no global running sum.

No task holds a whole source: the shuffled order of a source is cut into cells
of the document's hash, cells are summed first, and only the position inside a
cell is a running sum over rows.

Null texts and texts without words have size 0 and are never taken.  A null
source is a source of its own.  Rows that repeat a key follow each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.tables import store

# The shuffled order of each source is cut into 2 ** CELL_BITS cells.
CELL_BITS = 12


def source_targets(
    totals: DataFrame, budget: float, weights: Sequence[int], max_repeats: float
) -> DataFrame:
    """Target words per source (``name``, ``source_size``).

    Sources in code point order, the null source last, take the ``weights`` in
    turn and share ``budget`` times all words.  No target exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight.
    Filling sources in order of cap over weight finds the final share in one
    pass: the first source whose cap lies above the common level sets it.
    """
    by_name = Window.orderBy(F.col("name").isNull(), "name")
    everything = Window.partitionBy()
    fill = Window.orderBy("fill", "place")
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.array(*[F.lit(w) for w in weights])
    ranked = totals.select(
        "name", "source_size", (F.row_number().over(by_name) - 1).alias("place")
    ).select(
        "*",
        F.get(turns, F.col("place") % len(weights)).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("cap"),
    ).withColumn("fill", F.col("cap") / F.col("weight"))
    levels = ranked.select(
        "*",
        (
            (F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
        ).alias("level"),
    )
    final = F.min_by(F.when(F.col("fill") > F.col("level"), F.col("level")),
                     F.when(F.col("fill") > F.col("level"), F.struct("fill", "place"))).over(everything)
    return levels.select(
        "name", "source_size", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap"))).alias("target")
    )


def fair_queue(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    budget: float = 1.5,
    weights: Sequence[int] = (5, 2, 1),
    max_repeats: float = 2.0,
) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``size``, ``source_size``,
    ``target``, ``begin`` (words its source sends before it), ``finish``
    (virtual finish time) and ``taken``, the words the mix takes from it over
    all passes through its source.  The document in which a source's target is
    reached is taken in part."""
    place = F.xxhash64(F.col(key), F.lit("mix"))
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("queue"),
        F.shiftright(place, 64 - CELL_BITS).alias("cell"),
        place.alias("place"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
    )
    cells = store(rows.groupBy("queue", "cell").agg(F.sum("size").alias("words")), "mix-cells")
    totals = cells.groupBy("queue").agg(F.sum("words").alias("source_size"))
    name = F.when(F.col("queue") != "", F.expr("substring(queue, 2)"))
    targets = source_targets(totals.select(name.alias("name"), "source_size"), budget, weights, max_repeats)
    targets = targets.withColumn("queue", F.coalesce(F.concat(F.lit("="), "name"), F.lit(""))).drop("name")
    earlier = Window.partitionBy("queue").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("queue", "cell", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = store(starts.join(targets, "queue"), "mix-starts")

    inside = Window.partitionBy("queue", "cell").orderBy("place", f"doc.{key}", "size")
    sent = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = rows.withColumn("sent", sent).join(starts, ["queue", "cell"])
    begin = F.col("start") + F.col("sent") - F.col("size")
    quota = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0)
    rest = quota - passes * F.col("source_size")
    return queued.select(
        "doc", "size", "source_size", "target", begin.alias("begin"),
        F.when(F.col("target") > 0, (begin + F.col("size")) / F.col("target")).alias("finish"),
        (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - begin))).cast("long").alias("taken"),
    )


def mixed_documents(queue: DataFrame) -> DataFrame:
    """The mix as whole documents in training order: each document once per
    pass that takes at least half of it, range-sorted by finish time."""
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    passes = queue.where((F.col("size") > 0) & (copies > 0)).select(
        "doc", "source_size", "finish", "target", F.explode(F.sequence(F.lit(0), copies - 1)).alias("pass")
    )
    timed = passes.withColumn("time", F.col("finish") + F.col("pass") * F.col("source_size") / F.col("target"))
    return timed.orderBy("time").select("doc.*")
