"""Mixing sources to target weights by systematic sampling, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.running import running_total
from starmart.llm.storage import numbered, source_key, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
# Expected copies are counted in whole parts of a copy, so that sums are exact in any order.
COPY = 1 << 24


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source_key``, ``source_size``, ``target``.

    ``weights`` go to the sources in code point order, null last, repeating.  The
    sources share ``budget`` times all words by weight; none gets more than
    ``max_repeats`` times its own words, and what that frees goes to the others by
    weight.  Sources fill in the order of limit by weight, so the common level is
    found with running sums over the sources.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy("source_key"))
    filling = Window.orderBy("fills_at", "source_key")
    weighed = (totals
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  ((rank - 1) % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(max_repeats))
               .withColumn("fills_at", F.col("limit") / F.col("weight"))
               .withColumn("wanted", F.least(F.sum("source_size").over(everything) * float(budget),
                                             F.sum("limit").over(everything))))
    full = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = F.greatest((F.col("wanted") - full) / open_weight, F.lit(0.0))
    # The first source that stays below its limit sets the level for all that follow.
    return (weighed.withColumn("level", level)
            .withColumn("common", F.min(F.when(F.col("level") < F.col("fills_at"),
                                               F.struct("fills_at", "source_key", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")))
            .select("source_key", "source_size", "target"))


def document_copies(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
                    max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix; adds ``source_size``, ``target``, ``copies``.

    ``sizes`` has a unique ``row``, a ``source_key``, a ``size`` in words and a ``content``, a
    number that follows from the document alone.  Every document of a source expects the same
    number of copies.  Along the running sum of expected copies, shifted by one random offset
    per source, a document is taken once per whole number it crosses.  Documents run in order
    of size, so the words taken from a source miss its target by at most its longest document,
    and then by content, so how the input is split changes nothing.
    """
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes, weights, budget, max_repeats), "targets")
    expected = F.when(F.col("source_size") > 0,
                      F.round(F.col("target") / F.col("source_size") * COPY)).otherwise(0).cast("long")
    rows = (sizes.join(targets, "source_key").withColumn("expected", expected)
            .withColumn("shuffle", F.xxhash64(F.lit(seed), "content")))
    summed = running_total(rows, ["source_key"], ["size", "shuffle", "row"], "expected")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(COPY))
    crossed = (F.floor((F.col("before") + F.col("expected") + offset) / COPY)
               - F.floor((F.col("before") + offset) / COPY))
    return summed.withColumn("copies", crossed.cast("int")).drop("shuffle", "content", "expected", "before")


def mix_sources(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
                max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged.

    ``docs`` has ``text`` and ``source``.  A null source is a source of its own; texts
    that are null or without a word count no words and may be taken or left.  Repeated
    rows are documents of their own.  An empty table gives an empty table.
    """
    rows = numbered(docs, "documents")
    sizes = rows.select("row", source_key(F.col("doc.source")).alias("source_key"),
                        word_count(F.col("doc.text")).alias("size"), F.xxhash64("doc").alias("content"))
    taken = (document_copies(sizes, weights, budget, max_repeats, seed)
             .where("copies > 0").select("row", "copies"))
    return (rows.join(taken, "row")
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))
