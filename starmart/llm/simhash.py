"""SimHash near-duplicates, searched with the generalised pigeonhole principle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.storage import numbered, stored

SHINGLE = 4
MAX_BITS = 4
BITS = 64
# Checking a candidate costs about this many times as much as looking up one key.
CHECK_COST = 8


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half of the hashes of the word shingles.

    A-Z count as lower case; fewer words than a shingle make one, no word gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed)
                       for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``key`` and ``print`` (the fingerprint as a signed long) of every row of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints, pa.int64())], ["key", "print"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(scan, f"key {kind}, print long")


def bit_groups(prints: DataFrame, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of equal size, correlated bits together.

    Candidates then gather in few groups, where the thresholds can be kept low.
    """
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("print").to_numpy().astype("<i8")
            for at in range(0, len(values), 1 << 16):
                part = np.unpackbits(values[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                     bitorder="little").astype(np.float32) * 2 - 1
                sums += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(sums.ravel())],
                                         ["cell", "total"])

    cells = (prints.select("print").mapInArrow(together, "cell int, total double")
             .groupBy("cell").agg(F.sum(F.col("total").cast("long")).alias("total")).collect())
    likeness = np.zeros(BITS * BITS)
    for cell, total in cells:
        likeness[cell] = abs(total)
    likeness = likeness.reshape(BITS, BITS)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda b: (likeness[b, sorted(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            best = max(free, key=lambda b: (likeness[b, group].sum(), -b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def thresholds(found: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that lose no pair within ``max_bits``, and their cost.

    ``found[i][t + 1]`` is the estimated work if group i is searched within t bits; -1
    skips the group.  By the generalised pigeonhole principle a pair within
    ``max_bits`` is within the threshold of some group as soon as the thresholds add
    up to ``max_bits - groups + 1``.  Dynamic programming over the groups.
    """
    total = max_bits + 1  # each threshold counted from -1
    best = {0: (0.0, [])}
    for costs in found:
        best_next: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, total - used):
                option = (cost + costs[t + 1], chosen + [t])
                at = used + t + 1
                if at not in best_next or option < best_next[at]:
                    best_next[at] = option
        best = best_next
    return best[total]


def search_plan(prints: DataFrame, count: int, max_bits: int) -> tuple[list[list[int]], list[int]]:
    """Groups of bits and the threshold of each, by estimated lookups and candidates."""
    def work(bits: int, met: float) -> list[float]:
        return [0.0] + [sum(comb(bits, i) for i in range(t + 1)) * (1 + CHECK_COST * met)
                        for t in range(max_bits + 1)]

    options = {n: thresholds([work(BITS // n, count / 2 ** (BITS // n))] * n, max_bits)[0]
               for n in range(2, max_bits + 2)}
    groups = bit_groups(prints, min(options, key=options.get))
    # How many prints a lookup meets, from the true sizes of all groups of equal bits.
    keyed = prints.select(F.explode(_keys([(i, 0) for i in range(len(groups))], groups)).alias("k"), "print")
    sizes = keyed.groupBy(_part("k.part"), "k.value").count()
    met = {r["part"]: r["pairs"] / count for r in
           sizes.groupBy("part").agg(F.sum(F.col("count").cast("double") ** 2).alias("pairs")).collect()}
    found = [work(len(g), met.get(i, 0.0)) for i, g in enumerate(groups)]
    return groups, thresholds(found, max_bits)[1]


def _part(name: str) -> Column:
    return F.col(name).alias("part")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _keys(flips: list[tuple[int, int]], groups: list[list[int]]) -> Column:
    """Array of (part, value): the bits of a group, with some of them turned over."""
    masks = [_signed(sum(1 << b for b in g)) for g in groups]
    return F.array(*(F.struct(F.lit(i).alias("part"),
                              F.col("print").bitwiseAND(F.lit(masks[i])).bitwiseXOR(F.lit(_signed(flip))).alias("value"))
                     for i, flip in flips))


def near_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has each ``print`` once, with the number of ``copies`` of it, as a
    written table.  In each group of equal bits, prints first link to the most common
    print near them, their hub.  The search then returns only pairs whose hubs differ, so a
    crowd of near copies gives one link each and not all of its pairs, and no
    connection is lost.
    """
    count = prints.count()
    if count < 2:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b"))
    groups, limits = search_plan(prints, count, max_bits)
    near = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    plain = [(i, 0) for i in range(len(groups))]
    held = prints.select("print", "copies", F.explode(_keys(plain, groups)).alias("key"))
    centres = held.groupBy("key").agg(F.max(F.struct("copies", "print")).alias("centre"))
    hubs = (held.join(centres, "key").where(near("print", "centre.print"))
            .groupBy("print").agg(F.max("centre")["print"].alias("hub")))
    known = stored(prints.join(hubs, "print", "left")
                   .select("print", F.coalesce("hub", "print").alias("hub")), "hubs")

    flips = [(i, sum(1 << b for b in chosen)) for i, (group, limit) in enumerate(zip(groups, limits))
             for r in range(limit + 1) for chosen in combinations(group, r)]
    held = known.select(F.col("print").alias("b"), F.col("hub").alias("hub_b"),
                        F.explode(_keys([p for p in plain if limits[p[0]] >= 0], groups)).alias("k")
                        ).select("b", "hub_b", "k.*")
    asked = known.select(F.col("print").alias("a"), F.col("hub").alias("hub_a"),
                         F.explode(_keys(flips, groups)).alias("k")).select("a", "hub_a", "k.*")
    pairs = (asked.join(held, ["part", "value"]).where((F.col("hub_a") != F.col("hub_b")) & near("a", "b"))
             .select("a", "b"))
    return pairs.union(known.select(F.col("print").alias("a"), F.col("hub").alias("b")).where("a <> b"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``print`` and ``component`` (the smallest key reachable) of every row.

    ``docs`` has ``key`` and ``text``.  Documents are linked when their fingerprints
    differ in at most ``max_bits`` bits.  Texts that are null or without a word have
    fingerprint 0 and link like any other; rows with a null key are kept and take part,
    but a null never names a component unless all of its keys are null.
    """
    scanned = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(scanned.groupBy("print").agg(F.count("*").alias("copies"), F.min("key").alias("key")), "prints")
    groups = components(near_prints(prints, max_bits)).withColumnRenamed("node", "print")
    grouped = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = grouped.groupBy("component").agg(F.min("key").alias("name"))
    named = grouped.join(names, "component").select("print", F.col("name").alias("component"))
    return scanned.join(named, "print").select("key", "print", "component")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged."""
    rows = numbered(docs, "documents")
    found = near_duplicates(rows.select(F.col("row").alias("key"), F.col("doc.text").alias("text")), shingle, max_bits)
    extra = found.where("key <> component").select(F.col("key").alias("row"))
    return rows.join(extra, "row", "left_anti").select("doc.*")
