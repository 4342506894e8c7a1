"""Passages repeated across documents.

Whole lines are compared by MinHash bands and exact similarity.  Runs of equal words are
found wherever they begin and end, within a line or over several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.storage import discard, stored
from starmart.llm.words import BASE, SPACE, hashes, mixed, slices, spans, windows

SHINGLE = 5
LEAST_SIMILARITY = 0.8
MIN_WORDS = 50
MAX_HASHES = 96
MIN_RECALL = 0.999


def tuned_bands(similarity: float, hashes_allowed: int = MAX_HASHES, recall: float = MIN_RECALL) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that still find pairs at ``similarity`` with ``recall``."""
    for rows in range(hashes_allowed, 0, -1):
        for bands in range(1, hashes_allowed // rows + 1):
            if 1 - (1 - similarity ** rows) ** bands >= recall:
                return bands, rows
    return hashes_allowed, 1


def band_keys(shingles: list[np.ndarray], bands: int, rows: int, seed: int = 0) -> np.ndarray:
    """A key per set of shingle hashes and band: its smallest values under ``rows`` hash functions."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(shingles), 1))
    if shingles:
        data, lengths = np.concatenate(shingles).view(np.uint64), np.array([len(s) for s in shingles])
        factors = np.random.default_rng(seed).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        for i, factor in enumerate(factors):
            least = np.minimum.reduceat(mixed(data * factor), np.cumsum(lengths) - lengths)
            keys[:, i % bands] = mixed(keys[:, i % bands] * BASE + least)
    return keys.view(np.int64)


def paragraph_shingles(docs: DataFrame, min_words: int = MIN_WORDS, shingle: int = SHINGLE,
                       least: float = LEAST_SIMILARITY) -> DataFrame:
    """Lines of at least ``min_words`` words: ``key``, ``start`` and ``length`` in bytes, ``words``, ``content``, ``shingles``, ``bands``.

    ``content`` is a hash of the words in order, ``shingles`` the sorted hashes of their runs and
    ``bands`` the keys that paragraphs with a similarity of ``least`` share.
    """
    bands, rows = tuned_bands(least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                starts, ends = spans(~SPACE[data], offsets)
                line_starts, line_ends = spans(data != 10, offsets)
                a, b = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
                line = np.flatnonzero(b - a >= min_words)
                codes = hashes(data, starts, ends)
                runs, content = [], []
                for x, y in zip(a[line], b[line]):
                    _, found = windows(codes[x:y], np.zeros(y - x, np.int64), min(shingle, y - x))
                    runs.append(np.unique(found.view(np.int64)))
                    places = np.arange(1, y - x + 1, dtype=np.uint64)
                    content.append(mixed(np.add.reduce(mixed(codes[x:y] + places), keepdims=True)).view(np.int64)[0])
                doc = np.searchsorted(offsets, line_starts[line], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(doc + first)), pa.array(line_starts[line] - offsets[doc]),
                     pa.array(line_ends[line] - line_starts[line]), pa.array((b - a)[line]), pa.array(content, pa.int64()),
                     pa.array(runs, pa.list_(pa.int64())), pa.array(list(band_keys(runs, bands, rows)), pa.list_(pa.int64()))],
                    ["key", "start", "length", "words", "content", "shingles", "bands"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(
        scan, f"key {kind}, start long, length long, words long, content long, shingles array<long>, bands array<long>")


def near_paragraphs(paragraphs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``a``, ``b``: links that connect all ``paragraphs`` (``content``, ``shingles``, ``bands``) found with Jaccard ``least`` or more.

    Colliding paragraphs first meet only the smallest of their band's bucket, and those
    found similar form groups.  Then only pairs of different groups are compared, inside the join
    of their buckets, so that a crowd of paragraphs that are alike but not alike enough
    leaves no rows.  Shingles move only for paragraphs that collide.
    """
    def alike(a: str, b: str) -> Column:
        # Jaccard >= least with the union written out, so that the intersection is taken once.
        return (F.size(F.array_intersect(a, b)) * (1 + least) >= least * (F.size(a) + F.size(b)) - 1e-9)

    distinct = stored(paragraphs.groupBy("content").agg(F.first("bands").alias("bands")), "contents")
    keys = distinct.select("content", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("content").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(shared.drop("n"), "key"), "collisions")
    colliding = stored(paragraphs.join(met.select("content").distinct(), "content", "left_semi")
                       .groupBy("content").agg(F.first("shingles").alias("shingles"), F.first("bands").alias("bands")), "shingles")
    side = lambda n: colliding.select(F.col("content").alias(n), F.col("shingles").alias(f"of_{n}"))
    groups = components(met.where("content <> b").select(F.col("content").alias("a"), "b").distinct()
                        .join(side("a"), "a").join(side("b"), "b").where(alike("of_a", "of_b")).select("a", "b"))
    grouped = stored(met.select("key", F.col("content").alias("a"))
                     .join(groups.withColumnRenamed("node", "a"), "a", "left")
                     .select("key", "a", F.coalesce("component", "a").alias("group_a")), "groups")
    # Buckets that lie within one group have nothing left to compare.
    open_ = stored(grouped.join(grouped.groupBy("key").agg(F.min("group_a").alias("low"), F.max("group_a").alias("high"))
                                .where("low <> high").select("key"), "key", "left_semi")
                   .join(colliding.toDF("a", "of_a", "bands_a"), "a"), "open")
    other = open_.select("key", *(F.col(f"{c}a").alias(f"{c}b") for c in ("", "group_", "of_", "bands_")))
    # Of all buckets that two paragraphs share, the one with the smallest key yields their link.
    links = (open_.join(other, "key").where(F.expr("a < b and group_a <> group_b") & alike("of_a", "of_b")
                                            & (F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("key")))
             .select("a", "b"))
    return groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)


def stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Neighbouring runs of ``min_words`` words, one row for all that have the same anchor.

    ``docs`` has ``key``, ``text`` and ``cuts``, the sorted starts and ends of places to leave out
    (in bytes, may be null).  The anchor of a run is the shorter run in it with the smallest hash,
    so equal runs have equal ``anchor``.  ``at`` is the first word of the first run, ``runs`` their number,
    ``start`` and ``stop`` all they cover in bytes, and ``content`` a hash of its words.
    """
    short = max(1, min_words // 3)
    reach = min_words - short + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                starts, ends, codes, doc, part = _words_left(batch.column("cuts").slice(first, last - first), data, offsets)
                whole, found = windows(codes, part, min_words)
                if not len(whole):
                    continue
                least = np.full(len(codes), np.iinfo(np.uint64).max)
                at, shorter = windows(codes, part, short)
                least[at] = shorter
                anchor = whole + np.lib.stride_tricks.sliding_window_view(least, reach).argmin(1)[whole]
                new = np.flatnonzero(np.diff(anchor, prepend=-1))
                runs = np.diff(new, append=len(whole))
                at, of = whole[new], doc[whole[new]]
                content = mixed(found[new] * BASE + found[new + runs - 1] + runs.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(of + first)), pa.array(at - np.searchsorted(doc, of)), pa.array(runs),
                     pa.array(starts[at] - offsets[of]), pa.array(ends[at + runs + min_words - 2] - offsets[of]),
                     pa.array(least[anchor[new]].view(np.int64)), pa.array(content.view(np.int64))],
                    ["key", "at", "runs", "start", "stop", "anchor", "content"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text", "cuts").mapInArrow(
        scan, f"key {kind}, at long, runs long, start long, stop long, anchor long, content long")


def single_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of ``min_words`` words in the stretches that ``docs`` name, one row each.

    ``docs`` is as for ``stretches``, with ``places``: ``at``, ``runs`` and ``copies`` of each stretch in turn.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                starts, ends, codes, doc, part = _words_left(batch.column("cuts").slice(first, last - first), data, offsets)
                places = batch.column("places").slice(first, last - first)
                of = np.repeat(np.arange(last - first), places.value_lengths().to_numpy() // 3)
                at, runs, copies = places.flatten().to_numpy().reshape(-1, 3).T
                each = np.repeat(np.arange(len(at)), runs)
                word = (at + np.searchsorted(doc, of))[each] + np.arange(len(each)) - np.repeat(np.cumsum(runs) - runs, runs)
                whole, found = windows(codes, part, min_words)
                of = of[each]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(of + first)), pa.array(word - np.searchsorted(doc, of)),
                     pa.array(starts[word] - offsets[of]), pa.array(ends[word + min_words - 1] - offsets[of]),
                     pa.array(found[np.searchsorted(whole, word)].view(np.int64)), pa.array(copies[each])],
                    ["key", "at", "start", "stop", "hash", "copies"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text", "cuts", "places").mapInArrow(
        scan, f"key {kind}, at long, start long, stop long, hash long, copies long")


def _words_left(cuts: pa.ListArray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and hashes of all words outside the cuts, the text of each, and a number that grows at every cut and text."""
    starts, ends = spans(~SPACE[data], offsets)
    each = cuts.value_lengths().fill_null(0).to_numpy()
    passed = np.searchsorted(cuts.flatten().to_numpy() + np.repeat(offsets[:-1], each), starts, "right")
    left = passed % 2 == 0
    starts, ends = starts[left], ends[left]
    doc = np.searchsorted(offsets, starts, "right") - 1
    return starts, ends, hashes(data, starts, ends), doc, doc + passed[left]


def repeated_runs(docs: DataFrame, lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` equal words or more that occur again once ``lines`` are removed, in the columns of ``repeated_passages``.

    ``key`` must be a struct with a unique ``id``.  Every run of ``min_words`` words stays where it comes
    first.  Stretches that are equal as a whole need a row per copy; where stretches
    around one anchor differ, as at the ends of a passage, one copy of each is taken apart into its runs.
    ``passage`` is shared by all that the same document has first.
    """
    cuts = (lines.groupBy("key.id").agg(F.array_sort(F.flatten(F.collect_list(F.array("start", F.expr("start + length"))))).alias("cuts")))
    left = docs.withColumn("id", F.col("key.id")).join(cuts, "id", "left")
    place = F.struct("key", "at")
    found = stored(stretches(left, min_words), "stretches")
    # Counts are stored first, so that a join can split the rows of a very common anchor or run.
    again = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    shared = stored(found.join(again, "anchor", "left_semi"), "shared")
    discard(found)
    kinds = shared.groupBy("anchor", "content").agg(F.min(F.struct("key", "at", "runs")).alias("first"), F.count("*").alias("copies"))
    kinds = stored(kinds.join(kinds.groupBy("anchor").agg((F.count("*") > 1).alias("differ")), "anchor"), "kinds")
    apart = (kinds.where("differ").groupBy("first.key.id")
             .agg(F.flatten(F.collect_list(F.array("first.at", "first.runs", "copies"))).alias("places")))
    single = stored(single_runs(left.join(apart, "id"), min_words), "single-runs")
    firsts = stored(single.groupBy("hash").agg(F.min(place).alias("first"), F.sum("copies").alias("n")).where("n > 1"), "firsts")
    columns = ["key", "at", "last", "start", "stop", "first"]
    whole = (shared.join(kinds.where("copies > 1").select("anchor", "content", "differ", F.struct("first.key", "first.at").alias("first")),
                         ["anchor", "content"])
             .where(~F.col("differ") | (place != F.col("first"))).withColumn("last", F.expr("at + runs - 1")))
    pieces = (whole.select(columns).union(single.withColumn("last", F.col("at")).join(firsts, "hash").select(columns))
              .withColumn("removed", place != F.col("first")).withColumn("passage", F.xxhash64("first.key")))
    # Pieces that overlap or touch are one passage.
    before = Window.partitionBy("key", "passage", "removed").orderBy("at", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.sum(F.when(F.col("at") <= F.col("reached") + 1, 0).otherwise(1)).over(before.rowsBetween(Window.unboundedPreceding, 0))
    return (pieces.withColumn("reached", reached).withColumn("run", apart).groupBy("key", "passage", "removed", "run")
            .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"),
                 (F.max("last") - F.min("at") + min_words).alias("words"))
            .select("key", "start", "length", "words", "passage", "removed"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Every line of ``min_words`` words or more that occurs again, in the same or another document, up to small changes.

    ``docs`` has ``key`` and ``text``.  One row per occurrence: ``key``, ``start`` and ``length`` in
    UTF-8 bytes, ``words``, ``passage`` (its class) and ``removed``, false for the first occurrence by
    key and place, which stays.  Null, empty and short texts have no passages.
    """
    found = stored(paragraph_shingles(docs, min_words, least=least), "paragraphs")
    classes = components(near_paragraphs(found, least)).withColumnRenamed("node", "content")
    placed = found.drop("shingles", "bands").join(classes, "content", "left").withColumn(
        "passage", F.coalesce("component", "content"))
    place = F.struct(F.col("key").isNull(), "key", "start")
    firsts = placed.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return placed.join(firsts, "passage").select("key", "start", "length", "words", "passage",
                                                 (place != F.col("first")).alias("removed"))


def all_repeats(docs: DataFrame, min_words: int = MIN_WORDS, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Repeated lines, and all runs of ``min_words`` equal words or more that still occur again without them.

    The columns are those of ``repeated_passages``.  Whatever is removed stays in another place: runs are
    compared only where no repeated line is removed, so a removed line never stands for a run elsewhere.
    A line that stays can hold a run that is removed because an earlier text has it too.
    Rows with equal key and text are one document and lose the same places.
    """
    named = docs.select(F.struct(F.col("key").isNull().alias("none"), "key", F.xxhash64("key", "text").alias("id")).alias("key"), "text")
    lines = stored(repeated_passages(named, min_words, least), "lines")
    return (lines.union(repeated_runs(named, lines.where("removed"), min_words))
            .select("key.key", "start", "length", "words", "passage", "removed"))
