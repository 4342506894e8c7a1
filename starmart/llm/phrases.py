"""Phrases whose words keep company: counted with tries, scored by their weakest cut."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.running import running_total
from starmart.llm.storage import stored
from starmart.llm.trie import DoubleArray
from starmart.llm.words import BASE, SLICE_BYTES, hashes, mixed, slices, spans, windows

LONGEST = 3
LEAST_COUNT = 10
TOP = 2000
# A phrase goes if a longer one holds at least this share of its occurrences, in percent.
ABSORBED = 50
SCALE = 1_000_000
# Letters of candidates in one trie: bounds what is collected and broadcast at a time (some 100 MB at most).
TRIE_BYTES = 4 << 20
# Hashes or states that a task gathers before it counts them.
GATHERED = 1 << 20
# Words of text for each bucket that hashes are dealt into: a task counts one bucket at a time.
BUCKET_WORDS = 1 << 20

# A-Z to a-z, a tab to a space, and every character that ends a piece to a line feed.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def plain_pieces(text: str | None) -> bytes:
    """The text with a line feed before each piece and one space after each word."""
    pieces = (b" ".join(p.split()) for p in (text or "").encode().translate(PLAIN).split(b"\n"))
    return b"".join(b"\n" + p + b" " for p in pieces if p)


def portions(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """A plain text in portions of whole pieces, of ``size`` bytes or one longer piece."""
    at = 0
    while at < len(text):
        end = text.rfind(b"\n", at + 1, at + size) if len(text) - at > size else len(text)
        end = end if end > 0 else text.find(b"\n", at + size)
        end = end if end > 0 else len(text)
        yield text[at:end]
        at = end


def plain_texts(docs: DataFrame, unknown: str = "und") -> DataFrame:
    """``row``, ``lang``, ``text`` (a portion of a plain text) and ``words`` (their number), written once."""
    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [(lang.as_py(), p, p.count(b" ")) for lang, text in zip(part.column("lang"), part.column("text"))
                        for p in portions(plain_pieces(text.as_py()))]
                langs, texts, words = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.binary()),
                                                  pa.array(words, pa.int64())], ["lang", "text", "words"])

    rows = docs.select(F.coalesce("lang", F.lit(unknown)).alias("lang"), "text")
    return stored(rows.mapInArrow(plain, "lang string, text binary, words long")
                  .withColumn("row", F.monotonically_increasing_id()), "plain")


def _runs(batch: pa.RecordBatch, longest: int):
    """Per slice of texts: bytes, word starts and ends, and (first word, hash, size) of all runs of words."""
    langs = batch.column("lang").dictionary_encode()
    names = [x.encode() for x in langs.dictionary.to_pylist()]
    ends = np.cumsum([len(x) + 1 for x in names])
    codes = hashes(np.frombuffer(b"".join(b"\n" + x for x in names), np.uint8), ends - [len(x) + 1 for x in names], ends)
    codes = codes[langs.indices.to_numpy()]
    for first, last, data, offsets in slices(batch):
        starts, stops = spans((data != 32) & (data != 10), offsets)
        doc = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(data == 10)[starts]
        words = hashes(data, starts, stops)
        runs = []
        for size in range(1, longest + 1):
            at, code = windows(words, piece, size)
            runs.append((at, mixed(code * BASE + codes[first:last][doc[at]] + np.uint64(size)).view(np.int64), size))
        yield first, data, starts, stops, doc, runs


def safe_candidates(texts: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang`` and ``phrase`` of every run of up to ``longest`` words that may occur ``least`` times.

    Runs are first counted by hash, which can make a count too high but never too low, so
    with a phrase all of its parts are candidates too.  Each hash that stays is then
    spelled out from one document that holds it.
    """
    buckets = (texts.agg(F.sum("words")).first()[0] or 0) // BUCKET_WORDS + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows, waiting = [], [], 0

        def summed() -> pa.RecordBatch:
            keys, at, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            bucket = (keys.view(np.uint64) >> np.uint64(8)) % np.uint64(buckets)
            order = np.lexsort((at, bucket))  # by text within a bucket, so that numbers of texts repeat and pack well
            named, first = np.unique(bucket[order], return_index=True)
            parts = [pa.array([x.tobytes() for x in np.split(values[order], first[1:])], pa.binary())
                     for values in (keys, n.astype("<i4"), np.concatenate(rows)[at])]
            return pa.RecordBatch.from_arrays([pa.array(named.astype(np.int64)), *parts], ["bucket", "keys", "n", "rows"])

        for batch in batches:
            ids = batch.column("row").to_numpy()
            for first, _, _, _, doc, runs in _runs(batch, longest):
                for at, keys, _ in runs:
                    found.append(keys)
                    rows.append(ids[first + doc[at]])
                    waiting += len(keys)
                if waiting > GATHERED:
                    yield summed()
                    found, rows, waiting = [], [], 0
        if waiting:
            yield summed()

    def frequent(bucket: pa.Table) -> pa.Table:
        keys, n, rows = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), kind)
                         for c, kind in (("keys", "<i8"), ("n", "<i4"), ("rows", "<i8")))
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1))
        often = np.add.reduceat(n[order], first, dtype=np.int64) >= least
        return pa.table({"key": keys[order][first][often], "row": np.minimum.reduceat(rows[order], first)[often]})

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("keys")
            langs, phrases = [], []
            for first, data, starts, stops, doc, runs in _runs(batch, longest):
                raw, per_doc = data.tobytes(), np.searchsorted(doc, np.arange(doc[-1] + 2))
                for at, keys, size in runs:
                    cuts = np.searchsorted(at, per_doc)
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        mine, where = np.unique(keys[a:b], return_index=True)
                        hit = where[np.isin(mine, wanted[first + i].values.to_numpy())]
                        phrases += [raw[starts[w]:stops[w + size - 1]] for w in at[a:b][hit]]
                        langs += [batch.column("lang")[first + i]] * len(hit)
            yield pa.RecordBatch.from_arrays([pa.array([x.as_py() for x in langs], pa.string()),
                                              pa.array(phrases, pa.binary())], ["lang", "phrase"])

    # A row holds many hashes, which shuffles half as many bytes as a row for each.
    often = (texts.mapInArrow(count, "bucket long, keys binary, n binary, rows binary")
             .groupBy("bucket").applyInArrow(frequent, "key long, row long"))
    places = often.groupBy("row").agg(F.collect_list("key").alias("keys"))
    return texts.join(places, "row").select("lang", "text", "keys").mapInArrow(spell, "lang string, phrase binary")


def phrase_counts(texts: DataFrame, candidates: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``lang``, ``phrase`` and ``n``, the exact number of its occurrences, of all ``candidates``.

    Candidates are dealt in alphabetical order into tries of bounded size, each broadcast
    once.  All word starts of a text walk a trie together, one letter a step; those
    outside its part of the alphabet drop out within a few.
    """
    key = F.concat(F.encode("lang", "UTF-8"), F.lit(b"\n"), "phrase", F.lit(b" "))
    sized = stored(candidates, "safe").withColumn("key", key).withColumn("size", F.length("key").cast("long"))
    # Letters before a phrase, in order of all, tell it apart and give its part.
    listed = stored(running_total(sized, [], ["key"], "size").withColumnRenamed("before", "id")
                    .withColumn("part", F.floor(F.col("id") / trie_bytes)), "candidates")
    totals = []
    for part in sorted(r[0] for r in listed.select("part").distinct().collect()):
        block = listed.where(F.col("part") == part).orderBy("key").select("key", "id").toArrow().combine_chunks()
        trie = DoubleArray(block.column("key").chunk(0))
        shared = texts.sparkSession.sparkContext.broadcast((trie, block.column("id").to_numpy()))
        counted = texts.select("lang", "text").mapInArrow(_walk(shared), "id long, n long")
        totals.append(stored(counted.groupBy("id").agg(F.sum("n").alias("n")), "counts"))
        shared.destroy()
    if not totals:
        return listed.select("lang", F.col("phrase").cast("string").alias("phrase"), F.col("id").alias("n"))
    return listed.join(reduce(DataFrame.union, totals), "id").select("lang", F.col("phrase").cast("string").alias("phrase"), "n")


def _walk(shared):
    """Counts what all texts of a task hold of the phrases in a broadcast trie."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = shared.value
        met, waiting, begin = [], 0, {}
        seen = np.zeros(len(trie.base), np.int64)
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in set(langs) - set(begin):
                begin[lang] = trie.state(lang.encode() + b"\n")
            origin = np.array([-1 if begin[x] is None else begin[x] for x in langs], np.int32)
            for first, last, data, offsets in slices(batch):
                letters = np.concatenate((data, [10])).astype(np.int32)
                at = spans((data != 32) & (data != 10), offsets)[0]
                states = origin[first:last][np.searchsorted(offsets, at, "right") - 1]
                at, states = at[states >= 0], states[states >= 0]
                while len(at):
                    letter = letters[at]
                    going, states = trie.step(states, letter)
                    at = at[going] + 1
                    met.append(states[letter[going] == 32])
                    waiting += len(met[-1])
                if waiting > GATHERED:
                    seen += np.bincount(np.concatenate(met), minlength=len(seen))
                    met, waiting = [], 0
        if met:
            seen += np.bincount(np.concatenate(met), minlength=len(seen))
        n = seen[trie.ends]
        yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0])], ["id", "n"])
    return walk


def scored_phrases(counts: DataFrame, longest: int = LONGEST, absorbed: int = ABSORBED) -> DataFrame:
    """Phrases of two words or more with ``a``, ``l``, ``r`` and ``score``, those that longer ones absorb left out.

    ``counts`` has ``lang``, ``phrase``, ``n``.  Cutting a phrase in two compares its count
    ``a`` with those of the first part, ``l``, and of the rest, ``r``; the cut with the
    lowest ``a * a / (l * r)``, in millionths rounded down, gives the score.
    """
    words = F.split("phrase", " ")
    split = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
    long = split.where("size > 1")

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = (long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    side = lambda of, n: counts.select("lang", F.col("phrase").alias(of), F.col("n").alias(n))
    # Products of counts under 10^15 fit the 38 digits of a decimal.
    score = F.expr(f"CAST({SCALE} AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) "
                   "div (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")
    weakest = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
               .groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = (long.where("size > 2")
             .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
             .select("lang", "a", "words", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("at"))
             .groupBy("lang", part(F.col("at"), F.col("part")).alias("phrase")).agg(F.max("a").alias("within")))
    return (weakest.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("within") < absorbed * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, absorbed: int = ABSORBED,
                 top: int = TOP, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``text`` and ``lang``.  Phrases are runs of 2 to ``longest`` words within a
    piece between punctuation marks that occur ``least`` times or more; ``n`` counts all
    words of the language.  A null language is ``und``; null and empty texts hold no words;
    repeated rows count each; no documents give no phrases.  Ties in score go to the more
    frequent phrase, then to the first in byte order.
    """
    texts = plain_texts(docs)
    counts = stored(phrase_counts(texts, safe_candidates(texts, longest, least), trie_bytes)
                    .where(F.col("n") >= least), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored_phrases(counts, longest, absorbed).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = texts.groupBy("lang").agg(F.sum("words").alias("n"))
    return (best.join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
