"""Quality rules: gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.samples import labelled_sample
from starmart.llm.storage import numbered
from starmart.llm.words import SPACE, hashes, repeated, slices, spans, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "capital_share",
          "digit_share", "mark_share", "bar_share", "distinct_share", "line_words"]
# Quality may only fall as these rise.
FALLING = ("symbol_share", "dup_line_share", "repeat_share")
SAMPLE = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_FROM = 0.3


def _table(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))


SYMBOLS, CAPITALS = _table("#*$%&|<>"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS, MARKS, BARS = _table("0123456789"), _table("!?;:\"'()[]{}=_"), _table("|")


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts (a column per name in ``COUNTS``) and shares (``SHARES``) of every text.

    Repeats are found by 64-bit hashes of lines and of five-word windows.
    """
    docs = len(offsets) - 1
    starts, ends = spans(~SPACE[data], offsets)
    doc = np.searchsorted(offsets, starts, "right") - 1
    codes = hashes(data, starts, ends)
    per_doc = lambda of: np.bincount(of, minlength=docs)

    line_starts, line_ends = spans(data != 10, offsets)
    words_before = np.searchsorted(starts, np.concatenate((line_starts, line_ends)))
    worded = words_before[len(line_starts):] > words_before[:len(line_starts)]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_doc = np.searchsorted(offsets, line_starts, "right") - 1
    _, line_again = repeated(hashes(data, line_starts, line_ends), line_doc)

    first, window_codes = windows(codes, doc, 5)
    twice, _ = repeated(window_codes, doc[first])
    covered = np.zeros(len(doc), bool)
    for i in range(5):
        covered[first[twice] + i] = True
    _, word_again = repeated(codes, doc)

    running = lambda hit: np.diff(np.concatenate(([0], np.cumsum(hit)))[offsets])
    counts = np.column_stack([
        per_doc(doc), running(~SPACE[data] & (data & 0xC0 != 0x80)), running(SYMBOLS[data]),
        per_doc(line_doc[line_again]), per_doc(doc[covered])]).astype(np.int64)
    n_words, chars, n_lines = np.maximum(counts[:, 0], 1), np.maximum(counts[:, 1], 1), np.maximum(per_doc(line_doc), 1)
    shares = np.column_stack([
        np.log1p(counts[:, 0]), chars / n_words, counts[:, 2] / chars, counts[:, 3] / n_lines, counts[:, 4] / n_words,
        running(CAPITALS[data]) / chars, running(DIGITS[data]) / chars, running(MARKS[data]) / chars,
        running(BARS[data]) / n_words, 1 - per_doc(doc[word_again]) / n_words, n_words / n_lines])
    return counts, shares


@dataclass
class Trees:
    """Boosted trees as flat arrays with a row per tree: full binary trees, root first."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row; all trees and rows step down together."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(self.depth):
            right = np.take_along_axis(x, self.feature[tree, node], 1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.value[tree, node - (2 ** self.depth - 1)].sum(1)
        return 1 / (1 + np.exp(-self.base - total))


def fit_trees(x: np.ndarray, y: np.ndarray, falling: list[int], rounds: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Logistic gradient boosting on binned features.

    The score never rises with a feature in ``falling``: a split on one is taken only
    if its right side gets the lower value, and the midpoint then bounds all values below.
    """
    share = np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    shape = (rounds, 2 ** depth - 1)
    trees = Trees(base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((rounds, 2 ** depth)), depth)
    if len(np.unique(y)) < 2:
        return trees
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    margin = np.full(len(y), base)
    for r in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        node, limits = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for at in range(2 ** depth - 1):
            rows = np.flatnonzero(node == at)
            low, high = limits[at]
            best = (1e-6, 0, None, None)
            for f, e in enumerate(edges):
                g, h = (np.bincount(binned[rows, f], w[rows], len(e) + 1).cumsum() for w in (slope, curve))
                left, right = g[:-1] / (h[:-1] + smooth), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + smooth)
                left, right = np.clip(left, low, high), np.clip(right, low, high)
                whole = np.clip(g[-1] / (h[-1] + smooth), low, high)
                worth = lambda v, g, h: v * g - v * v * (h + smooth) / 2
                gain = worth(left, g[:-1], h[:-1]) + worth(right, g[-1] - g[:-1], h[-1] - h[:-1]) - worth(whole, g[-1], h[-1])
                if f in falling:
                    gain = np.where(right <= left, gain, 0)
                if len(gain) and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = (gain[cut], f, cut, (left[cut] + right[cut]) / 2)
            _, f, cut, middle = best
            if cut is None:
                node[rows] = 2 * at + 1
                limits[2 * at + 1] = limits[2 * at + 2] = limits[at]
                continue
            trees.feature[r, at], trees.threshold[r, at] = f, edges[f][cut]
            node[rows] = 2 * at + 1 + (binned[rows, f] > cut)
            limits[2 * at + 1], limits[2 * at + 2] = (((middle, high), (low, middle)) if f in falling else
                                                      (limits[at], limits[at]))
        leaf = node - (2 ** depth - 1)
        for i in range(2 ** depth):
            rows = leaf == i
            low, high = limits[i + 2 ** depth - 1]
            value = np.clip(slope[rows].sum() / (curve[rows].sum() + smooth), low, high) if rows.any() else (
                np.clip(0.0, low, high))
            trees.value[r, i] = rate * value
        margin += trees.value[r, leaf]
    return trees


def document_statistics(docs: DataFrame, trees: Trees | None = None) -> DataFrame:
    """``key`` and the counts of every row of ``docs`` (``key``, ``text``), with shares or, given trees, ``score``."""
    more = SHARES if trees is None else ["score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                counts, shares = statistics(data, offsets)
                rest = shares if trees is None else trees.score(shares)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, last - first), *map(pa.array, counts.T), *map(pa.array, rest.T)],
                    ["key", *COUNTS, *more])

    kind = docs.schema["key"].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in more)])
    return docs.select("key", "text").mapInArrow(scan, schema)


def learn_rules(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> Trees:
    """Fit the trees to at most ``limit`` documents with a label (1 good, 0 poor); only statistics are collected."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, limit)
    rows = document_statistics(sample.select(F.col("label").cast("double").alias("key"), "text")).collect()
    x = np.array([[r[c] for c in SHARES] for r in rows]).reshape(-1, len(SHARES))
    return fit_trees(x, np.array([r["key"] for r in rows]), [SHARES.index(c) for c in FALLING])


def judge(docs: DataFrame, trees: Trees) -> DataFrame:
    """Counts, ``score``, ``base_failed`` and ``kept`` of every row of ``docs`` (``key``, ``text``).

    Texts under ten words, or with over a fifth of their words in repeated five-word
    windows, fail at once; the trees decide on the others.  Null and empty texts fail.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (document_statistics(docs, trees).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= KEEP_FROM)))


def keep_good(docs: DataFrame, trees: Trees) -> DataFrame:
    """The rows of ``docs`` that the rules keep, columns unchanged."""
    rows = numbered(docs, "documents")
    poor = judge(rows.select(F.col("row").alias("key"), F.col("doc.text").alias("text")), trees).where("not kept")
    return rows.join(poor.select(F.col("key").alias("row")), "row", "left_anti").select("doc.*")
