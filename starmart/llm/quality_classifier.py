"""Quality classifier: averaged embeddings of hashed words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.samples import labelled_sample
from starmart.llm.words import SPACE, hashes, slices, spans

SAMPLE = 5_000
BUCKETS = 1 << 16
GRAM = 4


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all runs of four bytes, and the text that each is from.

    Words use the lower half of the buckets and runs the upper half.
    """
    starts, ends = spans(~SPACE[data], offsets)
    words = (hashes(data, starts, ends) % np.uint64(BUCKETS // 2)).astype(np.int64)
    wide = data.astype(np.uint32)
    count = max(0, len(data) - GRAM + 1)
    runs = np.zeros(count, np.uint32)
    for i in range(GRAM):
        runs = (runs << 8) | wide[i:i + count]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = doc[:count] == doc[GRAM - 1:] if count else np.zeros(0, bool)
    grams = ((runs[whole] * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64) + BUCKETS // 2
    return np.concatenate((words, grams)), np.concatenate((np.searchsorted(offsets, starts, "right") - 1, doc[:count][whole]))


@dataclass
class SubwordModel:
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """What one feature of each bucket adds to the log-odds of label 1, the output layer being linear."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)


def fit_subwords(texts: list[str | None], labels: np.ndarray, size: int = 8, epochs: int = 6,
                 rate: float = 0.5, seed: int = 0) -> SubwordModel:
    """Stochastic gradient descent on the softmax of the averaged vectors, one text at a time."""
    rng = np.random.default_rng(seed)
    model = SubwordModel(rng.uniform(-1, 1, (BUCKETS, size)) / size, np.zeros((size, 2)), np.zeros(2))
    docs = []
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        found, times = np.unique(features(data, np.array([0, len(data)]))[0], return_counts=True)
        docs.append((found, times / max(1, times.sum())))
    steps, step = epochs * max(1, len(docs)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            found, weight = docs[i]
            mean = weight @ model.vectors[found]
            odds = np.exp((z := mean @ model.output + model.bias) - z.max())
            slope = odds / odds.sum()
            slope[int(labels[i])] -= 1
            now = rate * (1 - step / steps)
            back = model.output @ slope
            model.output -= now * np.outer(mean, slope)
            model.bias -= now * 0.1 * slope
            # Rare features move as far as common ones: each by its share among the largest.
            model.vectors[found] -= now * np.outer(weight / weight.max(), back) if len(found) else 0
            step += 1
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> SubwordModel:
    """Fit to the whole texts of at most ``limit`` labelled documents (1 good, 0 poor)."""
    rows = labelled_sample(docs.select("doc_id", "text"), labels, limit).select("text", "label").collect()
    return fit_subwords([r.text for r in rows], np.array([r.label for r in rows], int))


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: better) of every row of ``docs`` (``key``, ``text``).

    Null and empty texts have no features and get the score of the bias alone.
    """
    table, bias = model.bucket_scores(), float(model.bias[1] - model.bias[0])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                found, doc = features(data, offsets)
                total = np.bincount(doc, table[found], last - first)
                mean = total / np.maximum(1, np.bincount(doc, minlength=last - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, last - first), pa.array(1 / (1 + np.exp(-mean - bias)))], ["key", "score"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(scan, f"key {kind}, score double")
