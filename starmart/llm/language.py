"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.convnet import ConvNet
from starmart.llm.words import slices

WINDOW = 256
SAMPLE = 4_000
WINDOWS_PER_TEXT = 3
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    net: ConvNet | None


def byte_windows(data: np.ndarray, offsets: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut every text into windows of ``WINDOW`` bytes, the last one padded.

    Returns the ids of all windows (a byte plus one; 0 is padding) with ``gap`` zeros after
    each, where each starts, and the text it is from.
    """
    count = -(-np.diff(offsets) // WINDOW)
    doc = np.repeat(np.arange(len(count)), count)
    start = offsets[doc] + WINDOW * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
    at = start[:, None] + np.arange(WINDOW)
    ids = np.zeros((len(doc), WINDOW + gap), np.int64)
    ids[:, :WINDOW] = np.where(at < offsets[doc + 1][:, None], data[np.minimum(at, max(len(data) - 1, 0))].astype(np.int64) + 1, 0)
    return ids.ravel(), np.arange(len(doc)) * (WINDOW + gap), doc


def learn_languages(docs: DataFrame, limit: int = SAMPLE) -> LanguageModel:
    """Fit to at most ``limit`` rows of ``docs`` (``text``, ``lang``) with both known.

    A few windows spread evenly over each text are learned from; scoring reads all.
    """
    known = docs.select("text", "lang").dropna().withColumn("code", F.xxhash64("text"))
    chosen = known.select("code").distinct().orderBy("code").limit(limit)
    # The limit bounds what is broadcast, and copies of a text count once.
    rows = (known.join(F.broadcast(chosen), "code").groupBy("code").agg(F.min(F.struct("text", "lang")).alias("row"))
            .orderBy("code").select("row.*").collect())
    languages = sorted({r.lang for r in rows})
    if len(languages) < 2:
        return LanguageModel(languages, None)
    windows, labels = [], []
    for r in rows:
        data = np.frombuffer(r.text.encode(), np.uint8).astype(np.int64) + 1
        for start in np.unique(np.linspace(0, max(0, len(data) - WINDOW), WINDOWS_PER_TEXT).astype(int)):
            if len(data):
                windows.append(data[start:start + WINDOW])
                labels.append(languages.index(r.lang))
    net = ConvNet(257, len(languages), filters=8, widths=(2, 3, 4))
    return LanguageModel(languages, net.fit(windows, np.array(labels), epochs=3))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (its probability) of every row of ``docs`` (``key``, ``text``).

    The probabilities of all windows of a text are averaged.  Texts that are null or have no
    letter are ``und`` with score 0; so is everything if no language was learned.
    """
    net, languages = model.net, np.array(model.languages or [UNKNOWN])
    tables = net.tables() if net else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch):
                size = last - first
                mean = np.full((size, len(languages)), 1.0 if model.languages else 0.0)
                if net and len(data):
                    stream, starts, doc = byte_windows(data, offsets, net.gap)
                    each = np.concatenate([net.probabilities(net.pooled(stream[a:b], starts[i:i + 512] - a, tables))
                                           for i in range(0, len(starts), 512)
                                           for a, b in [(starts[i], (starts[i + 512] if i + 512 < len(starts) else len(stream)))]])
                    mean = np.stack([np.bincount(doc, p, size) for p in each.T], 1) / np.maximum(
                        1, np.bincount(doc, minlength=size))[:, None]
                best = mean.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(first, size), pa.array(languages[best].tolist(), pa.string()),
                     pa.array(mean[np.arange(size), best])], ["key", "lang_pred", "score"])

    kind = docs.schema["key"].dataType.simpleString()
    worded = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    found = (docs.select(F.struct("key", worded.isNull().alias("none")).alias("key"), worded.alias("text"))
             .mapInArrow(scan, f"key struct<key: {kind}, none: boolean>, lang_pred string, score double"))
    return found.select("key.key", F.when(F.col("key.none"), UNKNOWN).otherwise(F.col("lang_pred")).alias("lang_pred"),
                        F.when(F.col("key.none"), 0.0).otherwise(F.col("score")).alias("score"))
