"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: its id's CRC-32 falls into ``fold``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``docs`` that have a label, with ``label``; at most ``limit``, in an order that is random but repeatable.

    ``labels`` has ``doc_id`` and ``label``; null labels and ids count for nothing, and
    of several labels of a document the smallest holds.
    """
    chosen = (labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # The limit bounds what is broadcast.
    return docs.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id", "text"), "text").limit(limit)
