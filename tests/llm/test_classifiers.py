import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, quality_classifier
from starmart.llm.convnet import ConvNet, padded
from starmart.llm.samples import held_out

ODD = [(1, None), (2, ""), (3, " \n"), (4, "1234 !!"), (None, "the word"), (5, "the word"), (5, "the word"), (6, "word " * 300_000)]


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def shares(scores, labels, column, cut=0.3):
    """How many held-out documents of label 1 and of label 0 score ``cut`` or more."""
    rows = scores.join(labels.withColumnRenamed("doc_id", "key"), "key").collect()
    return [np.mean([r.score >= cut for r in rows if r[column] == v]) for v in (1, 0)]


def test_quality_of_held_out_documents(corpus):
    docs, labels = corpus
    out = held_out(F.col("doc_id"), 5, 0)
    model = quality_classifier.learn_quality(docs, labels.where(~out).selectExpr("doc_id", "quality label"))
    good, poor = shares(quality_classifier.score_quality(docs.where(out).selectExpr("doc_id key", "text"), model), labels, "quality")
    assert good > 0.98 and poor < 0.3


def test_language_of_held_out_documents(corpus):
    docs = corpus[0]
    out = held_out(F.col("doc_id"), 3, 1)
    model = language.learn_languages(docs.where(~out), limit=1500)
    found = language.identify(docs.where(out).select(F.struct("doc_id", "lang").alias("key"), "text"), model)
    assert found.where("lang_pred = key.lang").count() > 0.98 * found.where("key.lang is not null").count()


def test_filters_by_lookup_equal_sliding_products():
    net = ConvNet(20, 3, size=4, filters=5, widths=(1, 3))
    rng = np.random.default_rng(1)
    sequences = [rng.integers(1, 20, n) for n in (7, 1, 0, 12)]
    stream, starts = padded(sequences, net.gap)
    got = net.pooled(stream, starts, net.tables())
    for row, s in zip(got, sequences):
        want = []
        for width, kernel in zip(net.widths, net.kernels):
            x = net.vectors[np.concatenate((s, np.zeros(net.gap + width, int)))]
            each = [np.einsum("jd,jdf->f", x[i:i + width], kernel) for i in range(len(s) + 1)]
            want += [np.maximum(np.max(each, 0), 0)]
        np.testing.assert_allclose(row, np.concatenate(want), atol=1e-5)
