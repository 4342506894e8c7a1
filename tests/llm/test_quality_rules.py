import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm.quality_rules import SHARES, document_statistics, fit_trees, judge, keep_good, learn_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The counts by their definition, one text at a time."""
    words = WORD.findall(text or "")
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(grams)
    covered = {i + j for i, g in enumerate(grams) if times[g] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    pieces = ["a", "bb", "é", "中文", " ", "  ", "\n", "\n\n", "\t", "\x0b", "\x1c", "#", "<|>", "one two three four five six\n"]
    return [None, "", " \n ", "a b c d e a b c d e", "x " * 3000, "same\nsame\n same\nsame"] + [
        "".join(rng.choices(pieces, k=rng.randint(0, 120))) for _ in range(400)]


def test_counts_equal_their_definition(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    got = {r[0]: tuple(r)[1:6] for r in document_statistics(docs).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_trees_learn_and_never_rise_with_a_falling_feature():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.4) & (x[:, 1] > 0.3)).astype(float)
    trees = fit_trees(x[:3000], y[:3000], [0])
    assert ((trees.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.97
    noisy = fit_trees(x[:300], (rng.random(300) < 0.3 + 0.3 * np.sin(9 * x[:300, 0])).astype(float), [0])
    for row in rng.random((50, 3)):
        line = np.repeat(row[None], 80, 0)
        line[:, 0] = np.linspace(0, 1, 80)
        assert np.all(np.diff(noisy.score(line)) <= 1e-12)


def test_flat_trees_score_as_a_walk_down_each_tree():
    rng = np.random.default_rng(3)
    x = rng.random((500, 4))
    trees = fit_trees(x, (x[:, 2] > x[:, 1]).astype(float), [])
    for row, score in zip(x[:40], trees.score(x[:40])):
        total = trees.base
        for t in range(len(trees.feature)):
            at = 0
            while at < 2 ** trees.depth - 1:
                at = 2 * at + 1 + (row[trees.feature[t, at]] > trees.threshold[t, at])
            total += trees.value[t, at - 2 ** trees.depth + 1]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_rules_on_odd_rows_and_without_labels(spark, texts):
    plain = " ".join(f"word{i}" for i in range(40))
    rows = [(1, plain, "s"), (1, plain, "s"), (None, plain, None), (2, None, "s"), (3, "few words", "s"),
            (4, "a b c d e f " * 30, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(9, 1), (None, 0), (1, None)], "doc_id long, label int")
    trees = learn_rules(docs, labels)
    kept = keep_good(docs, trees)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(
        map(str, docs.where("text like 'word%'").collect()))
    assert keep_good(docs.limit(0), trees).count() == 0


def test_held_out_documents_are_judged_right(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality label")
    trees = learn_rules(docs, labels.where("doc_id % 5 > 0"))
    rows = (judge(docs.selectExpr("doc_id key", "text"), trees).where("key % 5 = 0 and not base_failed")
            .join(labels.withColumnRenamed("doc_id", "key"), "key").collect())
    good, poor = ([r.kept for r in rows if r.label == v] for v in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(poor) < 0.35, (np.mean(good), np.mean(poor), len(poor))
    assert len(SHARES) == trees.feature.max() + 1 or trees.feature.max() < len(SHARES)
