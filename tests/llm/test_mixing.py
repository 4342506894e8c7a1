import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starmart.llm.mixing import document_copies, mix_sources, source_targets, word_count

DOCS = "doc_id long, text string, source string, copies string, size long"


def filled(sizes, weights, budget, limit):
    """Share the budget by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weigh = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), budget * sum(sizes.values())
    while open_:
        level = left / sum(weigh[s] for s in open_)
        over = {s for s in open_ if level * weigh[s] > limit * sizes[s]}
        if not over:
            return target | {s: level * weigh[s] for s in open_}
        for s in over:
            target[s] = limit * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_equal_repeated_sharing(spark):
    for sizes in ({"a": 100, "b": 900, "c": 50, None: 10}, {"a": 1, "é": 1, "z": 1000}, {"x": 7},
                  {"a": 0, "b": 5}, {f"s{i}": 10 * i for i in range(12)}):
        rows = spark.createDataFrame([("1" if k is None else "0" + k, v) for k, v in sizes.items()],
                                     "source_key string, size long")
        got = {r.source_key: r.target for r in source_targets(rows).collect()}
        for name, target in filled(sizes, (5, 2, 1), 1.5, 2).items():
            assert abs(got["1" if name is None else "0" + name] - target) < 1e-6


def test_taken_words_meet_the_target_within_one_document(spark):
    rows = [(i, f"0s{i % 5 if i % 3 else 0}", (i * 7919) % 400) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "row long, source_key string, size long").withColumn("content", F.col("row"))
    first, again = (sorted(document_copies(s).select("row", "source_key", "size", "target", "copies").collect())
                    for s in (sizes, sizes.repartition(7)))
    assert first == again
    taken, target = defaultdict(int), {}
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source_key] += r.copies * r["size"]
        target[r.source_key] = r.target
    assert all(abs(taken[s] - target[s]) <= 401 for s in target)


def test_documents_come_out_whole(spark):
    rows = [(1, "a b c", "x", "c", 5), (1, "a b c", "x", "c", 5), (2, None, None, None, None), (3, "", "x", "", 0),
            (None, "d e f", None, "n", 1)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS))
    assert mixed.columns == ["doc_id", "text", "source", "copies", "size"]
    counts = Counter(map(tuple, mixed.collect()))
    assert set(counts) <= set(rows)
    assert all(n <= 2 * rows.count(r) for r, n in counts.items())
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_the_mix_does_not_depend_on_how_the_input_is_split(spark):
    rows = [(i, "w " * (i % 7), f"s{i % 3}", "", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    once = sorted(mix_sources(docs.coalesce(1)).collect())
    assert once == sorted(mix_sources(docs.orderBy(F.desc("text"), F.rand(1)).repartition(5)).collect())


def test_words(spark):
    texts = [None, "", " \t\n", "a", "a b c\x0bd\x1ce", "x" * 10_000 + " y"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(word_count(F.col("t"))).collect()
    assert [r[0] for r in got] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
