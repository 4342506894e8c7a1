import random

from pyspark.sql import functions as F

from starmart.llm.paragraphs import all_repeats, near_paragraphs, repeated_passages, repeated_runs, tuned_bands


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_repeats_equal_brute_force(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    passages = [[word() for _ in range(rng.randint(55, 90))] for _ in range(12)]
    lines = []
    for i in range(160):
        line = list(rng.choice(passages)) if i % 2 else [word() for _ in range(60)]
        for _ in range(rng.randint(0, 3)):
            line[rng.randrange(len(line))] = word()
        lines.append(line)
    docs = [(i, "a short line\n" + "  ".join(line) + "\n") for i, line in enumerate(lines)]
    docs += [(500, None), (501, ""), (502, "x " * 30), (None, " ".join(passages[0]))]
    got = repeated_passages(spark.createDataFrame(docs, "key long, text string")).collect()
    lines = {k: (t or "").split("\n")[1].split() if k is not None and k < 500 else (t or "").split() for k, t in docs}
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    sets = {k: shingles(w) for k, w in lines.items() if len(w) >= 50}
    group = {k: {j for j in sets if near(sets[k], sets[j])} for k in sets}
    merged = True
    while merged:
        merged = False
        for k in sets:
            whole = set().union(*(group[j] for j in group[k]))
            merged |= whole != group[k]
            group[k] = whole
    assert {r.key for r in got} == {k for k in sets if len(group[k]) > 1}
    for r in got:
        first = min((k for k in group[r.key]), key=lambda k: (k is None, k or 0))
        assert r.removed == (r.key != first)
        text = dict(docs)[r.key].encode()[r.start:r.start + r.length].decode()
        assert text.split() == lines[r.key]


def test_runs_within_and_across_lines(spark):
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    run, short = some(64), some(49)
    docs = [(1, " ".join(some(200) + run + some(150))), (2, " ".join(some(90) + run + some(300) + short)),
            (3, " ".join(some(9)) + "\n" + "\n".join(" ".join(run[i:i + 8]) for i in range(0, 64, 8)) + "\n" + " ".join(some(20))),
            (4, " ".join(some(70) + short + some(70)))]
    got = all_repeats(spark.createDataFrame(docs, "key long, text string")).collect()
    assert sorted((r.key, r.words, r.removed) for r in got) == [(1, 64, False), (2, 64, True), (3, 64, True)]
    assert len({r.passage for r in got}) == 1
    assert all(dict(docs)[r.key].encode()[r.start:r.start + r.length].decode().split() == run for r in got)
    assert all_repeats(spark.createDataFrame([(1, None), (None, "")], "key long, text string")).count() == 0


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    size, texts = 6, {}
    for i in range(150):
        # Few different words, so that runs overlap, repeat inside a text and differ at their ends.
        texts[i] = [rng.choice("abc") for _ in range(rng.randrange(40))]
        if i % 3 == 0 and i:
            texts[i][5:5] = texts[rng.randrange(i)]
    rows = spark.createDataFrame([(i, "  ".join(t)) for i, t in texts.items()], "key long, text string")
    docs = rows.select(F.struct("key", F.col("key").alias("id")).alias("key"), "text")
    lines = spark.createDataFrame([((7, 7), 0, 9)], "key struct<key: long, id: long>, start long, length long")
    got = repeated_runs(docs, lines, size).collect()
    texts[7] = texts[7][3:]
    first, kept, removed = {}, set(), set()
    for i, words in texts.items():
        for at in range(len(words) - size + 1):
            run = tuple(words[at:at + size])
            covered = {(i, at + j) for j in range(size)}
            if run in first:
                removed |= covered
                kept |= first[run]
            else:
                first[run] = covered
    places = {False: set(), True: set()}
    for r in got:
        at = r.start // 3 - 3 * (r.key.id == 7)
        assert r.length == 3 * r.words - 2
        places[r.removed] |= {(r.key.id, at + j) for j in range(r.words)}
    assert places == {False: kept, True: removed} and kept and removed


def test_no_passage_loses_every_copy(spark):
    rng = random.Random(4)
    some = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    line = some(200)
    near = line[:100] + ["changed"] + line[101:]
    docs = {1: line, 2: near, 3: some(70) + near[70:135] + some(90)}
    got = all_repeats(spark.createDataFrame([(k, " ".join(w)) for k, w in docs.items()], "key long, text string")).collect()
    # The third text alone still has the changed word, so nothing of it may go.
    assert [(r.key, r.words) for r in got if r.removed] == [(2, 200)]


def test_bands_reach_the_recall():
    bands, rows = tuned_bands(0.8)
    assert bands * rows <= 96 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "key long, text string")).count() == 0
    assert near_paragraphs(spark.createDataFrame([], "content long, shingles array<long>, bands array<long>")).count() == 0
