import random
from itertools import product

import xxhash

from starmart.llm.components import components
from starmart.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_prints, thresholds


def reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprint_by_its_definition():
    for text in ("One two three four five six", "A b", "x", "Été ÉTÉ a b c d e", "one " * 500):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) % (1 << 64) == want
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_every_near_pair_is_connected(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            centre_copy = centre
            for _ in range(rng.randint(0, 6)):
                centre_copy ^= 1 << rng.randrange(64)
            prints.add(centre_copy - (1 << 64) if centre_copy >> 63 else centre_copy)
    prints |= {0, 1, 15, 31, -1}
    rows = spark.createDataFrame([(p, rng.randint(1, 3)) for p in sorted(prints)], "print long, copies long")
    links = near_prints(rows)
    near = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4
    pairs = links.collect()
    assert all(near(a, b) for a, b in pairs)
    got = {r.node: r.component for r in components(links).collect()}
    want = reachable(sorted(prints), near)
    assert {p: got.get(p, p) for p in prints} == want


def test_thresholds_cover_the_distance_at_least_cost():
    work = [[0, 1, 50, 900, 9e9, 9e9], [0, 10, 20, 30, 40, 50], [0, 5, 6, 900, 9e9, 9e9]]
    cost, chosen = thresholds(work, 4)
    options = [t for t in product(range(-1, 5), repeat=3) if sum(t) == 4 - 3 + 1]
    assert tuple(chosen) in options
    assert cost == min(sum(w[t + 1] for w, t in zip(work, ts)) for ts in options)


def test_components_of_odd_shapes(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 499), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 499: 499, 500: 499}


def test_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(300))
    rows = [(9, base), (4, base), (4, base), (7, base.upper()), (2, None), (3, ""), (None, " "), (8, "short"),
            (5, " ".join(f"other{i}" for i in range(20_000)))]
    docs = spark.createDataFrame(rows, "key long, text string")
    got = near_duplicates(docs)
    assert got.count() == len(rows)
    named = {r.key: r.component for r in got.collect()}
    assert named == {9: 4, 4: 4, 7: 4, 2: 2, 3: 2, None: 2, 8: 8, 5: 5}
    kept = drop_near_duplicates(spark.createDataFrame([(*r, "e") for r in rows], "doc_id long, text string, row string"))
    assert kept.columns == ["doc_id", "text", "row"] and kept.count() == 4
    empty = spark.createDataFrame([], "key long, text string")
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
