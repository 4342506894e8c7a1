import numpy as np

from starmart.llm.vectors import bucket_keys, near_vectors, search_size

from .test_simhash import reachable


def test_links_equal_brute_force_and_copies_count(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.12).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [None] * 16), (2004, [float("nan")] * 16), (2005, [float("inf")] * 16)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    x = np.array([v for _, v in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    ids = [i for i, _ in rows]
    at = {i: n for n, i in enumerate(ids)}
    links = near.sum(1) - 1
    assert all(got[i][0] <= links[at[i]] for i in ids)
    assert sum(got[i][0] for i in ids) >= 0.98 * links.sum()
    label = reachable(ids[:300], lambda a, b: near[at[a], at[b]])
    assert np.mean([got[i][1] == label[i] for i in ids[:300]]) > 0.97
    assert all(got[i] == (0, i) for i, _ in odd)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_search_finds_near_pairs_and_few_others():
    rng = np.random.default_rng(5)
    tables, projections = search_size(4000, 0.95, 2.0, 0.998)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 4000, 64)))
    aside = y - (x * y).sum(1, keepdims=True) * x
    near = 0.95 * x + (1 - 0.95 ** 2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    keys, near_keys, other = (bucket_keys(v, tables, projections, 2.0, 0) for v in (x, near, y))
    assert (keys == near_keys).any(1).mean() > 0.99
    assert (keys == other).any(1).mean() < 0.02
