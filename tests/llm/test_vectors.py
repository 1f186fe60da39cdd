import numpy as np
import pytest

from tripmart.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, threshold=0.9):
    """(vec_id, n_links, component_id) of every row, by comparing all pairs."""
    width = max([len(v) for _, v in rows if v] + [1])
    x = np.zeros((len(rows), width))
    for i, (_, v) in enumerate(rows):
        if v and all(c is not None and np.isfinite(c) for c in v):
            x[i, :len(v)] = np.array(v, np.float32)
    norm = np.linalg.norm(x, axis=1)
    near = (x @ x.T >= threshold * np.outer(norm, norm)) & (norm > 0) & (norm > 0)[:, None]
    np.fill_diagonal(near, False)
    root = list(range(len(rows)))
    for _ in rows:
        new = [min([root[i], *(root[j] for j in np.flatnonzero(near[i]))]) for i in range(len(rows))]
        if new == root:
            break
        root = new
    ids = [i for i, _ in rows]
    least = {r: min((i for i, s in zip(ids, root) if s == r and i is not None), default=None) for r in set(root)}
    return sorted(((i, int(n), least[r]) for i, n, r in zip(ids, near.sum(axis=1), root)), key=str)


def invented(seed, groups, noise, width=24):
    """Vectors scattered around invented centres."""
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(size=width) + noise * rng.normal(size=(n, width)) for n in groups])
    rng.shuffle(x)
    return [(i, v.tolist()) for i, v in enumerate(x)]


@pytest.mark.parametrize("groups, noise", [([150, 40, 2, 2, 3] + [1] * 300, 0.1), ([90, 60, 30] + [1] * 50, 0.33)])
def test_against_all_pairs(spark, groups, noise):
    rows = invented(len(groups), groups, noise)
    rows += [(1000 + i, v) for i, v in rows[:30]] + rows[:5]  # copies, and repeated rows
    got = vectors.near_duplicates(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(4)).collect()
    expected = brute(rows)
    found = sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str)
    assert len(found) == len(expected)
    assert sum(n for _, n, _ in found) >= 0.97 * sum(n for _, n, _ in expected)
    assert sum(a == b for a, b in zip(found, expected)) >= 0.97 * len(expected)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_odd_rows_and_empty_table(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [1.0, 0.0]),
            (8, [2.0, 0.0]), (7, [1.0, 0.0]), (9, [1.0]), (None, [1.0, 0.1]), (10, [-1.0, 0.0]), (11, [1e30, 1e30])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = vectors.near_duplicates(table.selectExpr("*", "1 AS node", "2 AS x", "3 AS root")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == brute(rows)
    assert vectors.near_duplicates(table.limit(0)).count() == 0
