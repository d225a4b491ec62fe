"""Whitening and vector search against brute force."""

import numpy as np
import pytest

from ledgerlake.llm.cover_tree import BestMatches, CoverTree
from ledgerlake.llm.eigen import leading_components
from ledgerlake.llm.vector_search import top_matches
from ledgerlake.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, deviation string"


def whole(rows, scale):
    """Usable vectors by id, as whole numbers; shorter ones end in zeros."""
    usable = [(i, v) for i, v, _ in rows if v is not None and all(e is not None and np.isfinite(e) for e in v)]
    dims = max((len(v) for _, v in usable), default=0)
    return [(i, np.floor(np.pad(np.float32(v).astype(float), (0, dims - len(v))) * scale).astype(int)) for i, v in usable]


@pytest.fixture(scope="module")
def odd_vectors():
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.standard_normal(6) * (5, 3, 3, 1, 1, 0)], "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], None) for i in range(200)]  # one vector in many rows
    return rows + [(500, None, "x"), (501, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (502, [float("nan")] * 6, "x"),
                   (503, [float("inf")] * 6, "x"), (504, [9.0, 1.0], "x"), (3, rows[3][1], "x"), (None, rows[4][1], "x")]


def test_whitening_equals_brute_force(spark, odd_vectors):
    got = whiten(spark.createDataFrame(odd_vectors, VECTORS).repartition(4)).collect()
    rows = whole(odd_vectors, 256)
    fit = np.unique([x for _, x in rows], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    spread = np.cov(fit.T, bias=True)
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(spread))
    want = {}
    for i, x in rows:
        for c in range(4):
            want.setdefault((i, c + 1), []).append((int(((n * x - sums) ** 2).sum()), (x - sums / n) @ axes[:, c] / values[c] ** 0.5))
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        deviation, value = want[r.vec_id, r.component][0]
        assert int(r.deviation) == deviation
        assert abs(abs(r.whitened) - abs(value)) < 1e-8
        if abs(value) > 1e-3:
            signs.setdefault(r.component, set()).add(r.whitened * value > 0)
        assert abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-9
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_vectors_without_spread(spark):
    make = lambda rows: spark.createDataFrame(rows, VECTORS)
    assert whiten(make([])).count() == 0
    assert whiten(make([(1, None, None), (2, [], None)])).count() == 0
    assert whiten(make([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)])).count() == 0
    assert {r.component for r in whiten(make([(1, [1.0, 2.0], None), (2, [1.0, 3.0], None)])).collect()} == {1}


@pytest.mark.parametrize("values", [(5, 5, 5, 5, 1), (4, 4 - 1e-9, 4 - 2e-9, 1e-3, 0), (3, 2, 1, 0.5, 0.25), (0, 0, 0, 0, 0), (7,)])
def test_components_of_close_and_repeated_eigenvalues(values):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]
    spread = basis @ np.diag(values) @ basis.T
    found, axes = leading_components(spread, 4)
    assert np.allclose(found, [v for v in sorted(values, reverse=True)[:4] if v > 0], atol=1e-12)
    assert np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(axes @ spread, found[:, None] * axes, atol=1e-11)


def best_by_hand(rows, asked, k, scale):
    data, queries = whole(rows, scale), {}
    for i, x in whole(asked, scale):
        queries[i] = min(queries.get(i, tuple(x)), tuple(x))
    want = []
    for q, x in queries.items():
        scores = sorted((-int(np.dot(x, y)), i) for i, y in data if i is not None and i != q)[:k]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    return sorted(want)


def test_search_equals_brute_force(spark, odd_vectors):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((12, 6)) * 20
    rows = odd_vectors + [(1000 + i, [float(x) for x in centres[i % 12] + rng.standard_normal(6) * 0.1], "x") for i in range(3000)]
    asked = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    for k in (1, 10):
        got = top_matches(vectors, spark.createDataFrame(asked, VECTORS), k=k)
        assert sorted(map(tuple, got.collect())) == best_by_hand(rows, asked, k, 1024)


def test_search_of_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0], None), (2, [3.0], None), (3, None, None), (100, [0.5, -1.0], None)]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = top_matches(vectors, vectors.where("vec_id = 100")).collect()
    assert sorted(map(tuple, got)) == best_by_hand(rows, rows[3:], 10, 1024) and len(got) == 2
    assert top_matches(vectors, vectors.limit(0)).count() == top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_far_clusters_are_passed_over():
    """Only the cluster that a query lies in is scored."""
    rng = np.random.default_rng(2)
    points = np.round(np.repeat(np.eye(8) * 10_000, 500, axis=0) + rng.standard_normal((4000, 8)) * 10).astype(np.int64)
    tree = CoverTree.build(np.arange(4000), points)
    best = BestMatches(CoverTree.build(np.array([1]), points[1:2]), 10)
    best.search(tree)
    scored, add = [], best.add
    best.add = lambda query, ids, scores: (scored.extend(ids), add(query, ids, scores))
    best.search(CoverTree.build(np.arange(4000, 8000), points[::-1]))
    assert scored and {7999 - i for i in scored} <= set(range(500))
    assert sorted(set(tree.ids)) == list(range(4000)) and (np.diff(tree.child) >= 0).all()
    for n in range(len(tree.first)):
        members = tree.points[tree.first[n]:tree.last[n]]
        assert np.linalg.norm(members - tree.centre[n], axis=1).max() <= tree.radius[n]
