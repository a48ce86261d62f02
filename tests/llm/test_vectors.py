"""Operators on vectors against brute-force versions. All vectors are made up."""

import numpy as np
import pytest

from shoplens.llm import near_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, node string, vector string, links string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA)


def clustered(seed, dims, spread, sizes):
    r = np.random.default_rng(seed)
    return np.concatenate([r.normal(size=dims) + spread * r.normal(size=(n, dims)) for n in sizes]).astype(np.float32)


@pytest.mark.parametrize("dims,tile", [(64, 4096), (64, 16), (5, 8), (24, 16)])
def test_near_vectors_equal_all_pairs(spark, dims, tile):
    points = clustered(dims, dims, 0.1, [60, 20, 5, 1, 1, 1] + [1] * 60)
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)] + [(1000 + i, points[0].tolist(), 0) for i in range(30)] + [(2000, (3 * points[1]).tolist(), 1)]
    rows += [(3000, None, 0), (3001, [0.0] * dims, 0), (3002, [float("nan")] * dims, 0), (3003, [None] * dims, 0), (3004, points[0].tolist(), None), (3005, [], 0), (3006, [1.0], 0)]
    usable = {i: (np.array(v, np.float64), k) for i, v, k in rows if i < 3000}
    ids = list(usable)
    unit = np.array([v / np.linalg.norm(v) for v, _ in usable.values()])
    label = np.array([k for _, k in usable.values()])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    root = {i: i for i in ids}
    for _ in range(10):
        for a, b in zip(*np.nonzero(near)):
            root[ids[a]] = root[ids[b]] = min(root[ids[a]], root[ids[b]])
    expected = {i: (int(near[k].sum()) - 1, root[i], root[i] == i) for k, i in enumerate(ids)} | {i: (0, i, True) for i in range(3000, 3007)}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(frame(spark, rows), 0.98, tile).collect()}
    assert found == expected and max(n for n, _, _ in expected.values()) > 20


def test_near_vectors_of_an_empty_table_and_rows_without_id(spark):
    assert near_vectors.near_vectors(frame(spark, [])).count() == 0
    rows = [(None, [1.0, 2.0], 1), (None, [1.0, 2.0], 1), (None, None, None)]
    assert sorted((r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(frame(spark, rows)).collect()) == [(0, None, True), (1, None, True), (1, None, True)]


@pytest.mark.parametrize("matrix", [np.random.default_rng(1).normal(size=(300, 40)), np.kron(np.eye(6), np.arange(9.0).reshape(3, 3)), np.eye(7), np.zeros((4, 3)),
                                    np.random.default_rng(2).normal(size=(50, 3)) @ np.random.default_rng(3).normal(size=(3, 9))], ids=["random", "repeated", "identity", "zero", "low rank"])
def test_principal_directions_equal_the_singular_value_decomposition(matrix):
    values, directions = whitening.principal_directions(np.linalg.qr(matrix, mode="r"))
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(values[:len(expected)], expected, rtol=1e-12, atol=1e-12 * expected.max())
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix.T @ matrix @ directions, directions * values, atol=1e-11 * max(1, values[0]))


def test_whitening_equals_the_covariance_matrix(spark):
    r = np.random.default_rng(4)
    points = (r.normal(size=(200, 12)) * np.linspace(0.5, 0.1, 12)).astype(np.float32)
    points[:, 5] = 0.25  # no variance
    odd = [(900, None, 1), (901, [float("nan")] * 12, 1), (902, [None] * 12, 1), (903, [float("inf")] * 12, 1), (904, [], 1), (905, [1.0], 1)]
    table = frame(spark, [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(3, points[3].tolist(), 1)] + odd).repartition(5)
    x = np.floor(64 * np.concatenate([points, points[3:4]]).astype(float)).astype(np.int64) + 1_000_000
    n, off = len(x), len(x) * x - x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    rows = whitening.whiten(table).collect()
    assert len(rows) == n * 11 and {r.component for r in rows} == set(range(1, 12)) and max(r.identity_error for r in rows) < 1e-9
    for k in range(1, 12):
        mine = sorted(((r.vec_id, r.whitened) for r in rows if r.component == k))
        assert all(r.explained == pytest.approx(values[-k] / values.sum(), rel=1e-9) for r in rows if r.component == k)
        white = (off / n) @ vectors[:, -k] / np.sqrt(values[-k])
        want = np.concatenate([white[:4], white[-1:], white[4:-1]])
        got = np.array([w for _, w in mine])
        assert np.allclose(got, want * np.sign(got[0] * want[0]), atol=1e-8)
    assert {(r.vec_id, r.deviation, r.n) for r in rows} == {(i, int((off[i] ** 2).sum()), n) for i in range(200)}


def test_whitening_without_usable_vectors(spark):
    assert whitening.whiten(frame(spark, [])).count() == whitening.whiten(frame(spark, [(1, None, 1)])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [1.0, 2.0], 1)] * 3)).count() == 0
