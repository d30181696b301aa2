"""Whitening against a direct eigendecomposition, on small vectors made up for the tests."""

import numpy as np

from parkflow.llm import whitening


def test_vectors_equal_a_direct_calculation(spark):
    draw = np.random.default_rng(1)
    x = draw.standard_normal((300, 9)) * np.arange(1, 10)
    odd = [None, [], [None] + [1.0] * 8, [float("inf")] * 9, [1.0, 2.0], [3.0, 5.0], [float("nan"), 1.0], [7.0]]
    rows = [(i, v, 0) for i, v in enumerate([*x.tolist(), *x[:50].tolist(), *odd])]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).toPandas()
    steps = np.floor(256 * x).astype(int)
    sums, centred = steps.sum(axis=0), steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    for k in range(1, 5):
        part = got[(got.component == k) & (got.vec_id < 350)].sort_values("vec_id")
        expected = np.concatenate([centred, centred[:50]]) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.abs(np.abs(part.whitened) - np.abs(expected)).max() < 1e-9 and np.abs(part.explained - values[-k] / values.sum()).max() < 1e-12
        assert abs(abs(part.whitened @ expected) - expected @ expected) < 1e-6
        assert part.deviation.tolist() == [int(((300 * v - sums) ** 2).sum()) for v in [*steps, *steps[:50]]]
    assert (got[got.vec_id < 350].n == 300).all() and got.identity_error.max() < 1e-9
    assert sorted(got[got.vec_id >= 350].vec_id) == [354, 355]  # two vectors span one component; a single one has no variance


def test_close_and_equal_eigenvalues_are_told_apart():
    draw = np.random.default_rng(2)
    basis = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    values = np.concatenate([[9.0, 9.0 - 1e-9, 9.0 - 2e-9, 5.0, 5.0], np.linspace(1, 2, 35)])
    matrix = (basis * values) @ basis.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = whitening.principal_components(matrix)
    assert np.allclose(got, np.sort(values)[::-1], atol=1e-13, rtol=0)
    assert np.abs(vectors @ vectors.T - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ vectors.T - vectors.T * got).max() < 1e-13


def test_large_components_and_empty_tables(spark):
    rows = [(1, [1e15, 0.0]), (2, [-1e15, 1.0]), (3, [1e300, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.deviation) for r in whitening.whitened_vectors(table).collect()) == [(1, None), (2, None)]
    assert whitening.whitened_vectors(table.limit(0)).isEmpty()
