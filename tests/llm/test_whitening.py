"""Whitening against the decomposition of the whole covariance, on vectors made for the tests."""

import numpy as np
import pytest

from cellcast.llm.whitening import complete_vectors, count_above, eigenpairs, fit_whitening, slices, whiten


@pytest.mark.parametrize("values", [
    np.linspace(1, 1.001, 40), 10.0 ** -np.arange(30), np.repeat([3.0, 1.0, 0.5, 0.0], 10), np.ones(1), np.zeros(3),
], ids=["crowded", "falling", "repeated", "single", "none"])
def test_slices_hold_all_of_the_largest_components(values):
    size = len(values)
    turned, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found = [eigenpairs(matrix, *s) for s in slices(matrix, 25)]
    largest = np.sort(np.concatenate([f[0] for f in found] or [[]]))[::-1][:25]
    positive = np.sort(values[values > 1e-12])[::-1][:25]
    assert np.allclose(largest[:len(positive)], positive, rtol=1e-9, atol=1e-14)
    for value, vectors in found:
        assert np.allclose(matrix @ vectors, vectors * value, atol=1e-11)
    assert count_above(matrix, 0.75) == (values > 0.75).sum()


@pytest.mark.parametrize("kind, shift", [("array<double>", 0), ("array<long>", 1_000_000)])
def test_whitened_vectors_equal_a_full_decomposition(spark, kind, shift):
    rng = np.random.default_rng(4)
    data = np.round(rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) * 20) + shift
    rows = [(i, v.tolist() if kind == "array<double>" else [int(x) for x in v], "x") for i, v in enumerate(data)]
    table = complete_vectors(spark.createDataFrame(rows, f"id long, vector {kind}, component string"))
    model = fit_whitening(table, 5)
    found = np.zeros((500, 5))
    for r in whiten(table, model).collect():
        found[r.id, r.component - 1] = r.whitened
    values, vectors = np.linalg.eigh(np.cov(data.T, bias=True))
    expected = (data - data.mean(axis=0)) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(np.cov(found.T, bias=True), np.eye(5), atol=1e-10)
    assert np.isclose(model.total, values.sum())


def test_odd_vectors(spark):
    odd = [(1, [1.0, 2.0]), (2, [3.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("-inf"), 1.0]), (7, []), (7, [1.0, 2.0])]
    rows = complete_vectors(spark.createDataFrame(odd, "id long, vector array<double>"))
    assert sorted((r.id, r.vector) for r in rows.collect()) == [(1, [1.0, 2.0]), (2, [3.0, 0.0]), (7, [0.0, 0.0]), (7, [1.0, 2.0])]
    assert whiten(rows, fit_whitening(rows)).count() == 4 * 2
    for few in ("id = 3", "id = 1", "id = 7 and size(vector) = 0"):
        some = complete_vectors(spark.createDataFrame(odd, "id long, vector array<double>").where(few))
        assert whiten(some, fit_whitening(some)).collect() == []
