"""Whitening against a direct eigendecomposition. All vectors are made up."""

import numpy as np
import pytest

from flowmatch.llm.whitening import bidiagonalise, whiten_vectors

RANDOM = np.random.default_rng(4)
TURNED = np.linalg.qr(RANDOM.normal(size=(7, 7)))[0]


@pytest.mark.parametrize("matrix", [
    RANDOM.normal(size=(200, 12)), RANDOM.normal(size=(3, 12)), np.repeat(RANDOM.normal(size=(40, 3)), 4, 1),
    np.diag([5.0, 5, 5, 1, 1, 1, 0.1]) @ TURNED, np.eye(9), np.zeros((4, 5)),
    RANDOM.normal(size=(300, 40)) * np.logspace(0, -5, 40)], ids=str)
def test_bidiagonalisation_finds_all_largest_singular_values(matrix):
    def product(t):
        return float((matrix @ t) @ (matrix @ t)), matrix.T @ (matrix @ t)

    values, axes = bidiagonalise(product, matrix.shape[1], 6)
    true = np.linalg.svd(matrix, compute_uv=False)
    true = true[true > 1e-9][:6]
    np.testing.assert_allclose(values, true, rtol=1e-10)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(np.linalg.norm(matrix @ axes, axis=0), values, rtol=1e-10)


def test_whitened_vectors_equal_a_direct_solution(spark):
    points = (RANDOM.normal(size=(400, 6)) * [4, 3, 2, 1, 0.5, 0]) @ np.linalg.qr(RANDOM.normal(size=(6, 6)))[0]
    points[100:250] = points[3]  # one very common vector
    rows = [(i, p.tolist(), 1, "x") for i, p in enumerate(points)] + [(5, points[5].tolist(), 1, "x"), (None, points[6].tolist(), 1, "x")]
    odd = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [None] * 6, 1, "x"), (903, [float("nan")] * 6, 1, "x"),
           (904, [float("inf")] * 6, 1, "x"), (905, [1.0, 2.0], 1, "x")]
    found = whiten_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, n int, whitened string"),
                           components=4).collect()
    alone = [r for r in found if r.vec_id == 905]
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in alone] == [(1, 0, [], 0.0)]
    found = sorted((r for r in found if r.vec_id != 905), key=lambda r: (r.vec_id is None, r.vec_id))
    assert [r.vec_id for r in found] == sorted(r[0] for r in rows[:-1]) + [None]
    whole = np.floor(64 * np.array([r[1] for r in sorted(rows, key=lambda r: (r[0] is None, r[0]))])).astype(int) + 1_000_000
    n, sums = len(whole), whole.sum(0)
    assert {r.n for r in found} == {n}
    assert [int(r.deviation) for r in found] == ((n * whole - sums) ** 2).sum(1).tolist()
    centred = (n * whole - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    np.testing.assert_allclose(found[0].explained, values[:4] / values.sum(), rtol=1e-10)
    np.testing.assert_allclose(np.abs([r.whitened for r in found]), np.abs(centred @ axes[:, :4] / np.sqrt(values[:4])), atol=1e-9)
    assert max(r.identity_error for r in found) < 1e-9


def test_large_deviations_stay_exact_and_empty_tables_give_nothing(spark):
    table = spark.createDataFrame([(1, [4e9, 0.0]), (2, [0.0, 0.0])], "vec_id bigint, embedding array<double>")
    assert {int(r.deviation) for r in whiten_vectors(table).collect()} == {(64 * 4 * 10**9) ** 2}
    assert whiten_vectors(table.limit(0)).count() == 0
