"""Whitening against numpy's eigenvectors of the same covariance."""

import numpy as np
import pytest

from spendweave.llm import whitening


@pytest.fixture(scope="module")
def embeddings(spark):
    def build(vectors):
        return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    return build


def plain(vectors, most):
    """Fit list, eigenvalues and eigenvectors by numpy."""
    x = np.unique([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for v in vectors], axis=0)
    values, turn = np.linalg.eigh(np.cov(x - 1_000_000.0, rowvar=False, bias=True))
    return x, values[::-1][:most], turn[:, ::-1][:, :most]


def test_matches_numpy(embeddings):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((600, 24)) @ rng.standard_normal((24, 24)) + 5).tolist()
    vectors += [vectors[0]] * 300  # one vector holds a third of the rows, but counts once in the fit
    rows = whitening.whole_vectors(embeddings(vectors))
    fitted = whitening.fit(rows)
    x, values, turn = plain(vectors, 16)
    assert fitted.n == len(x) and fitted.identity_error < 1e-10
    np.testing.assert_allclose(fitted.values, values, rtol=1e-11)
    np.testing.assert_allclose(np.abs((fitted.vectors * turn).sum(0)), 1, atol=1e-12)
    found = whitening.whiten(rows, fitted).where("vec_id IN (0, 5, 700)").orderBy("vec_id", "component").collect()
    assert len(found) == 3 * 16
    signs = np.sign((fitted.vectors * turn).sum(0))
    for r in found:
        row = [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in vectors[r.vec_id]]
        sums = x.sum(0).tolist()
        assert int(r.deviation) == sum((len(x) * a - s) ** 2 for a, s in zip(row, sums))
        k = r.component - 1
        exact = np.array([a - s / len(x) for a, s in zip(row, sums)]) @ turn[:, k] / np.sqrt(values[k]) * signs[k]
        assert r.whitened == pytest.approx(exact, abs=1e-8)
        assert r.explained == pytest.approx(values[k] / np.trace(np.cov(x, rowvar=False, bias=True)), rel=1e-9)


def test_close_and_equal_eigenvalues():
    """Restarts and repeated eigenvalues, on a matrix much larger than the subspace."""
    d, rng = 400, np.random.default_rng(5)
    turn, _ = np.linalg.qr(rng.standard_normal((d, d)))
    values = np.concatenate([[9, 9, 9, 8.999, 8.9], np.linspace(5, 0, d - 5)])
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda q: matrix @ q, d, 8, values.sum())
    np.testing.assert_allclose(found, values[:8], atol=1e-10)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-9)


def test_odd_rows(spark, embeddings):
    """Null vectors, null and non-finite entries and other lengths are left out; flat data has no components."""
    nan, inf = float("nan"), float("inf")
    odd = [None, [1.0, None], [nan, 1.0], [inf, 1.0], [1.0], [1e30, 0.0], [0.0, 1.0], [0.5, 2.0], [0.25, 2.5]]
    rows = whitening.whole_vectors(embeddings(odd).selectExpr("*", "1 AS x", "2 AS n", "'a' AS v"))
    assert sorted(r.vec_id for r in rows.collect()) == [5, 6, 7, 8]
    usual = rows.where("vec_id > 5")
    found = whitening.whiten(usual, whitening.fit(usual))
    assert found.count() == 6 and found.select("component").distinct().count() == 2
    for same in ([], [[1.0, 2.0]] * 3, [[]] * 2, [None]):
        flat = whitening.whole_vectors(embeddings(same) if same else
                                       spark.createDataFrame([], "vec_id long, embedding array<float>"))
        assert whitening.whiten(flat, whitening.fit(flat)).collect() == []
