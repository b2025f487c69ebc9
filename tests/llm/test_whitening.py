import numpy as np
import pytest

from stationwise.llm.whitening import fit_whitening, identity_error, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, whitened string, length int, cells int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "w", 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def exact(x, components):
    x = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(x.T @ x / len(x))
    return values[::-1][:components], vectors[:, ::-1][:, :components]


@pytest.mark.parametrize("components, dims", [(3, 20), (8, 8), (30, 12)])
def test_components_equal_those_of_the_covariance(spark, components, dims):
    r = np.random.default_rng(dims)
    x = r.standard_normal((400, dims)) @ r.standard_normal((dims, dims)) + 1000
    rows = table(spark, x)
    fit, blocks = fit_whitening(rows, components=components)
    values, vectors = exact(x, components)
    np.testing.assert_allclose(fit.variances, values, rtol=1e-9)
    np.testing.assert_allclose(np.abs((fit.directions * vectors).sum(axis=0)), 1, atol=1e-12)
    np.testing.assert_allclose(fit.variance, x.var(axis=0).sum(), rtol=1e-12)
    assert identity_error(blocks, fit) < 1e-9
    white = np.array([row.whitened for row in whiten(rows, fit).orderBy("vec_id").collect()])
    np.testing.assert_allclose(white.T @ white / len(x), np.eye(white.shape[1]), atol=1e-9)


def test_directions_without_spread_are_no_components(spark):
    r = np.random.default_rng(1)
    x = np.zeros((50, 6))
    x[:, 1], x[:, 4] = r.standard_normal(50), r.standard_normal(50)
    x[:, 2] = x[:, 1] * 2
    fit, blocks = fit_whitening(table(spark, x), components=5)
    np.testing.assert_allclose(fit.variances, exact(x, 2)[0], rtol=1e-9)
    assert identity_error(blocks, fit) < 1e-9


def test_equal_variances(spark):
    x = np.vstack([np.eye(5), -np.eye(5)]) * 3
    fit, blocks = fit_whitening(table(spark, x), components=5)
    np.testing.assert_allclose(fit.variances, [1.8] * 5)
    assert identity_error(blocks, fit) < 1e-12


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = table(spark, [[1, 2], None, [None, 1], [nan, 1], [1, -inf], [], [1, 2, 3], [4, 1], [1, 2]])
    whole = whole_vectors(rows)
    assert sorted(row.vec_id for row in whole.collect()) == [0, 7, 8]
    fit, _ = fit_whitening(whole)
    assert (fit.rows, fit.sums, len(fit.variances)) == (3, [6.0, 5.0], 1)
    assert fit_whitening(whole_vectors(rows.limit(0))) == (None, None)
    assert len(fit_whitening(whole.where("vec_id = 0"))[0].variances) == 0
