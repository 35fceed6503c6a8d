import numpy as np
import pytest

from pricecast.llm.eigenpairs import leading_eigenpairs, minres
from pricecast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("variance", [np.linspace(9, 1, 120), 1 / np.arange(1, 121), np.r_[np.full(5, 7.0), np.ones(115)], np.zeros(120)])
def test_eigenpairs_equal_a_dense_solver(variance):
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(120, 120)))[0]
    matrix = (q * variance) @ q.T
    values, vectors = leading_eigenpairs(lambda t: matrix @ t, 120, 10)
    assert np.allclose(values, variance[:10], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(10), atol=1e-13)


def test_minres_solves_indefinite_systems_side_by_side():
    matrix = np.diag([-3.0, -1.0, 2.0, 5.0])
    b = np.array([[1.0, 0.0], [2.0, 1.0], [3.0, 0.0], [4.0, 0.0]])
    assert np.allclose(minres(lambda x: matrix @ x, b, 4), np.linalg.solve(matrix, b))


def test_whitened_vectors_equal_a_dense_computation(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0.2] + 4).astype(np.float32)
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*good, good[0]])] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), count=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.vstack([good, good[:1]]).astype(float)).astype(int) + 1_000_000
    scaled = x * len(x) - x.sum(0)
    centred = scaled / len(x)
    value, axis = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axis[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert (got["deviation"].to_numpy().reshape(-1, 4) == (scaled**2).sum(1)[:, None]).all()
    assert np.allclose(got["explained"][:4], (value / value.sum())[::-1][:4])
    assert got["identity_error"].max() < 1e-10 and set(got["n"]) == {301}


def test_components_without_variance_have_no_rows(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 0) for i in range(20)], SCHEMA)
    assert {r["component"] for r in whiten(line).collect()} == {1}
    assert whiten(spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(3)], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
