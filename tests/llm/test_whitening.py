"""Whitening against numpy's eigenvalues, on made-up vectors."""

import numpy as np
import pytest

from cartwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, length int, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_projections_have_unit_variance_over_distinct_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) + 5).astype(np.float32)
    good[200:] = good[7]
    odd = [None, [], [1.0, None] + [0.0] * 8, [float("nan")] * 10, [float("inf")] + [0.0] * 9, [1.0, 2.0]]
    found = whitening.whiten(table(spark, good.tolist() + odd), components=4).toPandas().sort_values(["vec_id", "component"])
    grid = np.floor(64 * good.astype(float)).astype(np.int64)
    fitted = np.unique(grid, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1][:, :4]
    assert list(found["vec_id"]) == [i for i in range(300) for _ in range(4)] and set(found["n"]) == {n}
    expected = (grid - sums / n) @ vectors / np.sqrt(values[:4])
    projected = found["whitened"].to_numpy().reshape(-1, 4)
    sign = np.sign(expected[0] * projected[0])
    assert projected == pytest.approx(expected * sign, abs=1e-9)
    assert found["explained"].to_numpy()[:4] == pytest.approx(values[:4] / values.sum())
    assert (found["deviation"].to_numpy()[::4] == ((n * grid - sums) ** 2).sum(axis=1)).all()
    assert found["identity_error"].max() < 1e-10


def test_small_eigenvalues_keep_their_digits():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    wanted = 10.0 ** -np.arange(9)
    components, values = whitening.principal_components(basis * wanted @ basis.T)
    assert values == pytest.approx(wanted, rel=1e-6)
    assert np.abs(components.T @ components - np.eye(9)).max() < 1e-12


def test_directions_without_variance_are_left_out(spark):
    flat = whitening.whiten(table(spark, [[1.0, 2.0, 5.0], [3.0, 6.0, 5.0], [2.0, 4.0, 5.0]])).toPandas()
    assert len(flat) == 3 and flat["explained"].to_numpy() == pytest.approx([1, 1, 1])
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(table(spark, [None])).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
