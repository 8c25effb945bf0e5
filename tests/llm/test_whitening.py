"""Whitening against numpy's own eigendecomposition, on small made-up vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm.whitening import add_direction, add_rows, fit_whitening, identity_error, usable_vectors, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def test_updates_match_direct_eigenvalues():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(60, 12)) * 10.0 ** -np.arange(12)
    rows[:, 5] = rows[:, 4]                      # a direction without variance
    rows[20:40] = rows[20]                       # repeated rows
    rows[50] = 0
    for add in (lambda v, b: add_rows(v, b, rows), lambda v, b: add_rows(*add_rows(v, b, rows[:5]), rows[5:])):
        values, basis = add(np.zeros(12), np.eye(12))
        assert np.allclose(basis @ np.diag(values) @ basis.T, rows.T @ rows, atol=1e-11)
        assert np.allclose(basis.T @ basis, np.eye(12), atol=1e-12)
        assert np.allclose(values, np.linalg.eigvalsh(rows.T @ rows), atol=1e-11)


def test_update_of_equal_eigenvalues():
    values, basis = add_direction(np.ones(4), np.eye(4), np.array([1.0, 2, 2, 0]))
    assert values == pytest.approx([1, 1, 1, 10])
    assert np.abs(basis[:, 3]) == pytest.approx([1 / 3, 2 / 3, 2 / 3, 0])


def test_whitened_vectors_match_direct_ones(spark):
    rng = np.random.default_rng(4)
    points = 1e6 + rng.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, 2.0], "x"), (903, [float("nan")] * 6, "x"),
           (904, [float("-inf")] + [0.0] * 5, "x"), (905, [None] + [0.0] * 5, "x")]
    vectors = usable_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(20))
    model = fit_whitening(vectors, components=4)
    got = {r.vec_id: r.whitened for r in whiten(vectors, model).collect()}
    centred = points - points.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    want = np.abs(centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert sorted(got) == list(range(300))
    assert np.abs([got[i] for i in range(300)]) == pytest.approx(want, abs=1e-6)
    assert model.variances / model.variance == pytest.approx(values[::-1][:4] / values.sum())
    assert identity_error(vectors, model) < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], "")], SCHEMA)
    model = fit_whitening(same)
    assert [r.whitened for r in whiten(same, model).collect()] == [[], []] and identity_error(same, model) == 0
    assert fit_whitening(usable_vectors(same.limit(0))) is None
