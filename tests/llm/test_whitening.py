"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from tiercast.llm.whitening import fit_whitening, identity_error, whole_numbers, with_whitened


def table(spark, points):
    return spark.createDataFrame([(i, [int(x) for x in p], "kept") for i, p in enumerate(points)], "vec_id long, vector array<long>, WHITENED string")


def cases():
    pick = np.random.default_rng(5)
    noise = pick.normal(size=(700, 12)) * 900
    yield "flat spectrum", noise + 100_000
    yield "falling spectrum", noise * 0.6 ** np.arange(12) + 100_000
    yield "three directions only", noise[:, :3].round() @ pick.integers(-9, 10, size=(3, 12))
    yield "fewer rows than directions", noise[:5]


@pytest.mark.parametrize("name, points", list(cases()), ids=lambda c: c if isinstance(c, str) else "")
def test_components_are_those_of_the_covariance(spark, name, points):
    points = np.floor(points)
    rows = table(spark, points)
    model = fit_whitening(rows, components=8)
    values, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    values, axes = values[::-1], axes.T[::-1]
    count = min(8, (values > values[0] * 1e-9).sum())
    assert (model.rows, model.sums) == (len(points), points.sum(axis=0).astype(int).tolist())
    assert len(model.components) == count
    np.testing.assert_allclose(model.explained, values[:count] / values.sum(), rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * axes[:count]).sum(axis=1)), 1, rtol=1e-9)
    white = with_whitened(rows, model)
    assert white.columns == ["vec_id", "vector", "whitened"]
    assert identity_error(white) < 1e-8


def test_equal_variances_are_all_found(spark):
    points = np.concatenate([np.eye(6), -np.eye(6)]) * [9, 9, 9, 9, 2, 1]
    model = fit_whitening(table(spark, points), components=4)
    np.testing.assert_allclose(model.variances, [162 / 12] * 4)
    np.testing.assert_allclose(model.components[:, 4:], 0, atol=1e-9)


def test_rows_that_take_no_part(spark):
    rows = [(1, [1.5, -0.25]), (2, None), (3, [float("nan"), 0.0]), (4, [None, 1.0]), (5, [1e30, 0.0]), (6, [1.0]), (7, [1.5, -0.25])]
    whole = whole_numbers(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v", 2, 10)
    assert sorted((r.vec_id, r.v) for r in whole.collect()) == [(1, [13, 9]), (7, [13, 9])]
    alike = fit_whitening(whole, "v")
    assert len(alike.components) == 0
    assert with_whitened(whole, alike, "v").first().whitened == []
    assert fit_whitening(whole.limit(0), "v") is None
