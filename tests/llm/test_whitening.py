"""Whitened components against numpy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from occuspark.llm import bidiagonal, whitening

SCHEMA = "vec_id bigint, embedding array<float>, steps string"


def compare(spark, rows, dims, components=16):
    found = whitening.whiten(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4)).toPandas()
    good = [(i, v) for i, v in rows if v and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    steps = np.floor(np.array([v for _, v in good], np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(steps, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    kept = int((values > 1e-9 * values[0]).sum())
    assert len(found) == len(good) * kept
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    white = (n * steps - total) / n @ axes[:, :kept] / np.sqrt(values[:kept])
    place = {i: k for k, (i, _) in enumerate(good)}
    for component, part in found.groupby("component"):
        rows_of = part["vec_id"].map(place)
        mine, other = part["whitened"].to_numpy(), white[rows_of, component - 1]
        assert np.allclose(mine, other, atol=1e-7) or np.allclose(mine, -other, atol=1e-7)
        assert np.allclose(part["explained"], values[component - 1] / (centred ** 2).sum() * n, rtol=1e-9)
        assert (part["deviation"].to_numpy() == ((n * steps - total) ** 2).sum(axis=1)[rows_of]).all()


def test_equals_eigenvectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 24)) * np.linspace(3, 0.5, 24)).astype(np.float32).tolist()
    odd = [None, [], [None] * 24, vectors[0][:-1] + [float("nan")], vectors[0][:-1] + [float("-inf")], vectors[0][:5]]
    compare(spark, list(enumerate(vectors + vectors[:150] + odd)), 24)


def test_fewer_vectors_than_dimensions(spark):
    vectors = np.random.default_rng(4).normal(size=(6, 20)).astype(np.float32).tolist()
    compare(spark, list(enumerate(vectors)), 20)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None, []]])
def test_nothing_varies(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_deviation_beyond_a_long_is_null():
    fit = whitening.Whitening(10 ** 9, np.array([0, 0]), np.ones(1), np.ones(1), np.ones((2, 1)))
    found = whitening.deviations(np.array([[1, 2], [10, 0]]), fit)
    assert found[0] == 5 * 10 ** 18 and found.isna().tolist() == [False, True]


@pytest.mark.parametrize("kind", ["plain", "equal", "clusters", "graded"])
def test_axes_of_repeated_and_small_values(kind):
    draw = np.random.default_rng(6)
    size = 30
    scale = {"plain": draw.random(size) + 0.1, "equal": np.ones(size), "clusters": draw.integers(1, 4, size).astype(float),
             "graded": 10.0 ** -draw.integers(0, 6, size)}[kind]
    turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
    rows = np.linalg.qr(draw.normal(size=(90, size)))[0] * scale @ turn
    values, axes = bidiagonal.principal_axes(np.linalg.qr(rows, mode="r"), 16)
    assert np.allclose(values, np.sort(scale ** 2)[::-1][:16], rtol=1e-8)
    assert np.allclose(axes.T @ axes, np.eye(16), atol=1e-8)
    assert np.allclose(rows.T @ (rows @ axes), axes * values, atol=1e-9 * values[0])
