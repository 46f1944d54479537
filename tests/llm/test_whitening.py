"""Whitening against numpy's own eigenvectors, and on vectors that vary in few directions or none."""

from __future__ import annotations

import numpy as np
import pytest

from skyledger.llm import jobs, whitening


def plain(vectors: np.ndarray):
    steps = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = steps - steps.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(steps))
    far = ((len(steps) * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    return values[::-1], centred @ directions[:, ::-1], far


def frame(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>")


def test_equals_plain_eigenvectors(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(700, 9)) @ chance.normal(size=(9, 9)) + 50
    vectors[:, 8] = vectors[:, 7] + 0.05 * vectors[:, 8]  # nearly dependent
    # Made-up vectors that don't take part.
    odd = [None, [], [1.0] * 8 + [None], [1.0] * 8 + [float("nan")], [float("inf")] + [1.0] * 8, [1.0, 2.0], [1e300] * 9]
    rows, size = whitening.usable(frame(spark, [*vectors, *odd]).repartition(5))
    model = whitening.fit(rows, size, 6)
    values, projected, far = plain(vectors)
    assert (size, model.count) == (9, 700)
    np.testing.assert_allclose(model.explained, values[:6] / values.sum(), rtol=1e-9)
    got = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert sorted(got) == list(range(700)) and all(int(got[i].deviation) == far[i] for i in got)
    white = np.array([got[i].whitened for i in range(700)])
    expected = projected[:, :6] / np.sqrt(values[:6])
    signs = np.sign((white * expected).sum(axis=0))
    np.testing.assert_allclose(white, expected * signs, atol=1e-8)
    assert whitening.identity_error(rows, model) < 1e-8


@pytest.mark.parametrize("vectors, kept", [
    ([[1, 2, 3]] * 4, 0), ([[1, 2, 3]], 0), ([[1, 2, 3], [4, 2, 3]], 1), ([[0, 0, 0], [1, 1, 5], [2, 2, 1], [3, 3, 9]], 2)])
def test_directions_without_variance_are_left_out(spark, vectors, kept):
    rows, size = whitening.usable(frame(spark, vectors))
    model = whitening.fit(rows, size)
    assert len(model.variances) == kept and whitening.identity_error(rows, model) < 1e-8
    assert [len(r.whitened) for r in whitening.whiten(rows, model).collect()] == [kept] * len(vectors)


def test_no_vectors(spark):
    rows, size = whitening.usable(frame(spark, [None, []]))
    assert size == 0 and whitening.fit(rows, size) is None


def test_large_numbers_stay_exact(spark):
    vectors = [[1e12, 0.0], [-1e12, 3.0], [5e11, 7.0]]
    rows, size = whitening.usable(frame(spark, vectors))
    steps = [[int(np.floor(64 * x)) + 1_000_000 for x in v] for v in vectors]
    sums = [sum(x) for x in zip(*steps)]
    expected = {i: sum((3 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(steps)}
    assert {r.vec_id: int(r.deviation) for r in whitening.whiten(rows, whitening.fit(rows, size)).collect()} == expected


def test_every_vector_and_component_has_a_row(spark, sf_small):
    found = jobs.whitened_vectors(spark, sf_small)
    count = found.select("vec_id").distinct().count()
    assert found.count() == count * min(32, found.agg({"component": "max"}).first()[0]) and count == found.first().n
