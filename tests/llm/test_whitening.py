"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from tariffscope.llm import whitening


def _spectrum(values):
    turn, _ = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values), len(values))))
    matrix = turn * values @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values", [[2.0], [3.0] * 5 + [1.0] * 5, 10.0 ** -np.arange(20), 1 + np.arange(64) / 6400, np.arange(100) ** 2.0 + 1]
)
def test_all_leading_components_are_found(values):
    matrix, values = _spectrum(values), np.sort(values)[::-1]
    cuts = whitening.intervals(matrix, 32, 1e-12 * values.sum())
    found = [whitening.components_within(matrix, *cut) for cut in cuts]
    own, columns = np.concatenate([f[0] for f in found]), np.hstack([f[1] for f in found])
    assert len(own) >= min(32, (values > 1e-12 * values.sum()).sum())
    assert own == pytest.approx(values[: len(own)], abs=1e-13 * values[0])
    assert np.abs(matrix @ columns - columns * own).max() < 1e-12 * values[0]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [[int(x) + 10**9 for x in draw.normal(size=6) * [900, 500, 300, 100, 50, 20]] for _ in range(300)]
    rows += [rows[0]] * 20
    bad = [None, [], [1, None]]
    frame = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows + bad)], "id long, vector array<long>, whitened string")
    model = whitening.fit_whitening(frame, 4)
    found = whitening.whiten(frame, model).orderBy("id").collect()
    whole, n = np.array(rows, object), len(rows)
    sums = whole.sum(axis=0)
    assert [r["deviation"] for r in found] == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    centred = ((n * whole - sums) / n).astype(float)
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ columns[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.abs([r["whitened"] for r in found]) == pytest.approx(np.abs(expected), abs=1e-9)
    assert whitening.identity_error(whitening.whiten(frame, model), n, 4) < 1e-9


def test_vectors_of_odd_shapes(spark):
    make = lambda rows: spark.createDataFrame([(r,) for r in rows], "vector array<long>")
    assert whitening.fit_whitening(make([None, []])) is None
    same = whitening.fit_whitening(make([[5, 5]] * 3))
    assert len(same.values) == 0
    assert [tuple(r)[1:] for r in whitening.whiten(make([[5, 5]]), same).collect()] == [(0, [])]
    # The shorter vector is padded, and one direction is without variance.
    padded = whitening.fit_whitening(make([[4], [0, 0], [4, 0]]))
    assert len(padded.values) == 1
    huge = make([[2**60], [-(2**60)]])
    model = whitening.fit_whitening(huge)
    assert [abs(r["whitened"][0]) for r in whitening.whiten(huge, model).collect()] == pytest.approx([1, 1])
    assert [r["deviation"] for r in whitening.whiten(huge, model).collect()] == [None, None]


def test_components_from_outside_an_interval_do_not_count():
    # Evenly spread values below a large one: what is left of the spare columns can take a value of any interval.
    values = np.r_[1000.0, np.linspace(50, 70, 63)]
    for seed in range(20):
        turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(64, 64)))
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        found = [whitening.components_within(matrix, *cut)[0] for cut in whitening.intervals(matrix, 32, 1e-9)]
        assert np.concatenate(found)[:32] == pytest.approx(np.sort(values)[::-1][:32])
