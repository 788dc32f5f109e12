"""Whitening against the eigenvectors of the whole covariance. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shelfsync.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component int"


def compare(spark, rows: list[tuple]) -> None:
    found = whitening.whitening_report(spark.createDataFrame(rows, SCHEMA)).collect()
    whole = [(i, v) for i, v, *_ in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in whole], np.float32).astype(float)) + 1_000_000
    n, size = x.shape
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(32, size)
    z = np.abs(centred @ vectors[:, :k] / np.sqrt(values[:k]))
    deviations = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    wanted = sorted((i, j + 1, n, d, z[r, j], values[j] / values.sum()) for r, ((i, _), d) in enumerate(zip(whole, deviations)) for j in range(k))
    got = sorted((r["vec_id"], r["component"], r["n"], r["deviation"], abs(r["whitened"]), r["explained"]) for r in found)
    assert [g[:4] for g in got] == [w[:4] for w in wanted]
    np.testing.assert_allclose([g[4:] for g in got], [w[4:] for w in wanted], atol=1e-8)
    assert {r["identity_error"] for r in found}.pop() < 1e-9


@pytest.mark.parametrize("size", [3, 70])
def test_components_of_odd_rows(spark, size):
    rng = np.random.default_rng(size)
    spread = np.concatenate([[30.0, 9.0], np.linspace(1.2, 0.8, size)])[:size]
    rows = [(i, (rng.standard_normal(size) * spread).tolist(), 0, 1) for i in range(300)]
    gaps = [(900, None, 0, 1), (901, [], 0, 1), (902, [None] * size, 0, 1), (903, [float("nan")] * size, 0, 1), (904, [float("inf")] * size, 0, 1)]
    compare(spark, [*rows, rows[-1], *gaps])


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, 0, 1)], [(1, [0.5, 0.5], 0, 1)] * 3):
        assert whitening.whitening_report(spark.createDataFrame(rows, SCHEMA)).count() == 0
    # One direction only, and a vector of another length, which is left out.
    flat = whitening.whitening_report(spark.createDataFrame([(i, [float(i), 2.0 * i], 0, 1) for i in range(9)] + [(99, [1.0], 0, 1)], SCHEMA)).collect()
    assert [(r["vec_id"], r["component"]) for r in sorted(flat)] == [(i, 1) for i in range(9)]


def test_few_passes_over_the_data():
    """A nearly flat spectrum below some large values: each wanted direction to double precision in few passes."""
    rng = np.random.default_rng(2)
    values = np.concatenate([[400.0, 130.0], np.linspace(69, 47, 198)])
    basis = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    passes = []

    def multiply(block):
        passes.append(block.shape)
        return basis @ (values[:, None] * (basis.T @ block))

    found, directions = whitening.leading_eigenvectors(multiply, 200, 32)
    np.testing.assert_allclose(found, values[:32], rtol=1e-12)
    np.testing.assert_allclose(np.abs(directions.T @ basis[:, :32]), np.eye(32), atol=1e-10)
    assert len(passes) < 120
