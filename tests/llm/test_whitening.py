"""Whitening against numpy. Vectors are made up for the tests."""

import numpy as np
import pytest

from duesight.llm import whitening
from duesight.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def check(spark, rows, size):
    """Compares the result with the whole computation in memory; returns the rows found."""
    used = [(i, tuple(int(np.floor(256 * float(np.float32(c)))) for c in v)) for i, v, _ in rows if v and len(v) == size and all(c is not None and np.isfinite(c) for c in v)]
    fit = np.array(sorted({x for _, x in used}))
    n, sums = len(fit), fit.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov(fit, rowvar=False, bias=True).reshape(size, size))
    variance, directions = variance[::-1], directions[:, ::-1]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i, _ in used for c in range(1, min(size, 4) + 1))
    vectors = dict(used)
    signs = {}
    for r in found:
        x, c = np.array(vectors[r.vec_id]), r.component - 1
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert r.explained == pytest.approx(variance[c] / variance.sum(), rel=1e-9)
        expected = (x - sums / n) @ directions[:, c] / np.sqrt(variance[c])
        if abs(expected) > 1e-3:
            assert signs.setdefault(c, np.sign(expected * r.whitened)) * r.whitened == pytest.approx(expected, rel=1e-6)
        assert r.identity_error < 1e-9
    return found


def test_equals_numpy_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "_TASK_BLOCKS", 2)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 6)) * [5, 3, 2, 1, 0.5, 0.1]) @ rng.normal(size=(6, 6))
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)] + [(200 + i, rows0, None) for i, rows0 in enumerate([[float(c) for c in vectors[0]]] * 100)]
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    assert len(check(spark, rows + [(400 + i, v, "x") for i, v in enumerate(odd)], 6)) == 1200


def test_two_dimensions(spark):
    check(spark, [(1, [0.0, 1.0], "x"), (2, [1.0, 0.5], "x"), (3, [0.25, 0.0], "x")], 2)


def test_without_variance(spark):
    found = whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)).collect()
    assert [(r.whitened, r.explained, r.deviation, r.identity_error) for r in found] == [(None, 0.0, 0, 0.0)] * 4


def test_empty_table(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
