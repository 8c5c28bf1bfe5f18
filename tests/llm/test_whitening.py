"""Whitening equals a dense eigendecomposition; its updates equal those of a whole matrix."""

import math

import numpy as np
import pytest

from streamwright.llm import whitening


@pytest.mark.parametrize("case", ["random", "equal values", "zero matrix", "one direction", "close values", "tiny vector"])
def test_one_update(case):
    draw = np.random.default_rng(4)
    width = 12
    base = np.linalg.qr(draw.normal(size=(width, width)))[0]
    values = np.sort({"equal values": np.repeat([1.0, 2.0, 2.0], 4), "zero matrix": np.zeros(width),
                      "close values": 1 + np.arange(width) * 1e-13}.get(case, draw.exponential(size=width)))
    vector = {"one direction": base[:, 3] * 2, "tiny vector": draw.normal(size=width) * 1e-9}.get(case, draw.normal(size=width))
    expected = base * values @ base.T + np.outer(vector, vector)
    new, directions = whitening.add_product(values, base, vector)
    assert np.allclose(directions.T @ directions, np.eye(width), atol=1e-12)
    assert np.allclose(directions * new @ directions.T, expected, atol=1e-12) and (np.diff(new) >= 0).all()


def vectors(rows, width=6, seed=1):
    draw = np.random.default_rng(seed)
    made = draw.normal(size=(rows, width)) * np.arange(width, 0, -1) + 3
    return [*made.tolist(), *made[:rows // 3].tolist()]


def check(rows, given):
    """Compare with numpy on the vectors that count."""
    whole = {i: [math.floor(256 * c) for c in v] for i, v in given.items()}
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in given for c in range(1, 5)} and len(rows) == 4 * len(given)
    sign = {}
    for r in rows:
        x, c = whole[r.vec_id], r.component - 1
        expected = float((np.array(x) - sums / n) @ directions[:, c] / math.sqrt(values[c]))
        if abs(expected) > 1e-3:
            assert sign.setdefault(c, np.sign(expected * r.whitened)) == np.sign(expected * r.whitened)
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert r.n == n and int(r.deviation) == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        assert abs(r.explained - values[c] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_equals_a_dense_decomposition(spark):
    given = dict(enumerate(vectors(700)))
    odd = [(None,), ([],), ([1.0, None, 0.0, 0.0, 0.0, 0.0],), ([1.0, math.nan, 0.0, 0.0, 0.0, 0.0],), ([math.inf] * 6,), ([1.0, 2.0],)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in given.items()] + [(5000 + i, v, 1, "x") for i, (v,) in enumerate(odd)],
                                  "vec_id long, embedding array<double>, n int, component string").repartition(40)
    check(whitening.whiten(table).collect(), given)


def test_exact_beyond_64_bits(spark):
    given = {i: [c * 1e7 for c in v] for i, v in enumerate(vectors(60))}
    check(whitening.whiten(spark.createDataFrame(list(given.items()), "vec_id long, embedding array<double>")).collect(), given)


def test_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(same).collect() == [] and whitening.whiten(same.limit(0)).collect() == []
    line = spark.createDataFrame([(None, [1.0, 2.0]), (2, [2.0, 4.0])], "vec_id long, embedding array<float>")
    assert sorted(abs(round(r.whitened, 9)) for r in whitening.whiten(line).collect()) == [1.0, 1.0]
