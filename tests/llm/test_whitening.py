"""Whitening against a full eigendecomposition, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from wordtide.llm import whitening


def exact(values, components):
    centred = values - values.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(values))
    order = np.argsort(-variances)[:components]
    return variances[order], directions[:, order], variances.sum()


def components_of(x, wanted):
    return whitening.bidiagonal_components(lambda t: (x.T @ (x @ t), float(np.square(x @ t).sum())), x.shape[1], float(np.square(x).sum()), wanted)


@pytest.mark.parametrize("spread", [1.0, 0.9, 0.5])
def test_components_match_a_full_decomposition(spread):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 40)) * spread ** np.arange(40) @ np.linalg.qr(rng.normal(size=(40, 40)))[0]
    directions, values = components_of(x, 12)
    _, singular, right = np.linalg.svd(x, full_matrices=False)
    assert values == pytest.approx(singular[:12], rel=1e-9)
    assert np.abs(np.sum(directions * right[:12].T, axis=0)) == pytest.approx(np.ones(12), abs=1e-9)


def test_equal_and_missing_variances():
    same = np.vstack((np.eye(6), -np.eye(6)))  # all directions vary alike
    directions, values = components_of(same, 4)
    assert values == pytest.approx([math.sqrt(2)] * 4) and directions.T @ directions == pytest.approx(np.eye(4))
    flat = np.outer(np.arange(-5.0, 6), [1.0, 2, 0, 0])  # one direction varies
    directions, values = components_of(flat, 4)
    assert len(values) == 1 and np.abs(directions[:, 0]) == pytest.approx(np.array([1, 2, 0, 0]) / math.sqrt(5))
    assert len(components_of(np.zeros((3, 4)), 4)[1]) == 0


@pytest.mark.parametrize("kind", ["long", "double"])
def test_vectors_far_from_zero(spark, kind):
    rng = np.random.default_rng(2)
    values = np.rint(rng.normal(size=(900, 20)) * np.arange(5, 25)) + 1_000_000
    values[10] = values[20]
    odd = [None, [], [None] * 20, values[0].tolist()[:5]] + ([[math.nan] * 20, [math.inf] * 20] if kind == "double" else [])
    as_kind = int if kind == "long" else float
    rows = [(i, [as_kind(c) for c in v], "clash") for i, v in enumerate(values)]
    rows += [(1000 + i, v and [c if c is None or kind == "double" else int(c) for c in v], "clash") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, dims string").repartition(5)
    found = whitening.fit_whitening(vectors, 8)
    variances, directions, total = exact(values, 8)
    assert found.count == 900 and found.sums.tolist() == values.sum(axis=0).tolist()
    assert np.square(found.deviations) == pytest.approx(variances, rel=1e-10) and found.explained == pytest.approx(variances / total, rel=1e-10)
    assert found.identity_error < 1e-10
    got = {r.vec_id: r.whitened for r in whitening.whitened_vectors(vectors, found).collect()}
    assert sorted(got) == list(range(900))
    want = (values - values.mean(axis=0)) @ directions / np.sqrt(variances)
    white = np.array([got[i] for i in range(900)])
    assert white * np.sign(white[0]) == pytest.approx(want * np.sign(want[0]), abs=1e-7)


def test_nothing_to_learn(spark):
    shape = "vec_id long, embedding array<float>"
    assert whitening.fit_whitening(spark.createDataFrame([], shape)) is None
    assert whitening.fit_whitening(spark.createDataFrame([(1, None), (2, [])], shape)) is None
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], shape)
    found = whitening.fit_whitening(one)
    assert (found.count, len(found.deviations)) == (2, 0)
    assert [r.whitened for r in whitening.whitened_vectors(one, found).collect()] == [[], []]
