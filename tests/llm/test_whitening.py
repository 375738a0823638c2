"""Whitening against a plain eigendecomposition. All vectors are made up."""

import numpy as np
import pytest
from emberline.llm import whitening


@pytest.fixture(scope="module")
def vectors(spark):
    def make(rows):
        return spark.createDataFrame([(i, None if r is None else [int(x) for x in r], "x") for i, r in enumerate(rows)],
                                     "vec_id long, vector array<long>, whitened string")

    return make


def mixed(seed, count, dimensions, rank):
    rng = np.random.default_rng(seed)
    return np.rint(rng.normal(size=(count, rank)) @ rng.normal(size=(rank, dimensions)) * 300 + 100_000).astype(int)


@pytest.mark.parametrize("dimensions, rank", [(12, 12), (9, 9), (2, 2), (1, 1)])
def test_components_match_a_plain_eigendecomposition(vectors, dimensions, rank):
    x = mixed(dimensions, 200, dimensions, rank)
    table = vectors([*x, None, [], [5] * (dimensions + 1)]).repartition(5)
    model = whitening.fit_whitening(table, "vector", components=5)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    np.testing.assert_allclose(model.variances, values, rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * directions).sum(axis=0)), 1, rtol=1e-9)
    assert model.total_variance == pytest.approx(np.trace(centred.T @ centred) / len(x), rel=1e-12)
    found = model.transform(table, "vector")
    assert found.columns == ["vec_id", "vector", "whitened", "deviation"]
    rows = found.orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == list(range(len(x)))
    total = x.sum(axis=0)
    assert [int(r.deviation) for r in rows] == [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, total)) for v in x]
    np.testing.assert_allclose(np.abs([r.whitened for r in rows]), np.abs(centred @ directions / np.sqrt(values)), atol=1e-7)
    assert whitening.identity_error(found, "whitened", len(values)) < 1e-9


def test_fits_do_not_depend_on_partitions(vectors):
    table = vectors(mixed(3, 300, 6, 6))
    a, b = (whitening.fit_whitening(table.repartition(n), "vector") for n in (1, 7))
    assert np.array_equal(a.components, b.components) and np.array_equal(a.variances, b.variances)


def test_flat_directions_give_no_component(vectors):
    x = np.concatenate([np.repeat(mixed(1, 50, 1, 1), 3, axis=1), np.full((50, 1), 7)], axis=1)
    model = whitening.fit_whitening(vectors(x), "vector")
    assert len(model.variances) == 1
    np.testing.assert_allclose(np.abs(model.components[:, 0]), [3 ** -0.5] * 3 + [0], atol=1e-12)
    for rows in ([[4, 4], [4, 4]], [[1, 2]], [], [None]):
        table = vectors(rows)
        model = whitening.fit_whitening(table, "vector")
        assert not len(model.variances)
        assert [(r.whitened, int(r.deviation)) for r in model.transform(table, "vector").collect()] == [
            ([], 0) for r in rows if r]
        assert whitening.identity_error(table, "vector", 0) is None


def test_fixed_point_drops_unusable_vectors(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, float("-inf")]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = whitening.fixed_point(table, "vector", 1024).select("vec_id", "vector").collect()
    assert {r.vec_id: r.vector for r in found} == {1: [512, -1], 6: []}
