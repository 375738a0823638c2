"""Vocabulary vectors against plain counts, and plans that don't grow with the vocabulary."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from emberline.operators import models as M
from emberline.operators.vectors import SparseRows, Vocabulary, fit_vocabulary

ROWS = [(["b", "a", "b", None], {"a": 2, "x": 5}), ([], {}), (None, None), (["x"], {"b": None, "a": 1}), (["c", "a"], {"c": 7})]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], "id int, tags array<string>, counts map<string,int>")


def test_terms_and_counts_become_sparse_vectors(rows):
    terms = ["a", "b", "c"]
    vocabulary = Vocabulary(tuple(terms))
    for found in (rows, rows.repartition(3), rows.coalesce(1)):
        got = found.select("id", vocabulary.encode(F.col("tags")).alias("tags"),
                           vocabulary.encode(F.map_keys("counts"), F.map_values("counts")).alias("counts")).collect()
        for r in got:
            tags, counts = ROWS[r.id]
            assert r.tags.toArray().tolist() == [float(t in (tags or [])) for t in terms]
            assert r.counts.toArray().tolist() == [float((counts or {}).get(t) or 0) for t in terms]
            assert set(r.tags.indices) == {i for i, t in enumerate(terms) if t in (tags or [])}


def test_repeated_terms_add_up_and_an_empty_vocabulary_is_empty(spark):
    one = spark.createDataFrame([(["a", "a", "b"], [1.0, 2.0, 4.0])], "terms array<string>, counts array<double>")
    assert one.select(Vocabulary(("a", "b")).encode(F.col("terms"), F.col("counts"))).first()[0].toArray().tolist() == [3, 4]
    assert one.select(Vocabulary(()).encode(F.col("terms"))).first()[0].size == 0


def test_fitted_terms_are_those_of_most_rows(rows):
    frequent = Counter(t for tags, _ in ROWS for t in set(tags or []) - {None})
    assert fit_vocabulary(rows, F.col("tags")).terms == tuple(sorted(frequent))
    assert fit_vocabulary(rows, F.col("tags"), max_terms=2).terms == ("a", "b")
    assert fit_vocabulary(rows.limit(0), F.col("tags")).terms == ()


def test_rows_read_back_from_either_vector_form(spark):
    dense = np.array([[1.0, 2, 3, 4], [0, 0, 0, 5], [0, 0, 0, 0], [-1, 0, 2, 0]])
    table = spark.createDataFrame([tuple(map(float, r)) for r in dense], "a double, b double, c double, d double").coalesce(1)
    vectors = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="v").transform(table).select("v").toArrow()["v"]
    found = SparseRows.read(vectors, 4)
    for cells in (1, 9, 100):
        assert np.array_equal(np.concatenate(list(found.blocks(cells))), dense)
    for slot, column in found.columns():
        assert np.array_equal(column, dense[:, slot])
    assert not list(SparseRows.read(pa.chunked_array([vectors.chunk(0)[:0]]), 4).columns())


def test_the_plan_does_not_grow_with_the_vocabulary(spark):
    def plan(size):
        table = spark.createDataFrame([(1, ["t1"], 0.5)], "id int, tags array<string>, n double")
        terms = M.TermFeatures("tag=", Vocabulary(tuple(f"t{i:06d}" for i in range(size))), F.col("tags"))
        design = M.fit_design(table, [("n", F.col("n"))], terms=[terms])
        assert len(design.feature_names) == size + 1
        return design.assemble(table, ["id"])._jdf.queryExecution().optimizedPlan().toString()

    assert len(plan(3)) == pytest.approx(len(plan(30_000)), abs=40)
