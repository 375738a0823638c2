"""Sparse feature vectors: terms of a fitted vocabulary, and vectors as Arrow sends them.

A vocabulary turns a column with any number of terms per row into one vector, so
a plan stays as small with thousands of terms as with three.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most frequent terms that a fitted vocabulary keeps; they all travel with the model.
MAX_TERMS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Terms with a slot each, in order. Other terms, and nulls, have no slot."""

    terms: tuple[str, ...]

    def encode(self, terms: Column, counts: Column | None = None) -> Column:
        """A sparse vector with each term's count, or 1 for each term without ``counts``.

        ``terms`` is a list of text, ``counts`` the list of its numbers; the counts of a repeated
        term add up. Null and empty lists give a vector of zeros.
        """
        known, size = pa.array(self.terms, pa.string()), len(self.terms)

        @F.arrow_udf(VectorUDT())
        def vectors(found: pa.Array, numbers: pa.Array) -> pa.Array:
            lengths = pc.fill_null(pc.list_value_length(found), 0).to_numpy()
            rows = np.repeat(np.arange(len(found)), lengths)
            slots = pc.fill_null(pc.index_in(found.flatten(), value_set=known, skip_nulls=True), -1).to_numpy()
            values = numbers.flatten().to_numpy(zero_copy_only=False)
            places, which = np.unique((rows * size + slots)[slots >= 0], return_inverse=True)
            totals = np.bincount(which, values[slots >= 0], len(places))
            ends = np.searchsorted(places, np.arange(len(found) + 1) * size).astype(np.int32)
            return pa.StructArray.from_arrays(
                [np.zeros(len(found), np.int8), np.full(len(found), size, np.int32),
                 pa.ListArray.from_arrays(ends, pa.array((places % max(size, 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(totals))], ["type", "size", "indices", "values"])

        distinct = terms if counts is not None else F.array_distinct(terms)
        ones = F.transform(distinct, lambda _: F.lit(1.0))
        return vectors(distinct, ones if counts is None else F.transform(counts, lambda n: F.coalesce(n.cast("double"), F.lit(0.0))))


def fit_vocabulary(train: DataFrame, terms: Column, max_terms: int = MAX_TERMS) -> Vocabulary:
    """Vocabulary of the lists of text ``terms`` in the training rows, in alphabetical order.

    Beyond ``max_terms`` only those stay that occur in most rows; ties go to the first in order.
    """
    counts = train.select(F.explode(F.array_distinct(terms)).alias("term")).where("term is not null").groupBy("term").count()
    kept = counts.orderBy(F.desc("count"), "term").limit(max_terms).select("term").collect()
    return Vocabulary(tuple(sorted(r.term for r in kept)))


@dataclass
class SparseRows:
    """Rows of vectors by their entries, in the order of the rows."""

    shape: tuple[int, int]
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, vectors: pa.Array | pa.ChunkedArray, width: int) -> SparseRows:
        """Take over a column of vectors, whether Spark chose a sparse or a dense form for each."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        kinds, indices, values = (vectors.field(name) for name in ("type", "indices", "values"))
        lengths = pc.list_value_length(values).to_numpy()
        slots = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        slots[np.repeat(kinds.to_numpy() == 0, lengths)] = indices.flatten().to_numpy()
        return cls((len(vectors), width), np.repeat(np.arange(len(vectors)), lengths), slots,
                   values.flatten().to_numpy())

    def columns(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every column that has entries, in full, one at a time."""
        order = np.argsort(self.slots, kind="stable")
        slots, starts = np.unique(self.slots[order], return_index=True)
        for slot, entries in zip(slots.tolist(), np.split(order, starts[1:]) if len(slots) else ()):
            column = np.zeros(self.shape[0])
            column[self.rows[entries]] = self.values[entries]
            yield slot, column

    def blocks(self, cells: int) -> Iterator[np.ndarray]:
        """All rows in full, as blocks of about ``cells`` numbers."""
        step = max(1, cells // max(self.shape[1], 1))
        for start in range(0, self.shape[0], step):
            block = np.zeros((min(step, self.shape[0] - start), self.shape[1]))
            a, b = np.searchsorted(self.rows, [start, start + step])
            block[self.rows[a:b] - start, self.slots[a:b]] = self.values[a:b]
            yield block
