"""Near copies among vectors: an exact metric range join within each label.

Pivots divide the unit vectors into cells. If two vectors lie within the radius
and have different nearest pivots p and q, the triangle inequality bounds how
much farther the one can be from q than from p; only vectors within that bound
are copied into the other cell. Cells, and blocks of large cells, are then
joined independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, spanning_roots
from .text import materialise

MIN_COSINE = 0.98
PIVOTS = 32
BLOCK_ROWS = 4096
_COMPARED_ROWS = 512


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pa.ListArray, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of each unit vector: (index, cell, at home).

    A pair with homes p < q meets in cell q only, so vectors visit cells of
    higher numbers. With d the distance, a partner in cell q allows at most
    d(x, q)^2 - d(x, p)^2 <= 2 * radius * d(p, q), which is never looser than
    d(x, q) - d(x, p) <= 2 * radius.
    """
    squares = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    home = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    excess = squares - squares[np.arange(len(vectors)), home][:, None]
    near = excess <= 2 * radius * apart[home] + 1e-9
    index, cell = np.nonzero(near & (np.arange(len(pivots)) > home[:, None]))
    everyone = np.arange(len(vectors))
    return (np.concatenate([everyone, index]), np.concatenate([home, cell]),
            np.concatenate([np.ones(len(everyone), bool), np.zeros(len(index), bool)]))


def _block_links(table: pa.Table, size: int, min_cosine: float) -> pa.Table:
    """Compare two blocks of a cell, or one with itself; visitors don't meet each other here."""
    ids, members, block, home = (table[c].to_numpy() for c in ("class", "members", "block", "home"))
    unit = _unit(table["vector"].combine_chunks(), size)
    left, right = (np.flatnonzero(block == b) for b in (block.min(), block.max()))
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(left), _COMPARED_ROWS):
        part = left[start:start + _COMPARED_ROWS]
        close = unit[part] @ unit[right].T >= min_cosine
        close &= (home[part][:, None] | home[right]) & (part[:, None] != right)
        links[part] += close @ members[right]
        if left[0] != right[0]:
            links[right] += members[part] @ close
        a, b = np.nonzero(close)
        root = spanning_roots(len(ids), np.concatenate([part[a], np.arange(len(ids))]), np.concatenate([right[b], root]))
    linked = links > 0
    return pa.table({"class": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def class_links(classes: DataFrame, min_cosine: float = MIN_COSINE, pivots: int = PIVOTS,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links of distinct vectors, in parts: (class, links, root).

    ``classes`` has class, label, vector and members. ``links`` adds up to the
    vectors linked directly, copies counted; ``root`` is a class joined to it.
    """
    radius = float(np.sqrt(2 - 2 * min_cosine))
    chosen = [np.array(r.vector, float) for r in
              classes.orderBy(F.xxhash64("vector"), "class").limit(pivots).select("vector").collect()]
    by_size: dict[int, list] = {}
    for vector in chosen:
        scaled = vector / np.abs(vector).max()
        by_size.setdefault(len(vector), []).append(scaled / np.linalg.norm(scaled))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _unit(rows["vector"], size)
                # Lengths that no pivot has share one cell.
                index, cell, home = cells_of(unit, np.array(by_size.get(int(size), unit[:1] * 0)), radius)
                for start in range(0, len(index), BLOCK_ROWS):
                    part = slice(start, start + BLOCK_ROWS)
                    out = rows.take(pa.array(index[part]))
                    yield pa.RecordBatch.from_arrays(
                        [*out.columns, pa.array(np.full(len(out), size, np.int32)),
                         pa.array(cell[part].astype(np.int32)), pa.array(home[part])],
                        [*out.schema.names, "size", "cell", "home"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema).replace("class ", "`class` ")
    placed = materialise(classes.mapInArrow(place, f"{fields}, size int, cell int, home boolean"))
    key = ["label", "size", "cell"]
    blocks = placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    meetings = (placed.join(blocks, key).withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(table: pa.Table) -> pa.Table:
        return _block_links(table, table["size"][0].as_py(), min_cosine)

    return meetings.groupBy(*key, "low", "high").applyInArrow(compare, "`class` long, links long, root long")


def near_copies(vectors: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                **options) -> DataFrame:
    """Per row: key, n_links, component_id (smallest key reachable), kept.

    Only rows of one label are compared. Equal vectors are one class of the
    search, however many there are. Rows without a label or a usable vector, and
    vectors of different lengths, link with nothing.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    good = F.col("label").isNotNull() & usable(F.col("vector"))
    classes = materialise(rows.where(good).groupBy("label", "vector").agg(
        F.count(F.lit(1)).alias("members"), F.min("key").alias("first")).withColumn("class", F.monotonically_increasing_id()))
    found = materialise(class_links(classes.select("class", "label", "vector", "members"), **options))
    totals = found.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    placed = (classes.join(totals, "class", "left").join(groups, F.col("class") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "class")))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"), "component_id")
    linked = rows.where(good).join(named, ["label", "vector"]).select("key", "n_links", "component_id")
    alone = rows.where(~good).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("key").eqNullSafe(F.col("component_id")))
