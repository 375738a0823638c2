"""SimHash fingerprints and their near copies, found through anchor points.

The fingerprint is cut into three windows of 21 bits. Two fingerprints that
differ in at most four bits differ in at most one bit of some window. The words
of a covering code are the anchors of a window: each value is within one bit of
an anchor, its home. A fingerprint is sent to every anchor within the covering
radius plus that one bit, so it meets all its partners at their homes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, spanning_roots
from .text import materialise

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_WINDOWS, _WIDTH = 3, 21
# Hamming code on the first 15 bits of a window, all values on the other 6: covering radius 1.
_CODE_BITS, _CHECK_BITS, _RADIUS = 15, 4, 1
_HASHES_AT_ONCE = 1 << 16
_COMPARED_AT_ONCE = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if more than half of the shingle hashes set it.

    A-Z are lowered, words end at ASCII white space. A text with fewer words has
    one shingle, a text without words the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, len(last), _HASHES_AT_ONCE):
        part = slice(start, start + _HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[part].tolist(), last[part].tolist())], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(last)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (a signed long with the 64 bits) of each whole text."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.withColumn("fingerprint", prints(F.col(text)))


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Which single bit leads to the code word: 0 for a code word, else the bit's number from 1."""
    found = np.zeros_like(values)
    for bit in range(_CODE_BITS):
        found ^= (values >> bit & 1) * (bit + 1)
    return found


def _steps_to_anchors() -> list[np.ndarray]:
    """By syndrome, the bits to flip for every anchor within radius + 1, the home first."""
    flips = np.array([sum(1 << b for b in bits) for n in range(_RADIUS + 2) for bits in combinations(range(_WIDTH), n)])
    found = _syndromes(flips)
    # Flipping bits of one weight is listed before those of the next, so the home comes first.
    return [flips[found == s] for s in range(1 << _CHECK_BITS)]


def anchor_rows(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor each fingerprint is sent to: (anchor, index of the fingerprint, at home)."""
    anchors, owners, homes = [], [], []
    steps = _steps_to_anchors()
    for window in range(_WINDOWS):
        values = fingerprints >> (window * _WIDTH) & ((1 << _WIDTH) - 1)
        syndromes = _syndromes(values)
        for s, flips in enumerate(steps):
            members = np.flatnonzero(syndromes == s)
            anchors.append(((values[members, None] ^ flips) | window << _WIDTH).ravel())
            owners.append(np.repeat(members, len(flips)))
            homes.append(np.tile(np.arange(len(flips)) == 0, len(members)))
    return np.concatenate(anchors), np.concatenate(owners), np.concatenate(homes)


def _links_at_anchor(points: np.ndarray, at_home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each point linked at this anchor, with the smallest point it is joined to."""
    home = np.flatnonzero(at_home)
    step = max(1, _COMPARED_AT_ONCE // len(points))
    root = np.arange(len(points))
    for start in range(0, len(home), step):
        block = home[start:start + step]
        left, right = np.nonzero(np.bitwise_count((points[block, None] ^ points).view(np.uint64)) <= max_bits)
        # Earlier blocks' joins are carried as one link per point.
        root = spanning_roots(len(points), np.concatenate([block[left], np.arange(len(points))]),
                              np.concatenate([right, root]))
    linked = np.flatnonzero(root != np.arange(len(points)))
    return points[linked], points[root[linked]]


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per fingerprint. Large groups yield a tree of
    links, not all pairs. Raises if the windows can't guarantee ``max_bits``.
    """
    if max_bits // _WINDOWS > 1:
        raise ValueError(f"{_WINDOWS} windows find at most {2 * _WINDOWS - 1} differing bits")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False)
            anchor, owner, home = anchor_rows(points)
            yield pa.record_batch([anchor, points[owner], home], ["anchor", "point", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(anchor: np.ndarray, point: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
            found = [_links_at_anchor(point[a:b], home[a:b], max_bits)
                     for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1 and home[a:b].any()]
            a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
            return pa.record_batch([a, b], ["a", "b"])

        rest = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)]
        for batch in batches:
            rows = [np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns)]
            # The last anchor may go on in the next batch.
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            yield links(*[r[:cut] for r in rows])
            rest = [r[cut:] for r in rows]
        yield links(*rest)

    sent = distinct.select("fingerprint").mapInArrow(send, "anchor long, point long, home boolean")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row: (key, fingerprint, component_id).

    The group's id is its smallest key. Equal fingerprints are one point of the
    search, however many rows have them. Rows without a key are grouped too but
    name no group unless all of its keys are null.
    """
    printed = materialise(add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                                           shingle_words).select("key", "fingerprint"))
    distinct = materialise(printed.groupBy("fingerprint").agg(F.min("key").alias("first")))
    groups = connected_components(near_fingerprints(distinct, max_bits))
    placed = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialise(placed.join(smallest, "component").select(
        F.col("fingerprint").alias("point"), "component_id"))
    return printed.join(named, F.col("fingerprint") == F.col("point")).select("key", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """Keep the document with the smallest key of each group, columns as they are.

    Rows that repeat a key are one document and stay together; rows without a
    key cannot be told apart and all stay.
    """
    dropped = near_copies(docs, text, key, **options).where("key <> component_id").select(F.col("key").alias("dropped"))
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(dropped, F.col("doc")[key] == F.col("dropped"), "left_anti").select("doc.*")
