"""Periodic runs in texts: stretches in which the same words come again and again.

Two places of a text are compared through a difference cover: whatever their
distance, a few words further on both are sampled places. Only the suffixes at
sampled places are sorted, and the shortest common stretch between neighbours in
that order (a range minimum) tells how long two of them agree. To find all runs,
words a period apart are compared on a grid with steps of three periods, which no
run of four periods can slip through; the grids of all periods form a harmonic sum.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_WORDS = 6
# Every distance modulo 31 is the difference of two of these six numbers.
_MODULUS, _COVER = 31, np.array([0, 1, 3, 8, 12, 18])
_PAIRS_AT_ONCE = 1 << 20


def _steps_to_samples() -> np.ndarray:
    """Words until places with remainders (i, j) are both sampled."""
    sampled = np.isin(np.arange(2 * _MODULUS) % _MODULUS, _COVER)
    return np.array([[next(k for k in range(_MODULUS) if sampled[i + k] and sampled[j + k])
                      for j in range(_MODULUS)] for i in range(_MODULUS)])


_STEPS = _steps_to_samples()


class CommonStretches:
    """Lengths of the common stretches that start at two places of a sequence of codes from 0."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.codes = np.concatenate([codes, np.full(2 * _MODULUS, -1)])

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of places, left < right, how many codes agree from there on."""
        steps = _STEPS[left % _MODULUS, right % _MODULUS]
        found = steps.copy()
        open_pairs, k = np.arange(len(left)), 0
        while True:
            reached = steps[open_pairs] == k
            if reached.any():
                ready = open_pairs[reached]
                found[ready] += self._between_samples(left[ready] + k, right[ready] + k)
                open_pairs = open_pairs[~reached]
            if not len(open_pairs):
                return found
            same = self.codes[left[open_pairs] + k] == self.codes[right[open_pairs] + k]
            found[open_pairs[~same]] = k
            open_pairs, k = open_pairs[same], k + 1

    def _sample(self, places: np.ndarray) -> np.ndarray:
        """Number of a sampled place in text order."""
        return places // _MODULUS * len(_COVER) + np.searchsorted(_COVER, places % _MODULUS)

    @cached_property
    def _sorted_samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each sampled suffix, and minima over 2**k neighbours' common lengths."""
        places = (np.arange(self.size // _MODULUS + 1)[:, None] * _MODULUS + _COVER).ravel()
        places = places[places <= self.size]
        count = len(places)
        heads = self.codes[places[:, None] + np.arange(_MODULUS)]
        order = np.lexsort(heads.T[::-1])
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], (heads[order[1:]] != heads[order[:-1]]).any(axis=1)]))
        ranks, reach = [rank], len(_COVER)
        while rank.max() < count - 1:
            # Equal so far: the suffix that starts where the compared part ends decides.
            following = np.concatenate([rank[reach:], np.full(min(reach, count), -1)])[:count]
            _, rank = np.unique(rank * (count + 1) + following + 1, return_inverse=True)
            ranks.append(rank)
            reach *= 2
        order = np.argsort(rank)
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(count - 1, np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            inside = np.maximum(a, b) < count
            same = np.flatnonzero(inside)[ranks[level][a[inside]] == ranks[level][b[inside]]]
            a[same] += len(_COVER) << level
            b[same] += len(_COVER) << level
            common[same] += _MODULUS << level
        inside = np.flatnonzero(np.maximum(a, b) < count)
        differ = heads[a[inside]] != heads[b[inside]]
        common[inside] += np.where(differ.any(axis=1), differ.argmax(axis=1), _MODULUS)
        minima = [common]
        while 2 << len(minima) - 1 <= len(common):
            half = 1 << len(minima) - 1
            minima.append(np.concatenate([np.minimum(minima[-1][:-half], minima[-1][half:]), minima[-1][-half:]]))
        return rank, np.array(minima)

    def _between_samples(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank, minima = self._sorted_samples
        a, b = rank[self._sample(left)], rank[self._sample(right)]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        return np.minimum(minima[level, low], minima[level, high - (1 << level)])


def periodic_runs(codes: np.ndarray) -> np.ndarray:
    """All runs as rows (start, length, period), by start, then period.

    A run keeps its smallest period for at least ``MIN_PERIODS`` periods and
    ``MIN_WORDS`` words, and can't be extended on either side.
    """
    size = len(codes)
    ahead, back = CommonStretches(codes), CommonStretches(codes[::-1])
    periods = np.arange(1, size // MIN_PERIODS + 1)
    places = (size - 1 - periods) // (periods * (MIN_PERIODS - 1)) + 1
    blocks = np.cumsum(places) // _PAIRS_AT_ONCE
    found = [np.empty((0, 3), np.int64)]
    for block in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(blocks)) + 1):
        period = np.repeat(periods[block], places[block])
        number = np.arange(len(period)) - np.repeat(np.cumsum(places[block]) - places[block], places[block])
        left = number * period * (MIN_PERIODS - 1)
        same = codes[left] == codes[left + period]
        left, period = left[same], period[same]
        before = back.lengths(size - left - period, size - left)
        length = before + ahead.lengths(left, left + period) + period
        long = length >= np.maximum(MIN_PERIODS * period, MIN_WORDS)
        found.append(np.stack([(left - before)[long], length[long], period[long]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of the smallest period gives the same stretch again.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repetition(text: str | None) -> tuple[np.ndarray, str]:
    """Runs of a text, and its words without the repeats, joined by one space.

    Words end at ASCII white space. Of each run only the first period stays.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    known: dict[bytes, int] = {}
    runs = periodic_runs(np.array([known.setdefault(w, len(known)) for w in words], np.int64))
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def find_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start, length, period in words) and ``collapsed``, the text without repeats.

    Every row is judged by itself and whole. Null and empty texts have no runs
    and collapse to an empty text; existing columns of these names are replaced.
    """
    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = zip(*[repetition(t.as_py()) for t in texts]) if len(texts) else ((), ())
        ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        rows = np.concatenate([np.empty((0, 3), np.int64), *runs])
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(rows.T.copy()), ["start", "length", "period"])),
            pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    rows = docs.select(F.struct("*").alias("row"), search(F.col(text)).alias("new"))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("runs", "collapsed")],
                       "new.runs", "new.collapsed")
