"""Global-order scans and expanding folds against brute force."""

import random

from emberline.operators.features import expanding_folds


def brute_folds(units, k):
    m = len(units)
    s = m // (k + 1)
    out = set()
    if s == 0:
        return out
    for i in range(k):
        start = m - (k - i) * s
        for p, u in enumerate(units):
            if start <= p < start + s:
                out.add((i, u, "test"))
            elif p < start:
                out.add((i, u, "train"))
    return out


def test_period_and_row_folds(spark):
    rows = [(t, b, y) for t in (1, 2) for b in (1, 2, 3) for y in range(2008, 2016)]
    df = spark.createDataFrame(rows, "tract int, block_group int, year int")
    for k in (3, 7):
        got = {(r.fold, r.year, r.role) for r in expanding_folds(df, k, "period").collect()}
        want = {(f, y, role) for f, y, role in brute_folds(sorted({y for _, _, y in rows}), k)}
        assert got == want
        got_rows = {(r.fold, (r.year, r.tract, r.block_group), r.role)
                    for r in expanding_folds(df, k, "row", keys=("year", "tract", "block_group")).collect()}
        assert got_rows == brute_folds(sorted((y, t, b) for t, b, y in rows), k)
