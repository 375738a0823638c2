"""Periodic runs against a plain search. All texts are made up."""

import random

import numpy as np
from emberline.llm import repetition


def plain_runs(codes):
    """Every maximal stretch of equal words a period apart; the smallest period wins."""
    found = {}
    for period in range(1, len(codes) // 4 + 1):
        start = 0
        for i in range(len(codes) - period + 1):
            if i + period == len(codes) or codes[i] != codes[i + period]:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def odd_sequences():
    rng = random.Random(9)
    yield from ([], [1], [1] * 5, [1] * 6, [1, 2] * 4, [1, 2] * 4 + [1], [1] * 500, [1, 2, 3] * 90 + [1, 2] * 70)
    for _ in range(800):
        letters = rng.choice([1, 2, 3, 6])
        codes = rng.choices(range(letters), k=rng.randint(0, 80))
        stretch = rng.choices(range(letters), k=rng.randint(1, 50))
        yield codes + stretch * rng.randint(0, 8) + rng.choices(range(letters), k=rng.randint(0, 40))


def test_runs_match_a_plain_search(monkeypatch):
    for pairs in (repetition._PAIRS_AT_ONCE, 50):
        monkeypatch.setattr(repetition, "_PAIRS_AT_ONCE", pairs)
        for codes in odd_sequences():
            found = [tuple(r) for r in repetition.periodic_runs(np.array(codes, np.int64)).tolist()]
            assert sorted(found) == plain_runs(codes), codes
            assert found == sorted(found, key=lambda r: (r[0], r[2]))


def test_common_stretches_match_a_plain_count():
    for codes in odd_sequences():
        left, right = np.triu_indices(len(codes), 1)
        found = repetition.CommonStretches(np.array(codes, np.int64)).lengths(left[::7], right[::7])
        for a, b, length in zip(left[::7].tolist(), right[::7].tolist(), found.tolist()):
            assert codes[a:a + length] == codes[b:b + length]
            assert b + length == len(codes) or codes[a + length] != codes[b + length]


def test_texts_lose_their_repeats(documents, no_documents, clashing):
    texts = [None, "", " \n", "no repeats\there", "go " * 6 + "on", "go " * 5, "a b\na\x0bb a b a b c", "é\u00a0x " * 30000, "a b " * 9]
    docs = documents(texts, **clashing, runs="x")
    found = repetition.find_repetition(docs)
    assert found.columns == [c for c in docs.columns if c != "runs"] + ["runs", "collapsed"]
    rows = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert rows == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "no repeats here"), 4: ([(0, 6, 1)], "go on"),
                    5: ([], "go go go go go"), 6: ([(0, 8, 2)], "a b c"), 7: ([(0, 30000, 1)], "é\u00a0x"), 8: ([(0, 18, 2)], "a b")}
    assert repetition.find_repetition(no_documents).count() == 0
