"""Benchmark passages against a plain Python search. All texts are made up."""

import hashlib
import os
import random
import re

import pytest
from conftest import FILLER
from emberline.llm import decontamination, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(text, items, size=10):
    """Number of words, the hit ones, and the items found."""
    words, hit, found = plain(text), set(), set()
    for item, item_text in items:
        item_words = plain(item_text)
        for i in range(max(1, len(item_words) - size + 1) if item_words else 0):
            window = item_words[i:i + size]
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
    return len(words), hit, found - {None}


@pytest.fixture(scope="module")
def benchmark(spark):
    def make(items):
        return spark.createDataFrame(items, "item_id long, text string")

    return make


def random_case():
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b", "É", "c1", " ", ", ", "\n", "-"], k=rng.randint(0, 120))) for _ in range(80)]
    texts += [None, "", " .,", FILLER * 300, FILLER.upper(), "short words", "we SHORT, words we"]
    items = [(1, " ".join(FILLER.split()[:12])), (2, FILLER[40:] + "and on"), (3, "Short words!"), (3, "again " + FILLER),
             (4, None), (5, "..."), (None, "short words we"), (10, "a b"), (1, " ".join(FILLER.split()[:12]))]
    return texts, items


def test_overlap_matches_plain_search(documents, benchmark, clashing):
    texts, items = random_case()
    found = decontamination.benchmark_overlap(documents(texts, **clashing), benchmark(items)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, set(r.hit_words), set(r["items"])) == overlap(texts[r.key], items), texts[r.key]
        assert len(r.hit_words) == len(set(r.hit_words))


def test_large_benchmarks_are_searched_in_parts(documents, benchmark, monkeypatch):
    texts, items = random_case()
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 7)
    for r in decontamination.benchmark_overlap(documents(texts), benchmark(items)).collect():
        assert set(r.hit_words) == overlap(texts[r.key], items)[1]


def test_repeated_rows_and_keys_are_judged_by_their_own_text(spark, benchmark):
    docs = spark.createDataFrame([(None, FILLER), (None, "clean"), (7, FILLER), (7, FILLER), (7, "clean")], "doc_id long, text string")
    found = decontamination.benchmark_overlap(docs, benchmark([(1, FILLER)])).collect()
    assert sorted((r.key or 0, len(r.hit_words)) for r in found) == [(0, 0), (0, 19), (7, 0), (7, 19), (7, 19)]


def test_passages_are_cut_and_copies_go(documents, benchmark, no_documents, clashing):
    passage = "one two three four five six seven eight nine ten eleven"
    clean = "A clean text -- with marks; " * 9
    docs = documents([clean, None, "", f"({clean}One, two three four FIVE six seven; eight nine ten eleven! {clean}", passage.upper()], **clashing)
    kept = decontamination.remove_benchmark_text(docs, benchmark([(1, passage)]))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: clean, 1: None, 2: "", 3: f"({clean}{clean}"}
    assert decontamination.remove_benchmark_text(no_documents, benchmark([(1, passage)])).count() == 0
    assert decontamination.remove_benchmark_text(docs, benchmark([])).count() == 5


def test_overlap_job_reports_every_document(spark, documents, benchmark, scratch):
    texts, items = random_case()
    documents(texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    benchmark(items).write.parquet(os.path.join(scratch, "benchmark.parquet"))
    rows = jobs.benchmark_overlap(spark, scratch).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, hit, found = overlap(texts[r.doc_id], items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, len(hit), len(found), digest, bool(hit))
