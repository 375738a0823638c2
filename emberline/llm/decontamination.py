"""Benchmark passages in training documents: find them, and cut them out.

Both sides are reduced to lower-case words of letters and digits. Every window
of benchmark words goes into a broadcast hash table. The documents' windows are
hashed where they lie and looked up in it; words are compared at each hit, so
equal hashes alone never count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, materialise, whole_text

WINDOW_WORDS = 10
# Windows broadcast at a time, about 100 MB. A larger benchmark is looked for in several parts.
MAX_BROADCAST_WINDOWS = 500_000
# A document that shares more of its words with the benchmark than this goes as a whole.
MAX_SHARED = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_IN_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def plain_words(text: Column) -> Column:
    """Words without punctuation, A-Z lowered; letters beyond ASCII stay as they are."""
    return F.array_remove(F.split(F.translate(whole_text(text), _UPPER, _LOWER), f"{_BETWEEN_WORDS}+"), "")


def word_count(text: Column) -> Column:
    """Number of ``plain_words``."""
    return F.regexp_count(whole_text(text), F.lit(f"{_IN_WORDS}++"))


def benchmark_windows(benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every window of every item: (item, window, window_hash).

    An item with fewer words is one window, one without words has none.
    """
    def windows(words: Column) -> Column:
        last = F.greatest(F.size(words) - window_words, F.lit(0))
        return F.when(F.size(words) > 0, F.transform(
            F.sequence(F.lit(0), last), lambda i: F.slice(words, i + 1, F.lit(window_words))))

    split = benchmark.select(F.col(item).alias("item"), plain_words(F.col(text)).alias("words"))
    return split.select("item", F.explode(windows(F.col("words"))).alias("window")).distinct().withColumn(
        "window_hash", F.xxhash64("window"))


def _hits(docs: DataFrame, windows: DataFrame, parts: int) -> DataFrame:
    """Places of benchmark windows in ``docs`` (key, text_hash, words): (key, text_hash, start, window)."""
    lengths = [r[0] for r in windows.select(F.size("window")).distinct().collect()]
    # With the hashing after the generator, all of it is compiled code that copies no text. An inner
    # posexplode would make Spark test for words first and split every text twice; the null row
    # that a text without words gives here finds no partner.
    words = docs.select("key", "text_hash", "words", F.posexplode_outer("words").alias("start", "word"))
    hashes = [F.xxhash64(F.slice("words", F.col("start") + 1, F.lit(n))) for n in lengths or [1]]
    placed = words.select("key", "text_hash", "words", "start", F.explode(F.array(*hashes)).alias("found"))
    same = F.slice("words", F.col("start") + 1, F.size("window")) == F.col("window")

    def part(number: int) -> DataFrame:
        wanted = windows.where(F.pmod("window_hash", F.lit(parts)) == number)
        return placed.join(F.broadcast(wanted), F.col("found") == F.col("window_hash")).where(same).select(
            "key", "text_hash", "start", "window")

    return reduce(DataFrame.unionByName, map(part, range(parts)))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                        item_text: str = "text", item: str = "item_id",
                        window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a benchmark window: (key, text_hash, hit_words, items).

    ``hit_words`` numbers the words inside any window from 0, ``items`` lists the
    benchmark items found. There is one row per distinct key and text, so rows that
    repeat both share it. Null texts have no words; items without an id mark words
    but are not listed. Empty tables give an empty result.
    """
    windows = materialise(benchmark_windows(benchmark, item_text, item, window_words))
    searched = materialise(windows.select("window", "window_hash").distinct())
    parts = searched.count() // MAX_BROADCAST_WINDOWS + 1
    split = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), plain_words(F.col(text)).alias("words"))
    hits = materialise(_hits(split, searched, parts))
    covered = F.transform(F.collect_set(F.struct("start", F.size("window").alias("length"))),
                          lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    places = hits.groupBy("key", "text_hash").agg(F.array_distinct(F.flatten(covered)).alias("hit_words"))
    items = hits.select("key", "text_hash", "window").distinct().join(windows, "window").groupBy(
        F.col("key").alias("item_key"), F.col("text_hash").alias("item_text_hash")).agg(F.collect_set("item").alias("items"))
    return materialise(places.join(items, F.col("key").eqNullSafe(F.col("item_key"))
                                   & (F.col("text_hash") == F.col("item_text_hash")))
                       .select("key", "text_hash", "hit_words", "items"))


def _with_findings(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Join findings to ``rows`` (row_key, row_text_hash, ...); clean rows have empty lists.

    Findings are a written table, so they are broadcast while they are small and
    the rows stay where they are.
    """
    joined = rows.join(found, F.col("row_key").eqNullSafe(F.col("key"))
                       & (F.col("row_text_hash") == F.col("text_hash")), "left")
    return joined.withColumns({"hit_words": F.coalesce("hit_words", F.expr("cast(array() as array<int>)")),
                               "items": F.coalesce("items", F.array())})


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                      **options) -> DataFrame:
    """One row per row of ``docs``: (key, n_words, hit_words, items), see ``find_benchmark_text``."""
    found = find_benchmark_text(docs, benchmark, text, key, **options)
    rows = docs.select(F.col(key).alias("row_key"), F.xxhash64(text).alias("row_text_hash"),
                       word_count(F.col(text)).alias("n_words"))
    return _with_findings(rows, found).select(F.col("row_key").alias("key"), "n_words", "hit_words", "items")


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                          max_shared: float = MAX_SHARED, **options) -> DataFrame:
    """Cut benchmark passages out of the texts; mostly copied documents go as a whole.

    A cut takes the words and what stands between them up to the next word. Clean
    rows, null texts included, stay as they are, in the columns of ``docs``.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("row_key"), F.xxhash64(text).alias("row_text_hash"))
    marked = _with_findings(rows, find_benchmark_text(docs, benchmark, text, key, **options))
    whole = F.col("doc")[text]
    pieces = F.regexp_extract_all(whole, F.lit(f"{_IN_WORDS}+{_BETWEEN_WORDS}*"), F.lit(0))

    def rest(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("hit_words"))
        return F.concat(F.regexp_extract(whole, f"^{_BETWEEN_WORDS}*", 0),
                        F.array_join(F.transform(kept, lambda i: F.get(parts, i)), ""))

    hit = F.size("hit_words")
    cleaned = F.when(hit == 0, whole).otherwise(let(pieces, rest))
    kept = marked.where((hit == 0) | (hit <= max_shared * word_count(whole)))
    return kept.select(*[(cleaned if c == text else F.col("doc")[c]).alias(c) for c in docs.columns])
