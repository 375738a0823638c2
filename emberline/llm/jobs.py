"""The corpus jobs: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, credentials, decontamination, licenses, mixing, personal_data, quality, simhash, toxicity, url_rules,
               vector_join)
from .text import span_list

SITE_RULES = [
    url_rules.UrlRule("org/", "allow"),
    url_rules.UrlRule("example.org/es/", "block"),
    url_rules.UrlRule("example.org/en/1", "block"),
    url_rules.UrlRule("com/fr/", "allow"),
    url_rules.UrlRule("com/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _digest(spans: Column) -> Column:
    return F.sha2(span_list(spans), 256)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(_table(spark, root, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.judge_documents(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    return mixing.mix_counts(_table(spark, root, "documents")).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, places and a digest of the certain kinds."""
    certain = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*certain))
    return found.select(
        "doc_id",
        *[_count("personal_data", kind).alias(f"n_{kind}") for kind in certain],
        _digest(base).alias("base_sha256"), span_list(F.col("personal_data")).alias("spans"))


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts, places, and how many look live."""
    certain = ("assign", "access", "hex")
    found = credentials.scan_credentials(_table(spark, root, "documents"))
    base = F.filter("findings", lambda s: s["kind"].isin(*certain))
    listed = F.filter("findings", lambda s: s["kind"].isin(*certain) | s["live"])
    return found.select(
        F.col("repository").alias("doc_id"),
        *[_count("findings", kind).alias(f"n_{kind}") for kind in certain],
        _digest(base).alias("base_sha256"), span_list(listed).alias("spans"),
        F.size(F.filter("findings", lambda s: s["live"])).cast("long").alias("n_live"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document, and the first document of its near copies."""
    found = simhash.near_copies(_table(spark, root, "documents"))
    return found.select(F.col("key").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text.

    ``tokenizer`` is the vocabulary file, by default the word BPE in the folder
    that TOKENIZER_DIR names.
    """
    vocabulary = bpe.Vocabulary.read(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_and_decode(_table(spark, root, "documents").select("doc_id", "text"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents lends no labels to the fit."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labelled = toxicity.sample_labelled(documents, _table(spark, root, "labels"), ~held_out)
    scored = toxicity.fit_toxicity(labelled).score(documents)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal embeddings of one label."""
    return vector_join.near_copies(_table(spark, root, "embeddings")).withColumnRenamed("key", "vec_id")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the benchmark items found."""
    found = decontamination.benchmark_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        F.col("key").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents, with its place and its differences in wording."""
    found = licenses.find_notices(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("notices").alias("n")).select("doc_id", "n.*")
