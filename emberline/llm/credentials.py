"""Leaked credentials, told from copied examples by how many owners and repositories share them.

Patterns propose candidates. A keyed hash of each value is counted over the
whole corpus: a value that many owners have, or very many repositories of few
owners, is a documentation example; one that stays in its place looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, matches, materialise, whole_text

KINDS = ("assign", "access", "hex", "key")
# The look-ahead skips letters that start no keyword.
ASSIGNMENT = (r"(?=[PpSsTtAa])(?i:password|passwd|secret|token|api_?key)"
              r"[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]++")
ASSIGNED_VALUE = r"^[A-Za-z_]+[\"']?\x20*[:=]\x20*[\"']?(.*)$"
ACCESS_ID = r"AKIA[A-Z0-9]{16,}+"
HEX_VALUE = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# Long tokens of mixed case with digits: weak evidence, so only owner-specific ones count.
MIXED_TOKEN = r"(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{32,}+"
EXAMPLE_OWNERS = 3
# An owner may repeat a live value in a number of places, so this takes many more.
EXAMPLE_REPOSITORIES = 100
_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def candidates(text: Column) -> Column:
    """Candidate spans by start, then kind: (start, rank, end, kind, value)."""
    def spans(pattern: str, kind: str, value=lambda m: m["text"]) -> Column:
        return F.transform(matches(text, pattern), lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
            F.lit(kind).alias("kind"), value(m).alias("value"))).cast(_SPAN)

    assigned = spans(ASSIGNMENT, "assign", lambda m: F.regexp_extract(m["text"], ASSIGNED_VALUE, 1))
    return F.sort_array(F.concat(
        F.filter(assigned, lambda s: F.char_length(s["value"]) >= 6),
        spans(ACCESS_ID, "access"), spans(HEX_VALUE, "hex"), spans(MIXED_TOKEN, "key")))


def value_ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value.

    ``found`` has value_hash, owner and repository. Repeats are combined
    before each shuffle, so a value in every document costs one row per task.
    A null owner counts as an owner of its own.
    """
    per_repository = found.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
    per_owner = per_repository.groupBy("value_hash", "owner").agg(F.count("one").alias("repositories"))
    return per_owner.groupBy("value_hash").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def scan_credentials(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source",
                     example_owners: int = EXAMPLE_OWNERS,
                     example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Findings of every document: (repository, text_hash, findings).

    Each finding is (start, rank, end, kind, owners, repositories, live); it is
    live while fewer than ``example_owners`` owners and fewer than
    ``example_repositories`` repositories have its value. Rows that repeat a
    repository and text give one result; null texts have no findings. An empty
    table gives an empty result.
    """
    scanned = materialise(docs.select(
        F.col(repository).alias("repository"), F.col(owner).alias("owner"),
        F.xxhash64(whole_text(F.col(text))).alias("text_hash"), candidates(F.col(text)).alias("found")))
    single = (scanned.where(F.size("found") > 0)
              .select("repository", "owner", "text_hash", F.explode("found").alias("c"))
              .select("repository", "owner", "text_hash", "c.start", "c.rank", "c.end", "c.kind",
                      F.sha2("c.value", 256).alias("value_hash")))
    judged = (single.join(value_ownership(single), "value_hash")
              .groupBy("repository", "text_hash")
              .agg(F.sort_array(F.collect_set(F.struct(
                  "start", "rank", "end", "kind", "owners", "repositories",
                  ((F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)).alias("live")))).alias("findings")))
    empty = scanned.where(F.size("found") == 0).select(
        "repository", "text_hash", F.array().cast(judged.schema["findings"].dataType).alias("findings"))
    return judged.unionByName(empty.distinct())


def redact_live_credentials(docs: DataFrame, text: str = "text", repository: str = "doc_id",
                            owner: str = "source", placeholder: str = "<CREDENTIAL>") -> DataFrame:
    """Replace live credentials in the texts; copied examples and all other text stay.

    Keeps every row and column. Only documents with candidates are shuffled.
    Overlapping findings are replaced once, as one stretch.
    """
    live = (scan_credentials(docs, text, repository, owner)
            .select("repository", "text_hash", F.filter("findings", lambda f: f["live"]).alias("live"))
            .where(F.size("live") > 0))
    rows = docs.select(F.struct("*").alias("doc"))
    body, name = F.col("doc")[text], F.col("doc")[repository]
    has_candidates = F.coalesce(F.size(candidates(body)) > 0, F.lit(False))

    def cut(spans: Column) -> Column:
        """Text between the live spans, joined by the placeholder."""
        ends = F.transform(spans, lambda s, i: F.coalesce(
            F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda e: e["end"])), F.lit(0)))
        return let(ends, lambda before: F.concat(
            F.array_join(F.transform(spans, lambda s, i: F.when(
                (F.get(before, i) <= s["start"]) | (i == 0), F.concat(
                    F.substring(body, (F.get(before, i) + 1).cast("int"),
                                (s["start"] - F.get(before, i)).cast("int")),
                    F.lit(placeholder))).otherwise("")), ""),
            F.substr(body, (F.array_max(F.transform(spans, lambda s: s["end"])) + 1).cast("int"))))

    joined = rows.where(has_candidates).join(
        live, name.eqNullSafe(live.repository) & (F.xxhash64(whole_text(body)) == live.text_hash), "left")
    cleaned = F.when(F.col("live").isNull(), body).otherwise(let(F.col("live"), cut))
    redacted = joined.select(*[cleaned.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
    return redacted.unionByName(rows.where(~has_candidates).select("doc.*"))
