"""URL filters: rules are indexed by their rarest literal token.

The tokens of a URL fetch the few rules that can fit it, and only those run
their regular expression. Site rules decide first, longest text first; pattern
rules judge what no site rule fits; the rest is allowed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import materialise

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A rule over host and path.

    ``text`` is ``host/path-prefix`` for a site rule: it fits the host and its
    subdomains. A pattern rule (``anywhere``) fits its text between any other
    characters than letters and digits.
    """

    text: str
    verdict: str
    anywhere: bool = False

    def expression(self) -> str:
        if self.anywhere:
            return f"(?i)(?<![a-z0-9]){re.escape(self.text)}(?![a-z0-9])"
        return rf"^(?:[^/]*\.)?{re.escape(self.text)}"

    def tokens(self) -> list[str]:
        """Literal tokens that every fitting URL has as whole tokens."""
        text = self.text.lower()
        whole = text if self.anywhere or not text[-1:].isalnum() else re.sub(f"{TOKEN}$", "", text)
        return sorted(set(re.findall(TOKEN, whole)))


# Words of unwanted sites, for URLs that no site rule decides.
UNWANTED = tuple(UrlRule(text, "block", anywhere=True) for text in (
    "adult-cams", "casino", "cheap-pills", "free-bets", "payday-loans", "porn", "poker", "viagra", "warez", "xxx"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def rule_index(spark: SparkSession, rules: list[UrlRule], frequencies: DataFrame) -> DataFrame:
    """One row per rule under its rarest token (ties: alphabetical); unseen tokens count as 0."""
    rows = [(i, r.text, r.verdict, r.anywhere, len(r.text), r.expression(), t)
            for i, r in enumerate(rules) for t in r.tokens()]
    table = spark.createDataFrame(
        rows, "rule_id int, rule string, verdict string, anywhere boolean, length int, expression string, token string")
    return (table.join(frequencies, "token", "left")
            .groupBy("rule_id", "rule", "verdict", "anywhere", "length", "expression")
            .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))


def judge_urls(pages: DataFrame, site_rules: list[UrlRule], url: str = "url", keys: tuple[str, ...] = ("page_id",),
               patterns: tuple[UrlRule, ...] = UNWANTED) -> DataFrame:
    """Host, path, rule and verdict of every row's URL.

    ``rule`` names the site rule that decided, else it is null. Every rule needs
    a literal token. Equal URLs are judged once. Null URLs and those without
    ``://`` have an empty host and path, fit no rule and are allowed.
    """
    rules = [*site_rules, *patterns]
    if missing := [r.text for r in rules if not r.tokens()]:
        raise ValueError(f"rules without a whole literal token: {missing}")
    host, path = url_parts(F.col(url))
    rows = pages.select(*keys, host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    tokens = materialise(
        rows.select(address.alias("address")).distinct()
        .select("address", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("address"), F.lit(TOKEN), F.lit(0))))
                .alias("token")))
    index = rule_index(pages.sparkSession, rules, tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    decided = materialise(
        tokens.join(index, "token").where(F.regexp_like("address", F.col("expression")))
        .groupBy("address").agg(F.min(F.struct(
            "anywhere", (-F.col("length")).alias("order"), "rule_id", "rule", "verdict")).alias("best"))
        .select(F.col("address").alias("judged"), "best.*"))
    return rows.join(decided, address == F.col("judged"), "left").select(
        *keys, "host", "path", F.when(~F.col("anywhere"), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
