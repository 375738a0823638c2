"""Document quality: rules on each text, and a verdict on the host it comes from.

A host's rule failures are summed over all its documents. Its failure rate is
drawn towards the corpus by a beta prior fitted to all hosts, so a host with
few documents is not judged by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, materialise, whole_text, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host is rejected when most of its documents are expected to fail.
MAX_HOST_FAILURE_RATE = 0.5


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(keys: Column) -> Column:
        places = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        repeated = let(places, lambda s: F.filter(
            s, lambda x, i: F.coalesce(F.get(s, i - 1)["key"] == x["key"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["key"] == x["key"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        # A window covers three words, or fewer if the next one starts inside it.
        steps = let(starts, lambda s: F.transform(
            s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), lambda keys: F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(covered(keys)))


def text_measures(text: Column) -> Column:
    """Counts a text is judged by, as one struct; all zero for a null or empty text."""
    body = whole_text(text)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measure(tokens: Column) -> Column:
        n, repeated = F.size(tokens).cast("long"), _repeated_words(tokens)
        return let(repeated, lambda r: F.struct(
            n.alias("n_words"),
            F.char_length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            r.alias("n_repeat_words"),
            ((n < MIN_WORDS) | (r * 100 > n * MAX_REPEATED_PERCENT)).alias("base_failed")))

    return let(words(text), measure)


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate, rejected.

    ``failures`` has host and failed. The prior comes from the mean and variance
    of the hosts' rates (two numbers over all hosts); without spread between
    hosts it is so strong that all hosts share the mean. Rows without a host
    share one.
    """
    hosts = materialise(failures.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean, spread = mean or 0.0, max(spread or 0.0, 1e-6)
    strength = max(mean * (1 - mean) / spread - 1, 1.0)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("*", shrunk.alias("failure_rate"), (shrunk > max_rate).alias("rejected"))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measures and verdict of every row: ``keys``, the measures, failure_rate, kept.

    Texts are measured once; the small result is written before hosts are judged.
    """
    measured = materialise(docs.select(
        *keys, F.col(host).alias("host"), text_measures(F.col(text)).alias("m"))).select(*keys, "host", "m.*")
    hosts = host_verdicts(measured.select("host", F.col("base_failed").alias("failed")))
    judged = measured.alias("d").join(hosts.alias("h"), F.col("d.host").eqNullSafe(F.col("h.host")))
    return judged.select(*[F.col(f"d.{c}").alias(c) for c in measured.columns if c != "host"],
                         F.col("h.failure_rate").alias("host_failure_rate"),
                         (~F.col("d.base_failed") & ~F.col("h.rejected")).alias("kept"))


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Rows whose text passes the rules and whose host is not rejected, columns as they are.

    The rules run once for the hosts' rates and once to filter, which is cheaper
    than shuffling the texts to join stored verdicts.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    failed = text_measures(F.col("doc")[text])["base_failed"]
    hosts = host_verdicts(rows.select(F.col("doc")[host].alias("host"), failed.alias("failed")))
    rejected = hosts.where("rejected").select(F.col("host").alias("rejected_host"))
    return (rows.where(~failed)
            .join(rejected, F.col("doc")[host].eqNullSafe(F.col("rejected_host")), "left_anti")
            .select("doc.*"))
