"""Mixing sources to target weights by Pareto order sampling.

Every document first gets the whole copies its source's ratio grants. The rest
of the target is a sample without replacement, in which longer documents are
likelier than fragments: documents are ranked by random odds divided by inclusion
odds and taken in that order until the words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import materialise, words

WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
SEED = 20
# A document of this many words is half as much preferred as a very long one.
HALF_PREFERRED = 100
# How far preference moves the inclusion odds: 0 gives all documents of a source equal odds, 1 the most unequal ones.
TILT = 0.8
# Ranks are cut into this many intervals, and the one that holds the boundary again.
_INTERVALS, _LEVELS = 256, 2


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add a target to each (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the total size. A target stops at ``max_copies`` times its source, and the
    excess goes to the others by weight. Both windows run over one row per
    source.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights))
    limits = sizes.select("*", weight.alias("weight"), (F.col("source_size") * float(max_copies)).alias("limit"))
    # Sources fill up in order of limit per weight. The share of a unit of
    # weight is settled by the first source that stays below its limit.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, everywhere = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shares = limits.select("*", F.row_number().over(filling).alias("turn"), (left / open_weight).alias("share"))
    below = F.col("share") * F.col("weight") <= F.col("limit")
    settled = F.min(F.when(below, F.struct("turn", "share"))).over(everywhere)["share"]
    return shares.select("source", "source_size",
                         F.least("limit", settled * F.col("weight")).alias("target"))


def _draw(key: Column, text: Column, seed: int) -> Column:
    """Uniform number in (0, 1) that depends on the document alone, so reruns agree."""
    bits = F.xxhash64(F.lit(seed), key, F.when(key.isNull(), text))
    return (F.shiftrightunsigned(bits, 11) + 0.5) / float(1 << 53)


def _preference(size: Column) -> Column:
    """Preference for a document by its size, in thousandths, so that its sums are exact."""
    return F.floor(size * 1000 / (size + HALF_PREFERRED))


def _inclusion(size: Column, ratio: Column, usual: Column) -> Column:
    """Probability of one more copy, in (0, 1) where the ratio has a fraction.

    ``usual`` is the source's mean preference per word. The words expected from
    the source are therefore the same at any tilt.
    """
    part = ratio - F.floor(ratio)
    return part + TILT * F.least(part, 1 - part) * (_preference(size) - usual) / 1000


def _rank(draw: Column, size: Column) -> Column:
    """Pareto rank in (0, 1]: random odds over inclusion odds, squeezed; 1 is never taken."""
    chance = _inclusion(size, F.col("ratio"), F.col("usual"))
    odds = draw / (1 - draw) * (1 - chance) / F.when(chance > 0, chance)
    return F.coalesce(odds / (1 + odds), F.lit(1.0))


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join per-source columns to rows; rows without a source share one."""
    other = per_source.withColumnRenamed("source", "other_source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("other_source"))).drop("other_source")


def sized_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
                    seed: int = SEED) -> DataFrame:
    """The key, source, size in words and random draw of every row, written once."""
    return materialise(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
        _draw(F.col(key), F.col(text), seed).alias("draw")))


def sampling_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """What the mix takes from each source: source, source_size, target, ratio, usual, all_below, last_rank.

    A document gets ``floor(ratio)`` copies, and one more if its rank is less
    than ``all_below`` or at most ``last_rank``. No source is sorted as a whole:
    sums over intervals of the rank find where the target is reached, and only
    the rows of that interval are put in order.
    """
    totals = materialise(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * _preference(F.col("size"))).alias("preferred")))
    size = F.col("source_size")
    per_word = lambda total: F.coalesce(F.col(total) / F.when(size > 0, size), F.lit(0.0))
    targets = source_targets(totals.select("source", "source_size"), weights, max_copies)
    plan = materialise(_with_source(targets, totals.select("source", "preferred")).select(
        *targets.columns, per_word("target").alias("ratio"), per_word("preferred").alias("usual")))
    ranked = _with_source(sized, plan.select("source", "ratio", "usual")).select(
        "source", "size", _rank(F.col("draw"), F.col("size")).alias("rank")).where("rank < 1")
    found = plan.select("source", F.lit(0).cast("long").alias("interval"),
                        (F.col("target") - F.floor("ratio") * size).alias("missing"))
    for level in range(1, _LEVELS + 1):
        inner = F.floor(F.col("rank") * float(_INTERVALS ** level))
        sums = (ranked.withColumn("inner", inner).groupBy("source", "inner").agg(F.sum("size").alias("words"))
                .withColumn("outer", F.floor(F.col("inner") / _INTERVALS)))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("inner"))
        inside = _with_source(sums, found).where(F.col("outer") == F.col("interval")).withColumn("upto", upto)
        found = materialise(inside.where("upto >= missing").groupBy("source").agg(F.min(F.struct(
            F.col("inner").alias("interval"), (F.col("missing") - F.col("upto") + F.col("words")).alias("missing")
        )).alias("b")).select("source", "b.*"))
    edge = float(_INTERVALS ** _LEVELS)
    before = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    # The document at the boundary is taken if that brings the sum nearer to the target.
    last = (_with_source(ranked, found).where(F.floor(F.col("rank") * edge) == F.col("interval"))
            .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .groupBy("source").agg(
                F.first(F.col("interval") / edge).alias("all_below"),
                F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("missing"), F.col("rank"))).alias("last_rank")))
    none = F.lit(0.0)
    ends = last.withColumnRenamed("source", "end_source")
    return materialise(plan.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        *plan.columns, F.coalesce("all_below", none).alias("all_below"), F.coalesce("last_rank", none).alias("last_rank")))


def _copies(draw: Column, size: Column) -> Column:
    rank = _rank(draw, size)
    more = (rank < F.col("all_below")) | (rank <= F.col("last_rank"))
    return (F.floor("ratio") + more.cast("long")).cast("int")


def mix_counts(docs: DataFrame, **columns) -> DataFrame:
    """Per document: key, size, source_size, target of its source, copies in the mix.

    Rows that repeat a key and a text are taken together. Null and empty texts
    have size 0; a source without words has target 0; an empty table stays empty.
    """
    sized = sized_documents(docs, **columns)
    return _with_source(sized, sampling_plan(sized)).select(
        "key", "size", "source_size", "target", _copies(F.col("draw"), F.col("size")).alias("copies"))


def mix_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source",
                  seed: int = SEED) -> DataFrame:
    """The mix itself: every document repeated as often as it is taken, columns as they are.

    Nulls, repeated rows and empty tables are treated as in ``mix_counts``.
    """
    plan = sampling_plan(sized_documents(docs, text, key, source, seed))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"),
                       F.size(words(F.col(text))).alias("size"), _draw(F.col(key), F.col(text), seed).alias("draw"))
    taken = (_with_source(rows, plan).select("doc", _copies(F.col("draw"), F.col("size")).alias("copies"))
             .where("copies > 0"))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
