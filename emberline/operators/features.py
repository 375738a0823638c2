"""Model features of the block-group panel and time-ordered splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .order import global_row_number
from .panel import AREA, AREA_MODES, AREA_YEAR

TRAIN_END = 2015
VALIDATE_END = 2016
TEST_END = 2017
LOW_MASS_RATIO = 0.0001

# Count maps of the panel and the prefix of their feature names.
COUNT_MAPS = {"code_counts": "code=", "result_counts": "result=", "violation_counts": "token="}


def count_features(panel: DataFrame, *more: str) -> DataFrame:
    """Panel count maps in long form: (area-year, columns named in ``more``, feature, value)."""
    parts = [panel.select(*AREA_YEAR, *more, F.explode(m).alias("key", "value"))
             .select(*AREA_YEAR, *more, F.concat(F.lit(prefix), "key").alias("feature"), "value")
             for m, prefix in COUNT_MAPS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kept_count_features(panel: DataFrame, train: Column, ratio: float = LOW_MASS_RATIO) -> DataFrame:
    """Keep a count feature when its total over the training rows reaches their number x ratio.

    Features are every key seen in any row; only rows where ``train`` holds add
    to the totals and to the row count.
    """
    n_train = panel.filter(train).select(F.count("*")).scalar()
    return (count_features(panel.withColumn("_train", train), "_train")
            .groupBy("feature")
            .agg(F.sum(F.when(F.col("_train"), F.col("value")).otherwise(0)).cast("bigint").alias("total"))
            .select("feature", "total", (F.col("total") >= n_train * F.lit(ratio)).alias("kept")))


def drop_low_mass_columns(panel: DataFrame, train_end: int = TRAIN_END,
                          ratio: float = LOW_MASS_RATIO) -> DataFrame:
    """Which count features of the panel occur often enough in the years up to ``train_end``."""
    return kept_count_features(panel, F.col("year") <= train_end, ratio)


def category_values(profile: DataFrame, columns=tuple(AREA_MODES)) -> DataFrame:
    """Profile categories in long form: (area, column, value), nulls left out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    return (profile.select(*AREA, F.inline(pairs))
            .filter(F.col("value").isNotNull()))


def one_hot_features(labels: DataFrame, profile: DataFrame, train_end: int = TRAIN_END,
                     columns=tuple(AREA_MODES)) -> DataFrame:
    """The ones of a one-hot encoding, as (area-year, feature) rows.

    Vocabularies are the values seen on training years only; an unseen or
    null value has no row. Names are ``column=value`` so they never collide.
    """
    values = category_values(profile, columns)
    rows = labels.select(*AREA_YEAR).join(values, list(AREA))
    vocab = rows.filter(F.col("year") <= train_end).select("column", "value").distinct()
    return (rows.join(vocab, ["column", "value"], "left_semi")
            .select(*AREA_YEAR, F.concat("column", F.lit("="), "value").alias("feature")))


def year_split(df: DataFrame, train_end: int = TRAIN_END, validate_end: int = VALIDATE_END,
               test_end: int = TEST_END, year: str = "year") -> DataFrame:
    """Label rows train / validate / test by year (upper bounds inclusive)."""
    y = F.col(year)
    split = (F.when(y <= train_end, "train").when(y <= validate_end, "validate")
             .when(y <= test_end, "test"))
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def _fold_roles(position, m, k: int):
    """Array of (fold, role) for a 0-based position among m ordered units."""
    s = F.floor(m / F.lit(k + 1))
    roles = []
    for i in range(k):
        start = m - F.lit(k - i) * s
        role = (F.when((position >= start) & (position < start + s), "test")
                .when(position < start, "train"))
        roles.append(F.struct(F.lit(i).alias("fold"), role.alias("role")))
    return F.when(s > 0, F.array(*roles)).otherwise(F.array().cast("array<struct<fold:int,role:string>>"))


def expanding_folds(rows: DataFrame, k: int = 3, mode: str = "period",
                    keys=("year", "tract", "block_group"), period: str = "year") -> DataFrame:
    """Expanding time-ordered folds: fold i tests one later block, trains on all before.

    ``period`` mode cuts the ordered distinct periods into k+1 blocks of
    s = m // (k+1); ``row`` mode does the same on rows ordered by ``keys``
    (period first, so no row trains on a later period than it tests).
    Every row gets its (fold, role) pairs from arithmetic on its position, so
    no join or shuffle beyond numbering is needed.
    """
    if mode == "period":
        periods = sorted(r[0] for r in rows.select(period).distinct().collect())
        rank = F.element_at(F.create_map(*[x for i, p in enumerate(periods)
                                           for x in (F.lit(p), F.lit(i))]), F.col(period)) \
            if periods else F.lit(None)
        numbered = rows.withColumn("_pos", rank.cast("long")).withColumn("_m", F.lit(len(periods)))
    elif mode == "row":
        numbered = global_row_number(rows, list(keys), "_pos")
        n = numbered.select(F.count("*")).scalar()
        numbered = numbered.withColumn("_m", n)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return (numbered.select(*rows.columns, F.inline(_fold_roles(F.col("_pos"), F.col("_m"), k)))
            .filter(F.col("role").isNotNull()))
