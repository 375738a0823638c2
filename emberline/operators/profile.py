"""Entity profiles: most frequent categories and mean measures per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(c: str) -> Column:
    """Most frequent non-null value; ties go to the smallest value.

    ``mode`` is a partial aggregate (a value -> count map per task, merged
    per key), so a key holding a large share of rows is combined map-side.
    """
    return F.mode(F.col(c), deterministic=True)


def mean_skipping_nan(c: str) -> Column:
    """Mean that skips both null and NaN."""
    return F.avg(F.when(~F.isnan(F.col(c)), F.col(c)))


def entity_profile(df: DataFrame, keys, modes: dict[str, str],
                   means: dict[str, str]) -> DataFrame:
    """One row per key: ``modes`` and ``means`` map output name -> input column.

    A single aggregate computes every mode and mean in one pass.
    """
    aggs = [most_frequent(src).alias(out) for out, src in modes.items()]
    aggs += [mean_skipping_nan(src).alias(out) for out, src in means.items()]
    return df.groupBy(*keys).agg(*aggs)


def value_counts(df: DataFrame, col: str, keys=()) -> DataFrame:
    """Frequency of each non-null value, overall or per group."""
    return df.filter(F.col(col).isNotNull()).groupBy(*keys, col).count()


def rows_at_group_max(df: DataFrame, keys, col: str) -> DataFrame:
    """Rows equal to their group's maximum of ``col``, ties included."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_max", F.max(col).over(w)).filter(F.col(col) == F.col("_max")).drop("_max")
