"""Column statistics that decide which columns a model keeps."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.DoubleType, T.FloatType)


def _filled(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, _FLOATS):
        return F.count_if(col.isNotNull() & ~F.isnan(col))
    return F.count(col)


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row per column: values that are neither null nor NaN, plus the row total.

    One aggregate pass computes every count; the long result has one row
    per column.
    """
    cols = df.columns
    wide = df.agg(F.count("*").alias("_rows"),
                  *[_filled(df, c).alias(f"_c{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("non_null"))
                      for i, c in enumerate(cols)])
    return wide.select("_rows", F.inline(pairs))


def drop_sparse_columns(df: DataFrame, min_count: int = 4000, min_fraction: float = 0.15,
                        protect=("parid",)) -> DataFrame:
    """Which columns are filled enough to keep: a minimum count or share of values."""
    counts = non_null_counts(df)
    kept = ((F.col("non_null") >= min_count)
            | (F.col("non_null") >= F.lit(min_fraction) * F.col("_rows"))
            | F.col("column_name").isin(list(protect)))
    return counts.select("column_name", "non_null", kept.alias("kept"))


def match_columns(df: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Select and rename columns by pattern: ``patterns`` maps output names to regular expressions.

    A pattern must fit exactly one whole column name, in any case; otherwise the
    error names the pattern and what it found.
    """
    chosen = []
    for name, pattern in patterns.items():
        found = [c for c in df.columns if re.fullmatch(pattern, c, re.IGNORECASE)]
        if len(found) != 1:
            raise ValueError(f"{pattern!r} should fit one column for {name!r}, but fits {found or 'none'} of {df.columns}")
        chosen.append(F.col(f"`{found[0]}`").alias(name))
    return df.select(*chosen)


def kept_columns(decisions: DataFrame) -> list[str]:
    """Names of the kept columns (a column list is small driver-side state)."""
    return [r.column_name for r in decisions.filter("kept").select("column_name").collect()]
