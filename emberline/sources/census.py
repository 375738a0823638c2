"""Census block-group extracts: landing four tables as one count table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import CENSUS_TABLES, census_codes

KEYS = ("tract", "block_group")


def is_code_row(df: DataFrame) -> F.Column:
    """The extra header row repeats the variable codes instead of data.

    It is recognised by content: its tract is the literal ``tract`` or its
    block group the literal ``block group`` (any case).
    """
    return (F.lower(F.col("tract")) == "tract") | (F.lower(F.col("block_group")) == "block group")


def whole_number(c: str) -> F.Column:
    """Count text as bigint; empty or not a whole number gives null."""
    return F.col(c).try_cast("bigint")


def clean_census_table(df: DataFrame, table: str) -> DataFrame:
    """One extract without its code row, totals, state and county; typed."""
    counts = census_codes(table)[1:]
    return (df.filter(~F.coalesce(is_code_row(df), F.lit(False)))
            .select(F.col("tract").try_cast("int").alias("tract"),
                    F.col("block_group").try_cast("int").alias("block_group"),
                    *[whole_number(c).alias(c) for c in counts])
            .filter(F.col("tract").isNotNull() & F.col("block_group").isNotNull()))


def land_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Full outer merge of the cleaned extracts on (tract, block_group).

    Every extract has one row per block group, so the merge is a chain of
    key-unique joins; the result is bounded by the number of block groups.
    """
    cleaned = [clean_census_table(tables[name], name) for name in CENSUS_TABLES]
    merged = reduce(lambda a, b: a.join(b, list(KEYS), "full"), cleaned)
    counts = [c for name in CENSUS_TABLES for c in census_codes(name)[1:]]
    return merged.select(*KEYS, *counts)


def census_count_columns() -> list[str]:
    """The 42 count columns of the merged census table, in order."""
    return [c for name in CENSUS_TABLES for c in census_codes(name)[1:]]


def read_json_matrix(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Census API answers (JSON arrays of rows, the first row the header) as one table of text.

    Every file below ``path`` is one answer. A value belongs to the column that its
    own answer's header names at that place, in any case and with spaces for
    underscores; a column that an answer lacks is null there. Broken JSON raises an error.
    """
    answers = (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
               .select(F.from_json("value", "array<array<string>>", {"mode": "FAILFAST"}).alias("answer")))
    names = F.transform(F.get("answer", F.lit(0)), lambda name: F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_")))
    places = F.array(*[F.array_position(names, c).cast("int") for c in columns])
    rows = answers.select(places.alias("places"), F.posexplode("answer").alias("number", "row")).where("number > 0")
    # Places count from 1; 0, for a missing column, leads outside the row.
    return rows.select(*[F.get("row", F.get("places", F.lit(i)) - 1).alias(c) for i, c in enumerate(columns)])
