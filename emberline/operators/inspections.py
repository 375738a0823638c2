"""Building inspections: scoping to parcels, date parsing and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import INSPECTION_DATE_FORMATS, parse_date
from ..functions.text import distinct_tokens

VIOLATION_SEPARATOR = " :: "


def clean_inspections(inspections: DataFrame, parcel_ids: DataFrame,
                      require_fields: bool = False) -> DataFrame:
    """Findings on the given parcels, dated, one row per distinct finding.

    ``parcel_ids`` has a ``parid`` column; the commercial model also requires
    date, result and violation to be present (``require_fields``).
    """
    ids = parcel_ids.select(F.col("parid").alias("parcel")).distinct()
    out = (inspections.join(ids, "parcel", "left_semi")
           .select("parcel",
                   parse_date("inspection_date", INSPECTION_DATE_FORMATS).alias("inspection_date"),
                   "inspection_result", "violation"))
    if require_fields:
        out = out.filter(F.col("parcel").isNotNull() & F.col("inspection_date").isNotNull()
                         & F.col("inspection_result").isNotNull()
                         & F.col("violation").isNotNull())
    return (out.distinct()
            .select("parcel", "inspection_date",
                    F.year("inspection_date").alias("year"),
                    "inspection_result", "violation"))


def violation_multi_hot(findings: DataFrame, sep: str = VIOLATION_SEPARATOR) -> DataFrame:
    """Each finding's distinct violation tokens, sorted, with their number."""
    return (findings
            .withColumn("tokens", distinct_tokens("violation", sep))
            .select("parcel", "inspection_date", "inspection_result", "violation",
                    "tokens", F.size("tokens").alias("n_tokens")))
