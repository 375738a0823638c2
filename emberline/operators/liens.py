"""Tax liens: scoping landed records to the panel's parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import year_end

LIEN_MUNICIPALITY = "Riverton"
REQUIRED = ("pin", "tax_year", "lien_description", "amount", "satisfied")


def clean_liens(records: DataFrame, address_parcels: DataFrame,
                municipality: str = LIEN_MUNICIPALITY) -> DataFrame:
    """City liens on residential parcels, dated by the end of their tax year."""
    parids = address_parcels.select(F.col("parid").alias("pin")).distinct()
    scoped = records.filter(F.col("municipality") == municipality)
    for c in REQUIRED:
        scoped = scoped.filter(F.col(c).isNotNull())
    return (scoped.join(parids, "pin", "left_semi")
            .select("pin", F.try_to_date("filing_date", "yyyy-MM-dd").alias("filing_date"),
                    "tax_year", "lien_description", "amount", "satisfied")
            .distinct()
            .select("pin", "filing_date", "tax_year", year_end("tax_year").alias("period_end"),
                    "lien_description", "amount", "satisfied"))
