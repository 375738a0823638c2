"""Tax-lien API pages: flattening landed pages into lien records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.columns import match_columns

# Lien fields kept from each record, in output order. Landed records may write them in
# another case, or with a space or nothing for the underscore.
LIEN_FIELDS = ("pin", "block_lot", "filing_date", "tax_year", "dtd",
               "lien_description", "municipality", "ward", "last_docket_entry",
               "amount", "satisfied", "assignee")

# The jobs use tax years after this one.
FIRST_TAX_YEAR_EXCLUDED = 2008


def lien_records(pages: DataFrame, after_tax_year: int = FIRST_TAX_YEAR_EXCLUDED,
                 keep_page_id: bool = False) -> DataFrame:
    """One row per record of ``result.records`` with tax_year > after_tax_year.

    A record repeated on overlapping pages is kept as often as it occurs;
    pages with empty or null record lists add nothing.
    """
    exploded = pages.select("page_id", F.inline(F.col("result.records")))
    fields = ("page_id", *LIEN_FIELDS) if keep_page_id else LIEN_FIELDS
    return match_columns(exploded, {f: f.replace("_", "[_ ]?") for f in fields}).where(F.col("tax_year") > after_tax_year)


def read_lien_pages_json(spark, path: str) -> DataFrame:
    """Landed lien API responses (one JSON document per file) with the declared schema.

    Each document is a page: ``{"result": {"total", "offset", "records": [...]}}``
    plus ``page_id`` and ``fetched_at`` when the landing added them.
    """
    from .tables import LIEN_PAGES
    return spark.read.schema(LIEN_PAGES).option("multiLine", True).json(path)
