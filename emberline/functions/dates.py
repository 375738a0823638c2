"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnLike, _col

# Formats of call dates (date part only): ISO, US with a four-digit year and
# US with a two-digit year read as 20yy.
CALL_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "MM/dd/yy")

# Formats of inspection dates: ISO, US, and ISO with a time of day.
INSPECTION_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd'T'HH:mm:ss")


def parse_date(c: ColumnLike, formats=CALL_DATE_FORMATS) -> Column:
    """First format that parses the whole text wins; otherwise null."""
    return F.coalesce(*[F.try_to_date(_col(c), f) for f in formats])


def year_end(year: ColumnLike) -> Column:
    """31 December of a year."""
    return F.make_date(_col(year), F.lit(12), F.lit(31))


def months_before(as_of: ColumnLike, months: int) -> Column:
    """The date ``months`` months before ``as_of`` (same day of month)."""
    return F.add_months(_col(as_of), -months)


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text."""
    return F.to_date(F.lit(str(value)))
