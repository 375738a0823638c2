"""Text cleaning for addresses, codes and token lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Outer white space the exports carry: spaces, tabs, carriage returns and
# line feeds. Spark's trim only removes spaces.
_OUTER_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"

# Street tails removed from call addresses, in this order: the city suffix
# (long and short form), then any remaining comma.
STREET_TAILS = (", RVT", ", R", ",")


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: ColumnLike) -> Column:
    """Remove outer spaces, tabs, CR and LF; null stays null."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def scrub_street(c: ColumnLike, tails=STREET_TAILS) -> Column:
    """Normalise a call street for address matching.

    Deletes each tail in order, then a unit marker ``#`` and everything after
    it, keeps the first street of an ``A / B`` intersection, and trims.
    """
    s = _col(c)
    for tail in tails:
        s = F.replace(s, F.lit(tail), F.lit(""))
    s = F.regexp_replace(s, r"(?s)#.*", "")
    s = F.substring_index(s, "/", 1)
    return strip(s)


def full_street_type(street_type: ColumnLike, aliases: dict[str, str] | None = None) -> Column:
    """The type token of a street, trimmed.

    ``aliases`` rewrites whole type tokens (``AV`` is read as ``AVE``); a
    substring rewrite would turn ``AVE`` into ``AVEE``.
    """
    aliases = {"AV": "AVE"} if aliases is None else aliases
    t = strip(street_type)
    for short, full in aliases.items():
        t = F.when(t == short, F.lit(full)).otherwise(t)
    return t


def street_with_type(street: ColumnLike, street_type: ColumnLike,
                     aliases: dict[str, str] | None = None) -> Column:
    """Join a street and its type token; a null type leaves the street alone."""
    s = strip(street)
    return F.when(_col(street_type).isNull(), s).otherwise(
        F.concat(s, F.lit(" "), full_street_type(street_type, aliases)))


def join_parts(*cols: ColumnLike, sep: str = " ") -> Column:
    """Join parts with a separator; null if any part is null."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def first_token(c: ColumnLike, sep: str = " ") -> Column:
    """Text before the first separator (the whole text if there is none)."""
    return F.substring_index(_col(c), sep, 1)


def starts_with_digit(c: ColumnLike, digit: str = "1") -> Column:
    """1 when the code starts with ``digit``, else 0 (a null code gives 0)."""
    return F.coalesce(_col(c).startswith(digit), F.lit(False)).cast("int")


def house_number_text(c: ColumnLike) -> Column:
    """House number as text, dropping only a float suffix such as ``.0``."""
    return F.regexp_replace(_col(c).cast("string"), r"\.0+$", "")


def distinct_tokens(c: ColumnLike, sep: str = " :: ") -> Column:
    """Distinct tokens of a joined list, sorted; a null list gives []."""
    pattern = "\\Q" + sep + "\\E"
    return F.coalesce(F.array_sort(F.array_distinct(F.split(_col(c), pattern))),
                      F.array().cast("array<string>"))


def not_equal_keep_null(c: ColumnLike, value) -> Column:
    """Predicate that drops rows equal to ``value`` but keeps nulls."""
    return ~F.coalesce(_col(c) == F.lit(value), F.lit(False))


def not_in_keep_null(c: ColumnLike, values) -> Column:
    """Predicate that drops rows in ``values`` but keeps nulls."""
    return ~F.coalesce(_col(c).isin(list(values)), F.lit(False))
