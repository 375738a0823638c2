"""Column helpers shared by the text operators. All of them stay in Spark SQL.

Texts are never cut: every helper works on the whole string, and a null text
counts as an empty one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
_BLOCK = 256


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Lost executors then cost a re-read, not another scan of the corpus. As the
    written size is known, Spark broadcasts the table in joins only if it is
    below the broadcast threshold.
    """
    path = os.path.join(shared_dir(df.sparkSession), "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times inside ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(whole_text(text), WHITE_SPACE), "")


def _sums_before(lengths: Column) -> Column:
    """For each element the sum of all earlier ones, in near-linear time.

    Elements are summed per block first, so a position adds up earlier blocks'
    sums and less than one block of single elements.
    """
    def add(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda total, x: total + x)

    def over_blocks(a: Column) -> Column:
        last = F.floor(F.greatest(F.size(a) - 1, F.lit(0)) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: add(F.slice(a, b * _BLOCK + 1, _BLOCK)))
        heads = let(blocks, lambda sums: F.transform(
            sums, lambda _, b: add(F.slice(sums, F.lit(1), b))))
        return let(heads, lambda before: F.transform(
            a, lambda _, i: F.get(before, F.floor(i / _BLOCK).cast("int"))
            + add(F.slice(a, i - i % _BLOCK + 1, i % _BLOCK))))

    return let(lengths, over_blocks)


def matches(text: Column, pattern: str, context: int = 0,
            wants_context: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """Leftmost non-overlapping matches with their places in the text.

    Returns an array of structs (start, end, text, before, after): offsets in
    code points, end exclusive, and the ``context`` characters of the text on
    each side, other matches included. Matches for which ``wants_context`` does
    not hold have none. ``pattern`` must not match an empty string. Splitting at the
    same pattern yields the stretches between matches, whose lengths give the offsets.
    """
    size = F.lit(context)

    def around(found: Column, gaps: Column, i: Column) -> tuple[Column, Column]:
        # As a match has a character or more, no more than ``context`` matches can lie in reach.
        # Each piece is cut to the reach first, so long stretches are never joined.
        first = F.greatest(i - context, F.lit(0))
        pieces = lambda a, b, cut: F.array_join(F.zip_with(
            a, b, lambda x, y: F.concat(cut(F.coalesce(x, F.lit("")), size), cut(F.coalesce(y, F.lit("")), size))), "")
        before = F.concat(pieces(F.slice(gaps, first + 1, i - first), F.slice(found, first + 1, i - first), F.right),
                          F.right(F.get(gaps, i), size))
        after = F.concat(F.left(F.get(gaps, i + 1), size),
                         pieces(F.slice(found, i + 2, size), F.slice(gaps, i + 3, size), F.left))
        return F.right(before, size), F.left(after, size)

    def place(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            def located(m: Column, i: Column, start: Column) -> Column:
                before, after = around(found, gaps, i) if context else (F.lit(""), F.lit(""))
                wanted = wants_context(m)
                return F.struct(start.alias("start"), (start + F.char_length(m)).alias("end"), m.alias("text"),
                                F.when(wanted, before).otherwise("").alias("before"),
                                F.when(wanted, after).otherwise("").alias("after"))

            lengths = F.transform(found, lambda m, i: (F.char_length(F.get(gaps, i)) + F.char_length(m)).cast("long"))
            return let(_sums_before(lengths), lambda sums: F.transform(found, lambda m, i: let(
                F.get(sums, i) + F.char_length(F.get(gaps, i)), lambda start: located(m, i, start))))

        return F.when(F.size(found) > 0, let(F.split(whole_text(text), pattern, -1), with_gaps))

    empty = F.array().cast("array<struct<start:bigint,end:bigint,text:string,before:string,after:string>>")
    return F.coalesce(let(F.regexp_extract_all(whole_text(text), F.lit(pattern), F.lit(0)), place), empty)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
