"""Column helpers on small hand-built rows, including awkward ones."""

import datetime as dt


from emberline.functions.dates import CALL_DATE_FORMATS, INSPECTION_DATE_FORMATS, parse_date
from emberline.functions.text import distinct_tokens, scrub_street, street_with_type, strip


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_removes_tabs_and_newlines(spark):
    got = one(spark, [(" \tA B\r\n",), (None,), ("",)], "s string", strip("s"))
    assert got == ["A B", None, ""]


def test_scrub_street_order_matters(spark):
    rows = [("OAK ST, RVT",), ("OAK ST, R",), ("OAK, ST",), ("OAK ST #2\t",), ("OAK ST / ELM AVE",),
            ("OAK ST, RVT #4 / X",), (None,)]
    got = one(spark, rows, "s string", scrub_street(strip("s")))
    assert got == ["OAK ST", "OAK ST", "OAK ST", "OAK ST", "OAK ST", "OAK ST", None]


def test_street_type_rewrites_whole_token_only(spark):
    rows = [("OAK", " AV "), ("OAK", "AVE"), ("OAK", None), (None, "ST"), ("ELM,", "PL")]
    got = one(spark, rows, "s string, t string", scrub_street(street_with_type("s", "t")))
    assert got == ["OAK AVE", "OAK AVE", "OAK", None, "ELM PL"]


def test_call_dates_three_formats(spark):
    rows = [("2015-05-22",), ("10/06/2016",), ("10/06/16",), ("2015-02-30",), ("junk",), (None,)]
    got = one(spark, rows, "s string", parse_date("s", CALL_DATE_FORMATS))
    assert got == [dt.date(2015, 5, 22), dt.date(2016, 10, 6), dt.date(2016, 10, 6), None, None, None]


def test_inspection_dates_with_time(spark):
    rows = [("2015-03-16T10:11:12",), ("03/16/2015",), ("2015-03-16",), ("16/03/2015",)]
    got = one(spark, rows, "s string", parse_date("s", INSPECTION_DATE_FORMATS))
    assert got == [dt.date(2015, 3, 16)] * 3 + [None]


def test_distinct_tokens_keep_empty_and_case(spark):
    rows = [("b :: a :: b",), ("A ::  :: a",), (None,), ("x :: ",)]
    got = one(spark, rows, "v string", distinct_tokens("v"))
    assert got == [["a", "b"], ["", "A", "a"], [], ["", "x"]]
