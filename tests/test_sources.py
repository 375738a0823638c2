"""Landed-file readers: JSON pages, JSON matrices and CSV with inferred types."""

import json

import pytest

from emberline.operators.columns import match_columns
from emberline.sources.census import clean_census_table, read_json_matrix
from emberline.sources.exports import land_exports
from emberline.sources.files import read_csv_inferred
from emberline.sources.liens import lien_records, read_lien_pages_json
from emberline.sources.tables import census_codes


def test_json_pages_flatten_with_repeats(spark, tmp_path):
    # Made-up lien pages: the second overlaps the first by one record.
    rec = lambda pin, year: {"pin": pin, "tax_year": year, "amount": 10.5, "satisfied": False,
                             "lien_description": "WATER", "municipality": "Riverton"}
    pages = [{"page_id": 1, "result": {"total": 3, "offset": 0, "records": [rec("A", 2010), rec("B", 2007)]}},
             {"page_id": 2, "result": {"total": 3, "offset": 1, "records": [rec("A", 2010), rec("C", None)]}},
             {"page_id": 3, "result": {"total": 3, "offset": 2, "records": None}}]
    for p in pages:
        (tmp_path / f"page{p['page_id']}.json").write_text(json.dumps(p, indent=1))
    got = lien_records(read_lien_pages_json(spark, str(tmp_path)), keep_page_id=True)
    assert sorted((r.page_id, r.pin) for r in got.collect()) == [(1, "A"), (2, "A")]


def test_json_matrix_to_census_table(spark, tmp_path):
    # Made-up census answer: header of codes, then rows; one empty count.
    doc = [["B25002_001E", "B25002_002E", "B25002_003E", "state", "county", "tract", "block group"],
           ["10", "7", "3", "42", "003", "010300", "1"], ["5", "", "5", "42", "003", "010300", "2"]]
    (tmp_path / "occ.json").write_text(json.dumps(doc))
    raw = read_json_matrix(spark, str(tmp_path / "occ.json"), [*census_codes("acs_occupancy"), "tract", "block_group"])
    assert raw.columns[-1] == "block_group"
    got = sorted(tuple(r) for r in clean_census_table(raw, "acs_occupancy").collect())
    assert got == [(10300, 1, 7, 3), (10300, 2, None, 5)]


def test_answers_follow_their_own_headers(spark, tmp_path):
    # Made-up answers: two orders of columns, one of them without the last count, and one without rows.
    for name, answer in {"a": [["B1", "Tract", "block group", "B2"], ["1", "7", "1", "2"]],
                         "sub/b": [["block group", "b1", "tract"], ["2", None, "7"], ["3", "5", "7"]], "c": [["tract"]]}.items():
        (tmp_path / "sub").mkdir(exist_ok=True)
        (tmp_path / f"{name}.json").write_text(json.dumps(answer, indent=1))
    found = read_json_matrix(spark, str(tmp_path), ["tract", "block_group", "b1", "b2"])
    assert sorted(map(tuple, found.collect()), key=str) == [("7", "1", "1", "2"), ("7", "2", None, None), ("7", "3", "5", None)]


def test_later_exports_follow_the_first(spark, tmp_path):
    # Made-up exports: the second has its columns in another order, a new one, and values that don't fit.
    exports = {"1": "id,area,note,name\na,1.5,,x\nb,2,,\"y, z\"\nc,,,\n", "2": "name,area,id,extra\nx,3 sqft,a,1\nw,7,d,2\n,,e,\n",
               "3": "id,area\nq,1\n"}
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_text(text)
    path, table = lambda *names: {n: str(tmp_path / f"{n}.csv") for n in names}, str(tmp_path / "table")
    for _ in range(2):
        landed = land_exports(spark, table, path("1", "2"))
        assert landed.dtypes == [("id", "string"), ("area", "double"), ("name", "string"), ("run_id", "string")]
        assert sorted(map(tuple, landed.collect()), key=str) == [
            ("a", 1.5, "x", "1"), ("b", 2.0, "y, z", "1"), ("c", None, None, "1"), ("d", 7.0, "w", "2"), ("e", None, None, "2")]
        aside = spark.read.parquet(f"{table}/set_aside").select("id", "area", "misfits").collect()
        assert [tuple(r) for r in aside] == [("a", "3 sqft", ["area"])]
    with pytest.raises(ValueError, match="export 3 lacks the columns .'name'"):
        land_exports(spark, table, path("3"))


def test_columns_are_matched_by_pattern(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Tax Year` int, pin int, pin_old int")
    assert match_columns(df, {"pin": "pin", "tax_year": "tax[_ ]?year"}).first().asDict() == {"pin": 2, "tax_year": 1}
    for pattern, found in (("pin.*", "'pin', 'pin_old'"), ("ward", "none")):
        with pytest.raises(ValueError, match=found):
            match_columns(df, {"x": pattern})


def test_inferred_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,score,name\n1,0.5,x\n2,,\"y, z\"\n")
    df = read_csv_inferred(spark, str(tmp_path / "a.csv"))
    assert dict(df.dtypes) == {"id": "int", "score": "double", "name": "string"}
    assert df.count() == 2
