"""Public, block-level calls and the fire risk learned from them."""

import datetime as dt

import pytest

from emberline.operators import blocks as B
from emberline.operators import trees as T
from emberline.plans import public

SMALL = T.ForestPreset(5, 4)


def day(text):
    return dt.date.fromisoformat(text)


def test_an_address_lies_where_most_of_its_parcels_do(spark):
    assessments = spark.createDataFrame(
        [("a", "1", "A ST"), ("a", "1", "A ST"), ("b", "1", "A ST"), ("c", "1", "A ST"), ("d", "2", "A ST"),
         ("e", "2", "A ST"), ("f", None, "A ST"), ("g", "3", "A ST")],
        "parid string, propertyhousenum string, propertyaddress string")
    parcels = spark.createDataFrame(
        [("a", 1, 1000), ("a", 1, 1000), ("b", 2, 1000), ("c", 2, 1000), ("d", 5, 2000), ("e", 5, 1000), ("f", 1, 1000),
         ("g", None, 1000)], "pin string, tractce10 int, blockce10 int")
    found = B.address_blocks(assessments, B.parcel_blocks(parcels)).where("house_number is not null").collect()
    assert {(r.house_number, r.tract, r.block) for r in found} == {("1", 2, 1000), ("2", 5, 1000)}


def test_periods_count_up_to_their_start_and_look_for_fires_until_their_end(spark):
    calls = spark.createDataFrame(
        [(1, 1000, day("2016-01-01"), 1, 2), (1, 1000, day("2017-01-01"), 0, 3), (1, 1000, day("2018-01-01"), 1, 1),
         (1, 1000, day("2018-01-02"), 1, 9), (None, None, day("2016-05-05"), 1, 4)],
        "tract int, block int, call_date date, fire int, n_calls long")
    findings = spark.createDataFrame([("a", day("2017-01-01")), ("x", day("2015-01-01")), ("a", None)],
                                     "parcel string, inspection_date date")
    blocks = spark.createDataFrame([("a", 1, 1000), ("b", 2, 1000)], "parid string, tract int, block int")
    profile = blocks.select("tract", "block")
    found = B.block_period_rows(calls, findings, profile, blocks, "2018-01-01", 12, 2).collect()
    assert {(r.tract, r.period): (r.calls, r.fires, r.inspections, r.fire) for r in found} == {
        (1, 0): (5, 2, 1, 1), (1, 1): (2, 2, 0, 0), (2, 0): (0, 0, 0, 0), (2, 1): (0, 0, 0, 0)}


def test_public_run_scores_every_block_once_and_the_same_again(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, again = [public.public_risk_run(spark, root, preset=SMALL).collect() for _ in range(2)]
    blocks = B.parcel_blocks(spark.read.parquet(f"{root}/parcels.parquet")).select("tract", "block").distinct()
    assert {(r.tract, r.block) for r in first} == {(r.tract, r.block) for r in blocks.collect()}
    assert len(first) == blocks.count()
    assert all(0 <= r.risk_score <= 1 and r.fire_pred == (r.risk_score >= 0.5) for r in first)
    scores = lambda rows: {(r.tract, r.block): r.risk_score for r in rows}
    assert scores(again) == pytest.approx(scores(first))
