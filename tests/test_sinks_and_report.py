"""Sinks round-trip exactly; dashboard queries follow their filter and order rules."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from emberline.sources.files import read_csv, read_runs, write_and_read, write_csv, write_run_partition

SCHEMA = T.StructType([T.StructField("parid", T.StringType()), T.StructField("address", T.StringType()),
                       T.StructField("use_desc", T.StringType()), T.StructField("state_desc", T.StringType()),
                       T.StructField("geo_name_nhood", T.StringType()),
                       T.StructField("fire_district", T.StringType()),
                       T.StructField("risk_score", T.DoubleType())])

# Made-up published rows with awkward text: quotes, commas, line breaks,
# outer spaces, an empty string and nulls.
ROWS = [
    ("P1", ' 12 "OAK", ST ', "SHOP", "COMMERCIAL", "North", "D1", 0.31),
    ("P2", "7 ELM\nAVE", "", "COMMERCIAL", None, "D1", 0.3),
    ("P3", None, "SHOP", "INDUSTRIAL", "South", "D2", 0.0),
    ("P4", "9 ASH", None, "COMMERCIAL", "North", None, 1.0),
    ("P5", "9 ASH", "OFFICE", "COMMERCIAL", "North", "D2", None),
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df.limit(1), str(tmp_path / "out"))
    back = read_csv(spark, write_csv(df, str(tmp_path / "out")), SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_run_partitions_replace_only_their_run(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "snap")
    write_run_partition(df, path, "2018-01-01")
    write_run_partition(df.limit(2), path, "2018-02-01")
    write_run_partition(df, path, "2018-02-01")
    schema = T.StructType(list(SCHEMA.fields) + [T.StructField("run_id", T.StringType())])
    counts = {r.run_id: r["count"] for r in read_runs(spark, path, schema).groupBy("run_id").count().collect()}
    assert counts == {"2018-01-01": 5, "2018-02-01": 5}


def test_any_reader_sees_only_the_last_run(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    table, store, notes = str(tmp_path / "published"), str(tmp_path / "runs"), tmp_path / "published" / "notes.txt"
    first = write_csv(df, table)
    notes.write_text("made up: a file of someone else")
    write_csv(df.limit(2), table)
    assert read_csv(spark, table, SCHEMA).count() == 2 and read_csv(spark, first, SCHEMA).count() == len(ROWS)
    assert notes.exists()
    for run, rows in (("a b/1", df), ("2", df), ("2", df.limit(3))):
        write_run_partition(rows, store, run)
    plain = spark.read.parquet(store).groupBy(F.col("run_id").cast("string")).count().collect()
    assert {tuple(r) for r in plain} == {("a b/1", 5), ("2", 3)}
    earlier = write_and_read(spark, df, str(tmp_path / "scores"), publish=True)
    write_and_read(spark, df.limit(1), str(tmp_path / "scores"), publish=True)
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 1 and earlier.count() == len(ROWS)


def test_writers_leave_earlier_results_and_other_files(spark, tmp_path):
    foreign = tmp_path / "not_ours"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("data written by someone else")
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = write_and_read(spark, df, str(foreign), ["muni_desc"] if "muni_desc" in df.columns else None)
    write_and_read(spark, df.limit(1), str(foreign))
    assert first.count() == len(ROWS)
    assert (foreign / "keep.txt").read_text() == "data written by someone else"
