"""Streaming jobs over arriving call rows and lien pages.

Each job reads its source folder as a file stream with a declared schema,
keeps the state it needs in the checkpoint (distinct keys, per-day code sets,
seen page ids), and writes with exactly-once semantics: file sinks commit
through their metadata log. Tables whose rows change are logs of updates, and
readers take each key's newest row, so replaying a batch after a failure gives
the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import geography as G
from ..operators import assessments as A
from ..operators.incidents import normalized_recent, scoped_calls
from ..functions.text import starts_with_digit
from ..sources.files import write_and_read
from ..sources.liens import lien_records
from ..sources.tables import INCIDENTS, LIEN_PAGES

CALL_KEY = ["house_number", "street", "call_date", "code"]


def stream_path(path: str) -> str:
    """A file-stream path: folders stay, a single file becomes a one-file glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))


def cleaned_call_stream(calls: DataFrame) -> DataFrame:
    """Per-row cleaning of recent-layout calls (residential rules, no rare-code rule)."""
    rows = scoped_calls(normalized_recent(calls), "residential")
    return rows.select(*CALL_KEY, starts_with_digit("code").alias("fire"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def _start(df: DataFrame, checkpoint: str, mode: str, sink=None, path: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def dedup_calls(spark: SparkSession, source: str, out: str, checkpoint: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicated cleaned calls, current after every arrival; returns the table.

    The distinct keys are the streaming state; with no watermark no row is
    ever dropped for arriving late, however old its date.
    """
    calls = cleaned_call_stream(read_stream(spark, source, INCIDENTS, files_per_trigger))
    _run(_start(calls.dropDuplicates(CALL_KEY), checkpoint, "append", path=out))
    return spark.read.parquet(out).select(*CALL_KEY, "fire")


def _log_updates(out: str):
    """foreachBatch sink that appends a micro-batch's changed rows under its number.

    A batch repeated after a failure appends equal rows, which do no harm.
    """
    def sink(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("append").parquet(out)

    return sink


def _current_rows(spark: SparkSession, out: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row of every key in a log of updates."""
    newest = F.max_by(F.struct(*values), "batch").alias("row")
    return spark.read.parquet(out).groupBy(*keys).agg(newest).select(*keys, "row.*")


def daily_rollup(spark: SparkSession, source: str, out: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Per-address daily call counts and fire flag; returns the table.

    State per address-day is its set of distinct codes (plus a null-code
    flag), so a late or repeated row changes only its own day.
    """
    calls = cleaned_call_stream(read_stream(spark, source, INCIDENTS, files_per_trigger))
    calls = calls.filter(F.col("house_number").isNotNull() & F.col("street").isNotNull())
    agg = (calls.groupBy("house_number", "street", "call_date")
           .agg(F.collect_set("code").alias("_codes"), F.max(F.col("code").isNull().cast("int")).alias("_null"),
                F.max("fire").alias("fire")))
    fire_codes = F.size(F.filter("_codes", lambda c: c.startswith("1")))
    n_calls = (F.size("_codes") + F.col("_null")).cast("bigint")
    rollup = agg.select("house_number", "street", "call_date", n_calls.alias("n_calls"),
                        (n_calls - fire_codes).cast("bigint").alias("nonfire_calls"),
                        F.col("fire").cast("int").alias("fire"))
    keys = ["house_number", "street", "call_date"]
    _run(_start(rollup, checkpoint, "update", sink=_log_updates(out)))
    return _current_rows(spark, out, keys, ["n_calls", "nonfire_calls", "fire"])


def area_year_labels(spark: SparkSession, source: str, assessments: DataFrame, parcels: DataFrame,
                     out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Block-group x year fire labels kept current as calls arrive; returns the table.

    The address -> block group lookup is written once and joined to the stream.
    The state has one small entry per distinct call and one per block-group-year.
    """
    groups = write_and_read(spark, G.address_block_groups(
        A.address_parcel_crosswalk(assessments), G.parcel_crosswalk(parcels)), f"{out}-lookup")
    calls = cleaned_call_stream(read_stream(spark, source, INCIDENTS, files_per_trigger))
    placed = calls.join(groups, ["house_number", "street"]).dropDuplicates(["tract", "block_group", "call_date", "code"])
    agg = (placed.groupBy("tract", "block_group", F.year("call_date").alias("year"))
           .agg(F.max("fire").alias("fire"),
                F.min(F.when(F.col("fire") == 1, F.col("call_date"))).alias("first_fire"),
                F.count("*").alias("n_calls")))
    labels = agg.select("tract", "block_group", "year", F.col("fire").cast("int"), "first_fire", "n_calls")
    keys = ["tract", "block_group", "year"]
    _run(_start(labels, checkpoint, "update", sink=_log_updates(out)))
    return _current_rows(spark, out, keys, ["fire", "first_fire", "n_calls"])


def land_liens(spark: SparkSession, source: str, out: str, checkpoint: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Append lien records of arriving pages exactly once; returns the landed table.

    Seen page ids are streaming state, so a page processed again after a
    restart (or delivered twice) lands at most once; the file sink commits
    each batch once through its metadata log.
    """
    pages = read_stream(spark, source, LIEN_PAGES, files_per_trigger).dropDuplicates(["page_id"])
    _run(_start(lien_records(pages, keep_page_id=True), checkpoint, "append", path=out))
    return spark.read.parquet(out)
