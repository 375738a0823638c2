"""Streaming jobs over a folder of tables: each keeps its table and progress per folder."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from ..sources.files import latest_versions, write_and_read
from ..sources.tables import read_table, table_location
from ..streaming import jobs as S


def _paths(spark: SparkSession, name: str, root: str, source: str) -> tuple[str, str]:
    """Table and progress of a stream over one input folder, so a later process goes on with it.

    A stream reads each file once. When a file that it may have read has changed or gone, its
    table no longer tells what the input holds, so the stream starts over with a new one.
    """
    place = table_path(spark, name, root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source).select(
        "path", "length", "modificationTime")
    known = latest_versions(spark, f"{place}/files")
    seen = spark.read.parquet(*known) if known else None
    if seen is not None and seen.drop("start").exceptAll(files).isEmpty():
        start = seen.first().start
    else:
        start = f"{time.time_ns():020d}"
    write_and_read(spark, files.withColumn("start", F.lit(start)), f"{place}/files")
    return f"{place}/{start}/table", f"{place}/{start}/checkpoint"


def stream_incident_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated cleaned calls kept current by a stream over the call rows."""
    source = table_location(root, "incidents")
    out, cp = _paths(spark, "stream_incident_dedup", root, source)
    return S.dedup_calls(spark, source, out, cp)


def stream_incident_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-address daily call counts maintained by a stream."""
    source = table_location(root, "incidents")
    out, cp = _paths(spark, "stream_incident_daily_rollup", root, source)
    return S.daily_rollup(spark, source, out, cp)


def stream_area_year_labels(spark: SparkSession, root: str) -> DataFrame:
    """Block-group x year labels maintained by a stream through static crosswalks."""
    source = table_location(root, "incidents")
    out, cp = _paths(spark, "stream_area_year_labels", root, source)
    return S.area_year_labels(spark, source, read_table(spark, root, "assessments"),
                              read_table(spark, root, "parcels"), out, cp)


def stream_lien_landing(spark: SparkSession, root: str) -> DataFrame:
    """Lien records landed exactly once from streamed API pages."""
    source = table_location(root, "lien_pages")
    out, cp = _paths(spark, "stream_lien_landing", root, source)
    return S.land_liens(spark, source, out, cp)
