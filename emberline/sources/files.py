"""Writers for job outputs: parquet tables, CSV exports, snapshots and logs.

Every write makes a new version in a hidden folder beside the table, and returns it. It stays
as it is, so a result stays readable while a later process replaces the table.
Published tables also hold the newest version's rows themselves: any reader that
opens their folder sees exactly those. Nothing is ever deleted; files that
are replaced move to the hidden folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Readers skip folders whose names start like this.
_HIDDEN = "_versions"


def _versions_of(table: str) -> str:
    place, _, name = table.rstrip("/").rpartition("/")
    return f"{place}/{_HIDDEN}/{name}"


def new_version(table: str, kind: str = "version") -> str:
    """Folder for a new version of a table; later versions sort after earlier ones."""
    return f"{_versions_of(table)}/{kind}={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_versions(spark: SparkSession, tables: str) -> list[str]:
    """Newest complete version of every table that the path pattern fits."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_versions_of(tables)}/version=*/_SUCCESS")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = sorted(status.getPath().getParent().toString() for status in system.globStatus(pattern) or [])
    return sorted({version.rpartition("/")[0]: version for version in complete}.values())


def replace_rows(spark: SparkSession, table: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a folder, and make its data files those of ``table``.

    Only data files are exchanged; whatever else lies in the table's folder stays.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    incoming, replaced = path(new_version(table, "incoming")), path(new_version(table, "replaced"))
    write(incoming.toString())
    system = incoming.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in (path(table), replaced):
        system.mkdirs(folder)
    for source, target in ((path(table), replaced), (incoming, path(table))):
        for name in [status.getPath().getName() for status in system.listStatus(source)]:
            if name.startswith("part-") and not system.rename(path(source, name), path(target, name)):
                raise OSError(f"could not move {name} from {source} to {target}")


def write_and_read(spark: SparkSession, df: DataFrame, table: str, partition_by=None, publish: bool = False) -> DataFrame:
    """Write a table and return the written version, which also cuts the lineage.

    With ``publish``, the table's folder itself holds the same rows afterwards.
    """
    path = new_version(table)
    df.write.partitionBy(*partition_by or []).parquet(path)
    # With its path as the base, the version does not become a column.
    written = spark.read.option("basePath", path).schema(df.schema).parquet(path).select(*df.columns)
    if publish:
        replace_rows(spark, table, lambda folder: written.write.parquet(folder))
    return written


def write_csv(df: DataFrame, table: str) -> str:
    """Publish a headered CSV folder so that reading it back is exact; returns the new version's path.

    Empty strings are quoted and nulls are left empty; white space and line
    breaks inside values are preserved by quoting.
    """
    def write(rows: DataFrame, path: str) -> None:
        (rows.write
         .option("header", True)
         .option("quoteAll", False)
         .option("escape", '"')
         .option("nullValue", "")
         .option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .csv(path))

    path = new_version(table)
    write(df, path)
    replace_rows(df.sparkSession, table, lambda folder: write(read_csv(df.sparkSession, path, df.schema), folder))
    return path


# Null marker for reading: an unquoted empty field is null, while a quoted
# empty field ("") stays an empty string. The marker is a control character
# that text exports never contain.
_READ_NULL = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             encoding: str = "UTF-8") -> DataFrame:
    """Read a headered CSV folder with a declared schema.

    Reads back what ``write_csv`` wrote: empty strings and nulls stay apart.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("encoding", encoding)
            .option("nullValue", _READ_NULL)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a headered CSV with every column type inferred (small lookup files only)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("escape", '"').option("multiLine", True).option("encoding", encoding).csv(path))


def write_run_partition(df: DataFrame, store: str, run_id: str) -> DataFrame:
    """Store rows under one run id, in place of that run's earlier rows; returns them read back."""
    return write_and_read(df.sparkSession, df, f"{store}/run_id={quote(run_id, safe="")}", publish=True)


def read_runs(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """The current rows of every run in a store, with a declared schema (run id as text)."""
    paths = latest_versions(spark, f"{store}/run_id=*")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/{_HIDDEN}").parquet(*paths).select(*schema.names)
