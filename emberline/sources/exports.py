"""Landing of successive exports of one table, whose layout may drift.

The first export settles which columns are kept and their types. Later exports are read by
their own headers and held against that layout: rows that fit are landed, the others
are set aside with the names of the columns that don't, for someone to look at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.columns import drop_sparse_columns, kept_columns
from .files import latest_versions, read_csv_inferred, read_runs, write_and_read, write_run_partition


def _layout(spark: SparkSession, table: str, first: str, min_fraction: float, protect: tuple[str, ...]) -> T.StructType:
    """The settled layout, or that of the ``first`` export if nothing is landed yet."""
    if not latest_versions(spark, f"{table}/layout"):
        rows = read_csv_inferred(spark, first)
        # A share alone decides, so that a small first export settles the same columns as a large one.
        kept = set(kept_columns(drop_sparse_columns(rows, rows.count() + 1, min_fraction, protect)))
        fields = [(f.name, f.dataType.simpleString()) for f in rows.schema if f.name in kept]
        write_and_read(spark, spark.createDataFrame([(i, *f) for i, f in enumerate(fields)],
                                                    "position int, name string, type string"), f"{table}/layout")
    settled = spark.read.parquet(*latest_versions(spark, f"{table}/layout")).orderBy("position").collect()
    return T.StructType.fromDDL(", ".join(f"`{r.name}` {r.type}" for r in settled))


def land_exports(spark: SparkSession, table: str, exports: dict[str, str], min_fraction: float = 0.15,
                 protect: tuple[str, ...] = ()) -> DataFrame:
    """Land headered CSV exports (export id -> path), in order; returns all landed rows with their ``run_id``.

    Columns filled in less than ``min_fraction`` of the first export are dropped, but for those in ``protect``.
    An export that lacks a settled column raises an error; new columns are ignored. Landing
    an export again replaces its own rows.
    """
    layout = _layout(spark, table, next(iter(exports.values())), min_fraction, protect)
    for export, path in exports.items():
        text = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        missing = [name for name in layout.names if name not in text.columns]
        if missing:
            raise ValueError(f"export {export} lacks the columns {missing}")
        typed = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in layout}
        misfits = F.filter(F.array(*[F.when(F.col(f"`{n}`").isNotNull() & c.isNull(), F.lit(n)) for n, c in typed.items()]),
                           lambda name: name.isNotNull())
        checked = text.select(*[F.col(f"`{n}`") for n in layout.names], misfits.alias("misfits"))
        write_run_partition(checked.where(F.size("misfits") == 0).select(*[c.alias(n) for n, c in typed.items()]),
                            f"{table}/landed", export)
        write_run_partition(checked.where(F.size("misfits") > 0), f"{table}/set_aside", export)
    return read_runs(spark, f"{table}/landed", T.StructType([*layout.fields, T.StructField("run_id", T.StringType())]))
