"""Publishing jobs: scores with parcels and geography, exports and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import report as R
from ..operators.assessments import clean_assessments_commercial
from ..operators.evaluate import confusion_matrix, run_metrics
from ..session import table_path
from ..sources.files import read_csv, read_runs, write_and_read, write_csv, write_run_partition
from .common import Sources

PUBLISHED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in R.PUBLISHED_COLUMNS[:10]]
    + [T.StructField(c, T.DoubleType()) for c in ("risk_score", "x", "y")])

EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("parid", "address", "propertycity", "geo_name_zipcode",
                                                "muni_desc", "fire_district", "geo_name_nhood",
                                                "use_desc", "state_desc", "classdesc")]
    + [T.StructField(c, T.DoubleType()) for c in ("risk_score", "x", "y")]
    + [T.StructField("band", T.IntegerType())])

ARCHIVED_SCORES = T.StructType([
    T.StructField("house_number", T.StringType()), T.StructField("street", T.StringType()),
    T.StructField("risk_score", T.DoubleType()), T.StructField("run_id", T.StringType())])

METRICS_COLUMNS = ("run_id", "cutoff", "tn", "fp", "fn", "tp", "accuracy", "precision",
                   "recall", "f1", "kappa", "hard_auc")


def publish_address_scores(spark: SparkSession, root: str, scores: DataFrame,
                           descriptors: dict[str, str] | None = None) -> DataFrame:
    """Publish address scores as the new version of the CSV table and read it back.

    ``scores`` has house_number, street and risk_score, and the columns that
    ``descriptors`` maps published columns to.
    """
    s = Sources(spark, root)
    commercial = clean_assessments_commercial(s.raw.assessments, extra_columns=("propertycity",))
    df = R.publish_scores(scores, commercial, s.raw.parcels, descriptors=descriptors)
    return read_csv(spark, write_csv(df, table_path(spark, "published_scores")), PUBLISHED_SCHEMA)


def published_scores(spark: SparkSession) -> DataFrame:
    """The published table as the last run left it, for dashboards that run apart from the jobs."""
    return read_csv(spark, table_path(spark, "published_scores"), PUBLISHED_SCHEMA)


def publish_over_last_run(spark: SparkSession, root: str, scores: DataFrame) -> DataFrame:
    """Publish address scores in place of the last run's, and show how every parcel's risk band moved."""
    # Publishing replaces the files that the last run's scores are read from.
    previous = write_and_read(spark, published_scores(spark).select("parid", "risk_score").distinct(),
                              table_path(spark, "previous_scores"))
    return R.band_changes(previous, publish_address_scores(spark, root, scores))


def export_filtered_scores(spark: SparkSession, published: DataFrame,
                           band_range=R.BAND_RANGE, facets: dict | None = None) -> DataFrame:
    """Export the dashboard's filtered rows as one headered CSV folder; read back."""
    rows = R.dashboard_filter(R.with_band(published), band_range, facets)
    out = write_csv(rows.select(*EXPORT_SCHEMA.names), table_path(spark, "filtered_export"))
    return read_csv(spark, out, EXPORT_SCHEMA)


def score_snapshot(spark: SparkSession, published: DataFrame, run_id: str | None = None) -> DataFrame:
    """Store the run's scores under its run id (replacing only that run); read the store back."""
    run = run_id or dt.date.today().strftime("%Y-%m-%d")
    out = table_path(spark, "score_snapshots")
    write_run_partition(published, out, run)
    schema = T.StructType(list(PUBLISHED_SCHEMA.fields) + [T.StructField("run_id", T.StringType())])
    return read_runs(spark, out, schema).select("run_id", *[f.name for f in PUBLISHED_SCHEMA.fields])


def review_score_runs(spark: SparkSession, root: str, runs: dict[str, DataFrame], months: int = 12) -> DataFrame:
    """Archive address scores under their run dates, and hold the archived runs against later fires."""
    store = table_path(spark, "address_score_archive", root)
    for run_date, scores in runs.items():
        write_run_partition(scores.select(*ARCHIVED_SCORES.names[:3]), store, run_date)
    archived = read_runs(spark, store, ARCHIVED_SCORES).where(F.col("run_id").isin(*runs)).withColumn(
        "run_date", F.to_date("run_id"))
    return R.score_hindsight(archived, Sources(spark, root).clean_incidents("commercial"), [*runs], months)


def log_run_metrics(spark: SparkSession, scored: DataFrame, run_id: str, cutoff: str,
                    label: str = "label", pred: str = "pred") -> DataFrame:
    """Add (or replace) this run's row of counts and metrics in the metrics log; read it back."""
    row = (run_metrics(confusion_matrix(scored, label, pred))
           .select(F.to_date(F.lit(cutoff)).alias("cutoff"), *METRICS_COLUMNS[2:]))
    out = table_path(spark, "run_metrics_log")
    write_run_partition(row, out, run_id)
    schema = T.StructType([T.StructField("cutoff", T.DateType())]
                          + [T.StructField(c, T.LongType()) for c in ("tn", "fp", "fn", "tp")]
                          + [T.StructField(c, T.DoubleType()) for c in METRICS_COLUMNS[6:]]
                          + [T.StructField("run_id", T.StringType())])
    return read_runs(spark, out, schema).select(*METRICS_COLUMNS)
