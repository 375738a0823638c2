"""Residential jobs: the block group x year panel and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import panel
from ..operators.liens import clean_liens
from ..session import table_path
from ..sources.files import write_and_read
from .common import Sources

FIRST_YEAR = panel.FIRST_YEAR
LAST_YEAR = panel.LAST_YEAR


def incident_block_groups(spark: SparkSession, root: str) -> DataFrame:
    """Residential calls mapped through address and parcel to block groups."""
    return Sources(spark, root).placed_calls()


def first_fire_dates(spark: SparkSession, root: str) -> DataFrame:
    """Earliest fire date and fire days per block group and year."""
    return panel.first_fire_dates(Sources(spark, root).placed_calls())


def area_profile(spark: SparkSession, root: str) -> DataFrame:
    """Block-group profile with category modes, mean measures and census counts."""
    return Sources(spark, root).area_profile()


def _written(s: Sources, name: str, df: DataFrame) -> DataFrame:
    """An input that several parts of a job use, written once so that its raw tables are read once."""
    return write_and_read(s.spark, df, table_path(s.spark, name))


def _labels(s: Sources, first_year: int, last_year: int, placed_calls: DataFrame | None = None) -> DataFrame:
    return panel.fire_labels(s.area_profile(), s.placed_calls() if placed_calls is None else placed_calls, first_year, last_year)


def area_year_fire_labels(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """Dense fire labels for every profiled block group and year."""
    return _labels(Sources(spark, root), first_year, last_year)


def censored_code_counts(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                         last_year: int = LAST_YEAR) -> DataFrame:
    """Non-fire calls per block group, year and code up to the first fire."""
    s = Sources(spark, root)
    calls = _written(s, "placed_calls", s.placed_calls())
    return panel.censored_code_counts(calls, _labels(s, first_year, last_year, calls))


def censored_result_counts(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR) -> DataFrame:
    """Inspections per block group, year and result up to the first fire."""
    s = Sources(spark, root)
    return panel.censored_result_counts(s.placed_findings(), _labels(s, first_year, last_year))


def violation_token_counts(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR) -> DataFrame:
    """Inspections per block group, year and violation token up to the first fire."""
    s = Sources(spark, root)
    return panel.violation_token_counts(s.placed_findings(), _labels(s, first_year, last_year))


def lien_year_measures(spark: SparkSession, root: str) -> DataFrame:
    """Lien amount, satisfied liens and counts by type per block group and tax year."""
    s = Sources(spark, root)
    return panel.lien_year_measures(clean_liens(s.lien_records(), s.address_parcels()),
                                    s.parcel_groups())


def build_area_year_panel(s: Sources, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """The panel over one folder's sources; each input is read and placed once."""
    placed_calls = _written(s, "placed_calls", s.placed_calls())
    placed_findings = _written(s, "placed_findings", s.placed_findings())
    profile = _written(s, "area_profile", s.area_profile())
    labels = panel.fire_labels(profile, placed_calls, first_year, last_year)
    liens = panel.lien_year_measures(clean_liens(s.lien_records(), s.address_parcels()),
                                     s.parcel_groups())
    return panel.area_year_panel(
        labels,
        panel.censored_code_counts(placed_calls, labels),
        panel.censored_result_counts(placed_findings, labels),
        panel.violation_token_counts(placed_findings, labels),
        liens, profile)


def area_year_panel(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                    last_year: int = LAST_YEAR) -> DataFrame:
    """The residential modelling panel, written partitioned by year and read back."""
    df = build_area_year_panel(Sources(spark, root), first_year, last_year)
    return write_and_read(spark, df, table_path(spark, "area_year_panel"), ["year"])


def area_year_fire_counts(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """Fire flag, first fire and censored call and inspection counts per block group and year."""
    s = Sources(spark, root)
    return panel.area_year_fire_counts(s.parcel_groups(), _written(s, "placed_calls", s.placed_calls()),
                                       s.placed_findings(), first_year, last_year)
