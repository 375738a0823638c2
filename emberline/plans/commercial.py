"""Commercial jobs: address profiles and address x call-day features."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import commercial as K
from ..operators.columns import drop_sparse_columns as _drop_sparse
from ..operators.incidents import call_accounting as _call_accounting
from ..operators.incidents import recover_lost_calls as _recover_lost_calls
from ..operators.order import forward_fill
from .common import Sources

AS_OF = "2018-01-01"
MONTHS = K.HOLDOUT_MONTHS


class CommercialInputs:
    """The commercial segment's cleaned inputs of one folder, built when first used."""

    def __init__(self, spark: SparkSession, root: str):
        self.sources = Sources(spark, root)

    @cached_property
    def parcels(self) -> DataFrame:
        return self.sources.commercial()

    @cached_property
    def profile(self) -> DataFrame:
        return K.address_profile(self.parcels)

    @cached_property
    def all_calls(self) -> DataFrame:
        return self.sources.clean_incidents("commercial")

    @cached_property
    def calls(self) -> DataFrame:
        return K.profiled_calls(self.all_calls, self.profile)

    @cached_property
    def findings(self) -> DataFrame:
        return K.inspections_at_addresses(self.sources.findings("commercial"), self.parcels)

    def days(self) -> DataFrame:
        return K.address_incident_days(self.calls, self.findings)

    def day_features(self, as_of: str, months: int) -> DataFrame:
        return K.address_day_features(self.calls, self.findings, self.profile, self.days(), as_of, months)


def address_day_features(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS) -> DataFrame:
    """Codes, inspections and profile per commercial address and call day, for training and test."""
    return CommercialInputs(spark, root).day_features(as_of, months)


def address_profile(spark: SparkSession, root: str) -> DataFrame:
    """Static profile per commercial address."""
    return CommercialInputs(spark, root).profile


def tied_address_categories(spark: SparkSession, root: str) -> DataFrame:
    """Address categories that only the tie rule of the profile could settle, with all tied values."""
    return K.tied_address_categories(CommercialInputs(spark, root).parcels)


def incident_inspection_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each commercial call paired with the earlier inspections of its year."""
    c = CommercialInputs(spark, root)
    return K.incident_inspection_pairs(c.calls, c.findings)


def address_incident_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily call rollup per commercial address with inspections to date."""
    return CommercialInputs(spark, root).days()


def missing_addresses(spark: SparkSession, root: str, as_of: str = AS_OF,
                      months: int = MONTHS) -> DataFrame:
    """Profiled addresses without a call in the trailing window, as zero rows."""
    c = CommercialInputs(spark, root)
    return K.missing_addresses(c.profile, c.all_calls, as_of, months)


def trailing_holdout_split(spark: SparkSession, root: str, as_of: str = AS_OF,
                           months: int = MONTHS) -> DataFrame:
    """Address-days split into training and test rows around the cutoff."""
    return K.trailing_holdout_split(CommercialInputs(spark, root).days(), as_of, months)


def forward_fill_features(spark: SparkSession, root: str) -> DataFrame:
    """Address measures with gaps filled from the previous address in order."""
    prof = CommercialInputs(spark, root).profile.select(
        "house_number", "street", "lot_area", "sale_price", "land_value", "building_value")
    return forward_fill(prof, ["lot_area", "sale_price", "land_value", "building_value"],
                        ["house_number", "street"])


def drop_sparse_columns(spark: SparkSession, root: str, min_count: int = 4000,
                        min_fraction: float = 0.15) -> DataFrame:
    """Which assessment columns are filled enough to keep."""
    return _drop_sparse(Sources(spark, root).raw.assessments, min_count, min_fraction)


def address_year_history(spark: SparkSession, root: str) -> DataFrame:
    """Yearly call, fire and inspection history of every profiled commercial address."""
    c = CommercialInputs(spark, root)
    return K.address_year_history(c.calls, c.findings)


def call_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Raw calls by source, year and what becomes of them in the commercial model."""
    c = CommercialInputs(spark, root)
    raw = c.sources.raw
    return _call_accounting(raw.incidents, raw.incidents_legacy, c.profile, raw.assessments)


def recover_lost_calls(spark: SparkSession, root: str) -> DataFrame:
    """Raw calls at no assessed address, with the street they most likely mean."""
    raw = Sources(spark, root).raw
    return _recover_lost_calls(raw.incidents, raw.incidents_legacy, raw.assessments)


def violations_before_fires(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS) -> DataFrame:
    """Share of inspection visits that a fire follows, per violation cited and without it."""
    c = CommercialInputs(spark, root)
    return K.violations_before_fires(c.calls, c.findings, as_of, months)
