"""Cleaning jobs: one clean table per raw source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import incidents as I
from ..operators import inspections as P
from ..operators.liens import clean_liens as _clean_liens
from ..session import table_path
from ..sources.census import KEYS, read_json_matrix
from ..sources.census import land_census as merge_census
from ..sources.files import write_and_read
from ..sources.tables import census_codes
from .common import Sources


def clean_incidents(spark: SparkSession, root: str, segment: str = "residential") -> DataFrame:
    """Both call layouts harmonised, filtered and deduplicated; written as a table."""
    df = Sources(spark, root).clean_incidents(segment)
    return write_and_read(spark, df, table_path(spark, f"clean_incidents_{segment}"))


def normalize_incident_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned house number and street of every raw call row."""
    s = Sources(spark, root)
    return I.normalize_incident_addresses(s.raw.incidents, s.raw.incidents_legacy)


def clean_assessments_commercial(spark: SparkSession, root: str) -> DataFrame:
    """Non-residential parcels of the service area, one record per parcel."""
    return Sources(spark, root).commercial()


def clean_assessments_residential(spark: SparkSession, root: str) -> DataFrame:
    """Residential parcels of the city, one record per parcel."""
    return Sources(spark, root).residential()


def address_parcel_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Residential address -> parcel lookup."""
    return Sources(spark, root).address_parcels()


def parcel_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """City parcel -> census tract and block group."""
    return Sources(spark, root).parcel_groups()


def clean_inspections(spark: SparkSession, root: str, segment: str = "residential") -> DataFrame:
    """Dated inspection findings on in-scope parcels."""
    return Sources(spark, root).findings(segment)


def violation_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct violation tokens of each residential inspection finding."""
    return P.violation_multi_hot(Sources(spark, root).findings("residential"))


def land_lien_records(spark: SparkSession, root: str) -> DataFrame:
    """Lien records flattened from the landed API pages; written as a table."""
    df = Sources(spark, root).lien_records()
    return write_and_read(spark, df, table_path(spark, "lien_records"))


def clean_liens(spark: SparkSession, root: str) -> DataFrame:
    """City residential liens with the fields the panel uses, dated by tax year."""
    s = Sources(spark, root)
    return _clean_liens(s.lien_records(), s.address_parcels())


def land_census(spark: SparkSession, root: str) -> DataFrame:
    """The four census extracts merged into one count table; written as a table."""
    df = Sources(spark, root).census()
    return write_and_read(spark, df, table_path(spark, "census"))


def land_census_answers(spark: SparkSession, answers: dict[str, str]) -> DataFrame:
    """The census service's JSON answers merged into one count table; written as a table.

    ``answers`` maps each census table to the folder of its answers.
    """
    tables = {name: read_json_matrix(spark, path, [*census_codes(name), *KEYS]) for name, path in answers.items()}
    return write_and_read(spark, merge_census(tables), table_path(spark, "census_answers"), publish=True)
