"""Shared building blocks of the jobs: cleaned sources of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import assessments as A
from ..operators import geography as G
from ..operators import incidents as I
from ..operators import inspections as P
from ..operators import panel
from ..sources import census as C
from ..sources import liens as L
from ..sources.tables import CENSUS_TABLES, Tables


class Sources:
    """Cleaned inputs of one folder, built lazily from the raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = Tables(spark, root)

    def clean_incidents(self, segment: str = "residential") -> DataFrame:
        return I.clean_incidents(self.raw.incidents, self.raw.incidents_legacy, segment)

    def address_parcels(self) -> DataFrame:
        return A.address_parcel_crosswalk(self.raw.assessments)

    def parcel_groups(self) -> DataFrame:
        return G.parcel_crosswalk(self.raw.parcels)

    def residential(self) -> DataFrame:
        return A.clean_assessments_residential(self.raw.assessments)

    def commercial(self) -> DataFrame:
        return A.clean_assessments_commercial(self.raw.assessments)

    def findings(self, segment: str = "residential") -> DataFrame:
        if segment == "residential":
            return P.clean_inspections(self.raw.inspections, self.address_parcels())
        if segment == "commercial":
            return P.clean_inspections(self.raw.inspections, self.commercial(),
                                       require_fields=True)
        raise ValueError(f"unknown segment {segment!r}")

    def census(self) -> DataFrame:
        return C.land_census({name: getattr(self.raw, name) for name in CENSUS_TABLES})

    def lien_records(self) -> DataFrame:
        return L.lien_records(self.raw.lien_pages)

    def placed_calls(self) -> DataFrame:
        """Residential calls placed in block groups."""
        groups = G.address_block_groups(self.address_parcels(), self.parcel_groups())
        return panel.incident_block_groups(self.clean_incidents("residential"), groups)

    def placed_findings(self) -> DataFrame:
        """Residential inspection findings placed in block groups."""
        return panel.inspection_block_groups(self.findings("residential"), self.parcel_groups())

    def area_profile(self) -> DataFrame:
        return panel.area_profile(self.residential(), self.parcel_groups(), self.census())
