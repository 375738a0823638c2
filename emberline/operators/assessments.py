"""County assessments: scoping to a segment and one clean record per parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import not_equal_keep_null

CITY = "RIVERTON"
RESIDENTIAL_CLASS = "RESIDENTIAL"
# Municipalities served by the city's fire bureau (regular expression).
SERVICE_MUNICIPALITIES = "Ward|Ashgrove|Kellsburg"

COMMERCIAL_COLUMNS = (
    "parid", "propertyhousenum", "propertyaddress", "munidesc", "classdesc",
    "usedesc", "schooldesc", "ownerdesc", "neighcode", "taxdesc",
    "lotarea", "saleprice", "fairmarketland", "fairmarketbuilding")

RESIDENTIAL_COLUMNS = (
    "parid", "propertyhousenum", "propertyaddress", "munidesc", "schooldesc",
    "neighcode", "taxdesc", "ownerdesc", "usedesc",
    "lotarea", "saleprice", "fairmarketbuilding", "fairmarketland")


def nan_to_null(c: str):
    """NaN becomes SQL null: no sale price is known."""
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def _without_bad_address(df: DataFrame) -> DataFrame:
    return df.filter(not_equal_keep_null("propertyhousenum", "0")
                     & not_equal_keep_null("propertyaddress", ""))


def _one_per_parcel(df: DataFrame, columns) -> DataFrame:
    # Rows sharing a parid are copies of one record, so keeping any one of
    # them per parid is the whole-row deduplication.
    projected = df.select(*[nan_to_null(c) if c == "saleprice" else F.col(c) for c in columns])
    return projected.dropDuplicates(["parid"])


def city_residential(assessments: DataFrame, city: str = CITY,
                     residential_class: str = RESIDENTIAL_CLASS) -> DataFrame:
    """Residential parcels of the city (nulls in city or class drop)."""
    return assessments.filter((F.col("propertycity") == city)
                              & (F.col("classdesc") == residential_class))


def clean_assessments_commercial(assessments: DataFrame, city: str = CITY,
                                 municipalities: str = SERVICE_MUNICIPALITIES,
                                 residential_class: str = RESIDENTIAL_CLASS,
                                 extra_columns=()) -> DataFrame:
    """Non-residential parcels of the service area, one record per parcel.

    ``extra_columns`` carries further assessment columns (for publishing).
    """
    scoped = assessments.filter((F.col("propertycity") == city)
                                & F.col("munidesc").rlike(municipalities))
    scoped = scoped.filter(not_equal_keep_null("classdesc", residential_class))
    return _one_per_parcel(_without_bad_address(scoped), COMMERCIAL_COLUMNS + tuple(extra_columns))


def clean_assessments_residential(assessments: DataFrame, city: str = CITY,
                                  residential_class: str = RESIDENTIAL_CLASS) -> DataFrame:
    """Residential parcels of the city, one record per parcel."""
    scoped = city_residential(assessments, city, residential_class)
    return _one_per_parcel(_without_bad_address(scoped), RESIDENTIAL_COLUMNS)


def address_parcel_crosswalk(assessments: DataFrame, city: str = CITY,
                             residential_class: str = RESIDENTIAL_CLASS) -> DataFrame:
    """Residential address -> parcel lookup, taken before the house filter."""
    return (city_residential(assessments, city, residential_class)
            .select("parid",
                    F.col("propertyhousenum").alias("house_number"),
                    F.col("propertyaddress").alias("street"))
            .distinct())
