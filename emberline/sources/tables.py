"""Declared schemas of the raw input tables and a reader for them.

Every raw table is read with its declared schema instead of an inferred one,
so a folder with extra or reordered columns still yields the columns the jobs
expect, and a streaming read of the same folder gets the same types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _doubles(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType()) for n in names]


ASSESSMENTS = T.StructType(
    _strings("parid", "propertyhousenum", "propertyaddress", "propertycity",
             "propertyzip", "munidesc", "schooldesc", "ownerdesc", "classdesc",
             "usedesc", "neighcode", "taxdesc")
    + _doubles("lotarea", "saleprice")
    + _strings("saledate")
    + _doubles("fairmarketland", "fairmarketbuilding")
    + _strings("legal2", "changenoticeaddress4"))

PARCELS = T.StructType(
    _strings("pin")
    + [T.StructField("tractce10", T.IntegerType()),
       T.StructField("blockce10", T.IntegerType())]
    + _strings("geo_name_cousub", "geo_name_zipcode", "geo_name_nhood",
               "fire_district")
    + _doubles("x", "y"))

INSPECTIONS = T.StructType(
    _strings("casefile", "parcel", "street_num", "street_name",
             "inspection_date", "inspection_result", "violation"))

INCIDENTS = T.StructType(
    _strings("call_no", "call_created_date", "alm_dttm", "arv_dttm",
             "full_code", "descript", "number", "street", "st_prefix",
             "st_suffix", "primary_unit")
    + _doubles("response_time")
    + [T.StructField("alarms", T.IntegerType())]
    + _strings("inci_type", "prop_use_descript", "neighborhood")
    + _doubles("xcoord", "ycoord"))

INCIDENTS_LEGACY = T.StructType(
    [T.StructField("inci_id", T.LongType())]
    + _strings("call_no", "call_created_date", "alm_dttm", "arv_dttm",
               "full_code", "descript", "number", "street", "st_type",
               "st_prefix", "st_suffix", "primary_unit", "map_page")
    + _doubles("response_time")
    + [T.StructField("alarms", T.IntegerType())]
    + _strings("inci_type")
    + _doubles("xcoord", "ycoord"))

LIEN_RECORD = T.StructType(
    _strings("pin", "block_lot", "filing_date")
    + [T.StructField("tax_year", T.IntegerType())]
    + _strings("dtd", "lien_description", "municipality", "ward",
               "last_docket_entry")
    + [T.StructField("amount", T.DoubleType()),
       T.StructField("satisfied", T.BooleanType())]
    + _strings("assignee"))

LIEN_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("result", T.StructType([
        T.StructField("total", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("records", T.ArrayType(LIEN_RECORD)),
    ])),
])

# Census block-group extracts: variable codes per table (the first code of
# each table is its total), all exported as text.
CENSUS_TABLES = {
    "acs_income": ("b19001", 17),
    "acs_occupancy": ("b25002", 3),
    "acs_year_built": ("b25034", 11),
    "acs_year_moved_in": ("b25038", 15),
}


def census_codes(table: str) -> list[str]:
    """Variable columns of one census table, total first."""
    prefix, count = CENSUS_TABLES[table]
    return [f"{prefix}_{i:03d}e" for i in range(1, count + 1)]


def _census_schema(table: str) -> T.StructType:
    return T.StructType(_strings(*census_codes(table), "state", "county",
                                 "tract", "block_group"))


SCHEMAS: dict[str, T.StructType] = {
    "assessments": ASSESSMENTS,
    "parcels": PARCELS,
    "inspections": INSPECTIONS,
    "incidents": INCIDENTS,
    "incidents_legacy": INCIDENTS_LEGACY,
    "lien_pages": LIEN_PAGES,
    **{name: _census_schema(name) for name in CENSUS_TABLES},
}


def table_location(root: str, name: str) -> str:
    """Path of a raw table inside a folder of parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(root, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, root).incidents``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
