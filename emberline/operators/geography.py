"""Parcel geography: parcel -> census tract and block group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import not_in_keep_null

CITY_SUBDIVISION = "Riverton city"
# Placeholder parcel ids on copied parcel rows.
JUNK_PINS = (" ", "COMMON GROUND")
JUNK_PIN_PATTERN = "County"


def block_group_of(block) -> F.Column:
    """First digit of a census block number."""
    return F.substring(F.col(block).cast("string"), 1, 1).try_cast("int")


def city_parcels(parcels: DataFrame, subdivision: str = CITY_SUBDIVISION) -> DataFrame:
    """The city's real parcels that lie in a census block."""
    return (parcels
            .filter(F.col("geo_name_cousub") == subdivision)
            .filter(F.col("pin").isNotNull()
                    & not_in_keep_null("pin", JUNK_PINS)
                    & ~F.col("pin").contains(JUNK_PIN_PATTERN))
            .filter(F.col("tractce10").isNotNull() & F.col("blockce10").isNotNull()))


def parcel_crosswalk(parcels: DataFrame, subdivision: str = CITY_SUBDIVISION) -> DataFrame:
    """Distinct (pin, tract, block_group) for the city's real parcels."""
    return (city_parcels(parcels, subdivision)
            .select("pin", F.col("tractce10").alias("tract"),
                    block_group_of("blockce10").alias("block_group"))
            .distinct())


def address_block_groups(address_parcels: DataFrame, parcel_groups: DataFrame) -> DataFrame:
    """Distinct address -> (tract, block_group) pairs through the parcel.

    Reducing the two lookups to distinct pairs first keeps the fan-out of an
    address with many parcels out of the much larger event join.
    """
    return (address_parcels.join(parcel_groups,
                                 address_parcels["parid"] == parcel_groups["pin"])
            .select("house_number", "street", "tract", "block_group")
            .distinct())
