"""Census blocks: calls without their addresses, and what is known of each block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, months_before
from .profile import entity_profile

ADDRESS = ("house_number", "street")
BLOCK = ("tract", "block")
BLOCK_MEANS = {"lot_area": "lotarea", "sale_price": "saleprice",
               "land_value": "fairmarketland", "building_value": "fairmarketbuilding"}
BLOCK_MODES = {"class_desc": "classdesc", "use_desc": "usedesc"}


def parcel_blocks(parcels: DataFrame) -> DataFrame:
    """Distinct parcel -> census block pairs."""
    return (parcels.where("tractce10 is not null and blockce10 is not null")
            .select(F.col("pin").alias("parid"), F.col("tractce10").alias("tract"), F.col("blockce10").alias("block"))
            .distinct())


def address_blocks(assessments: DataFrame, blocks: DataFrame) -> DataFrame:
    """The census block that holds most parcels of an address; ties go to the lowest tract and block."""
    parcels = assessments.select("parid", F.col("propertyhousenum").alias("house_number"),
                                 F.col("propertyaddress").alias("street")).distinct()
    votes = parcels.join(blocks, "parid").groupBy(*ADDRESS, *BLOCK).agg((-F.count("*")).alias("_order"))
    return (votes.groupBy(*ADDRESS).agg(F.min(F.struct("_order", *BLOCK)).alias("_first"))
            .select(*ADDRESS, "_first.tract", "_first.block"))


def calls_by_block(calls: DataFrame, located: DataFrame) -> DataFrame:
    """Calls counted per census block, day and code; calls that lie in no known block have none."""
    return (calls.join(located, list(ADDRESS), "left").groupBy(*BLOCK, "call_date", "code", "fire")
            .agg(F.count("*").alias("n_calls")))


def block_profile(assessments: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every census block with the mean measures and most frequent categories of its parcels."""
    assessed = assessments.dropDuplicates(["parid"])
    return entity_profile(blocks.join(assessed, "parid", "left"), BLOCK, BLOCK_MODES, BLOCK_MEANS)


def block_period_rows(calls: DataFrame, findings: DataFrame, profile: DataFrame, blocks: DataFrame, as_of: str,
                      months: int, periods: int) -> DataFrame:
    """Every census block in the last ``periods`` periods of ``months`` months, the latest one being period 0.

    Calls, fires and inspections count up to the period's start; ``fire`` tells
    whether one follows by its end. ``calls`` are counts per block, day and code.
    """
    ends = [months_before(as_date(as_of), i * months) for i in range(periods + 1)]
    burning, none = F.col("fire") == 1, F.lit(0).cast("bigint")

    def period(start, end):
        known = F.col("call_date") <= start
        return F.struct(F.coalesce(F.sum(F.when(known, F.col("n_calls"))), none).alias("calls"),
                        F.coalesce(F.sum(F.when(known & burning, F.col("n_calls"))), none).alias("fires"),
                        F.max((burning & ~known & (F.col("call_date") <= end)).cast("int")).alias("fire"))

    starts = ends[1:]
    called = calls.groupBy(*BLOCK).agg(F.array(*map(period, starts, ends)).alias("_called"))
    inspected = (findings.withColumnRenamed("parcel", "parid").join(blocks, "parid").groupBy(*BLOCK)
                 .agg(F.array(*[F.count_if(F.col("inspection_date") <= start) for start in starts]).alias("_inspected")))
    rows = (profile.join(called, list(BLOCK), "left").join(inspected, list(BLOCK), "left")
            .withColumn("period", F.explode(F.sequence(F.lit(0), F.lit(periods - 1)))))
    found = F.get("_called", "period")
    return rows.select(*profile.columns, "period", F.coalesce(found["calls"], none).alias("calls"),
                       F.coalesce(found["fires"], none).alias("fires"),
                       F.coalesce(F.get("_inspected", "period"), none).alias("inspections"),
                       F.coalesce(found["fire"], F.lit(0)).alias("fire"))
