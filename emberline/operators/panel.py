"""Block group x year panels: labels, censored activity counts and measures.

The panel is keyed by (tract, block_group, year). Events reach a block group
through address -> parcel -> block group lookups; features of a year stop at
that year's first fire, so a row describes what was known before the fire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import year_end
from ..functions.text import distinct_tokens, starts_with_digit
from .inspections import VIOLATION_SEPARATOR
from .profile import entity_profile

AREA = ("tract", "block_group")
AREA_YEAR = ("tract", "block_group", "year")
FIRST_YEAR = 2008
LAST_YEAR = 2017

# Profile categories of a block group: output name -> assessment column.
AREA_MODES = {
    "muni_desc": "munidesc", "school_desc": "schooldesc", "neigh_desc": "neighcode",
    "tax_desc": "taxdesc", "owner_desc": "ownerdesc", "use_desc": "usedesc",
}
AREA_MEANS = {
    "lot_area": "lotarea", "sale_price": "saleprice",
    "building_value": "fairmarketbuilding", "land_value": "fairmarketland",
}


def incident_block_groups(calls: DataFrame, address_groups: DataFrame) -> DataFrame:
    """Calls placed in every block group their address maps to.

    One row per distinct (tract, block_group, call_date, code); the join is
    on the exact address text, so unmapped calls drop.
    """
    return (calls.join(address_groups, ["house_number", "street"])
            .select("tract", "block_group", "call_date", "code")
            .distinct()
            .select("tract", "block_group", "call_date",
                    F.year("call_date").alias("year"), "code",
                    starts_with_digit("code").alias("fire")))


def first_fire_dates(placed_calls: DataFrame) -> DataFrame:
    """Earliest fire date and number of fire days per block group and year."""
    return (placed_calls.filter(F.col("fire") == 1)
            .groupBy(*AREA_YEAR)
            .agg(F.min("call_date").alias("first_fire"),
                 F.count_distinct("call_date").alias("n_fire_days")))


def area_years(areas: DataFrame, first_year: int = FIRST_YEAR,
               last_year: int = LAST_YEAR) -> DataFrame:
    """Every area in every year of the range, with the year's end date.

    The years are generated per area row (no join), so the work is one
    narrow pass over the areas.
    """
    return (areas.select(*AREA).distinct()
            .select(*AREA, F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
            .withColumn("period_end", year_end("year")))


def fire_labels(areas: DataFrame, placed_calls: DataFrame, first_year: int = FIRST_YEAR,
                last_year: int = LAST_YEAR) -> DataFrame:
    """Dense labels: fire flag and first fire date per area and year."""
    firsts = first_fire_dates(placed_calls).select(*AREA_YEAR, "first_fire")
    return (area_years(areas, first_year, last_year)
            .join(firsts, list(AREA_YEAR), "left")
            .select(*AREA_YEAR, "period_end",
                    F.col("first_fire").isNotNull().cast("int").alias("fire"),
                    "first_fire"))


def censor_to_first_fire(events: DataFrame, labels: DataFrame, date_col: str) -> DataFrame:
    """Events of a labelled area-year dated on or before its first fire.

    Without a fire the whole year counts. Events outside the labelled areas
    or years drop (inner join on the area-year key).
    """
    lab = labels.select(*AREA_YEAR, "first_fire", "period_end")
    return (events.join(lab, list(AREA_YEAR))
            .filter(F.col(date_col) <= F.coalesce(F.col("first_fire"), F.col("period_end")))
            .drop("first_fire", "period_end"))


def inspection_block_groups(findings: DataFrame, parcel_groups: DataFrame) -> DataFrame:
    """Inspection findings placed in every block group of their parcel."""
    return (findings.join(parcel_groups, findings["parcel"] == parcel_groups["pin"])
            .drop("pin"))


def censored_code_counts(placed_calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Non-fire calls per area-year and code, up to the first fire."""
    nonfire = placed_calls.filter((F.col("fire") == 0) & F.col("code").isNotNull())
    return (censor_to_first_fire(nonfire, labels, "call_date")
            .groupBy(*AREA_YEAR, "code").agg(F.count("*").alias("n_calls")))


def censored_result_counts(placed_findings: DataFrame, labels: DataFrame) -> DataFrame:
    """Inspections per area-year and result, up to the first fire."""
    found = placed_findings.filter(F.col("inspection_date").isNotNull()
                                   & F.col("inspection_result").isNotNull())
    return (censor_to_first_fire(found, labels, "inspection_date")
            .groupBy(*AREA_YEAR, "inspection_result")
            .agg(F.count("*").alias("n_inspections")))


def violation_token_counts(placed_findings: DataFrame, labels: DataFrame,
                           sep: str = VIOLATION_SEPARATOR) -> DataFrame:
    """Inspections citing each violation token per area-year, up to the first fire."""
    found = placed_findings.filter(F.col("inspection_date").isNotNull()
                                   & F.col("violation").isNotNull())
    return (censor_to_first_fire(found, labels, "inspection_date")
            .select(*AREA_YEAR, F.explode(distinct_tokens("violation", sep)).alias("token"))
            .groupBy(*AREA_YEAR, "token").agg(F.count("*").alias("n_inspections")))


def count_map(counts: DataFrame, key: str, count: str, name: str) -> DataFrame:
    """Long counts -> one map column per area-year, entries sorted by key."""
    return (counts.groupBy(*AREA_YEAR)
            .agg(F.map_from_entries(F.array_sort(F.collect_list(
                F.struct(F.col(key).alias("key"), F.col(count).alias("value"))))).alias(name)))


def lien_year_measures(liens: DataFrame, parcel_groups: DataFrame) -> DataFrame:
    """Lien totals per area and tax year: amount, satisfied, count, by type."""
    placed = liens.join(parcel_groups, "pin")
    by_type = (placed.groupBy(*AREA, "tax_year", "lien_description").count()
               .groupBy(*AREA, "tax_year")
               .agg(F.map_from_entries(F.array_sort(F.collect_list(
                   F.struct(F.col("lien_description").alias("key"),
                            F.col("count").alias("value"))))).alias("by_type")))
    totals = (placed.groupBy(*AREA, "tax_year")
              .agg(F.sum("amount").alias("amount"),
                   F.count_if(F.col("satisfied")).alias("satisfied"),
                   F.count("*").alias("n_liens")))
    return totals.join(by_type, [*AREA, "tax_year"])


def area_profile(residential: DataFrame, parcel_groups: DataFrame,
                 census: DataFrame) -> DataFrame:
    """Block-group profile: category modes, mean measures and census counts.

    Only block groups with a census row are kept.
    """
    placed = residential.join(parcel_groups, residential["parid"] == parcel_groups["pin"])
    prof = entity_profile(placed, AREA, AREA_MODES, AREA_MEANS)
    return prof.join(census, list(AREA))


def area_year_panel(labels: DataFrame, code_counts: DataFrame, result_counts: DataFrame,
                    token_counts: DataFrame, lien_measures: DataFrame,
                    profile: DataFrame) -> DataFrame:
    """The residential modelling panel: one row per labelled area-year."""
    empty = F.create_map().cast("map<string,bigint>")
    codes = count_map(code_counts, "code", "n_calls", "code_counts")
    results = count_map(result_counts, "inspection_result", "n_inspections", "result_counts")
    tokens = count_map(token_counts, "token", "n_inspections", "violation_counts")
    liens = lien_measures.select(*AREA, F.col("tax_year").alias("year"),
                                 F.col("amount").alias("lien_amount"),
                                 F.col("satisfied").alias("liens_satisfied"), "n_liens")
    keys = list(AREA_YEAR)
    panel = (labels.select(*AREA_YEAR, "fire")
             .join(codes, keys, "left").join(results, keys, "left")
             .join(tokens, keys, "left").join(liens, keys, "left"))
    map_sum = lambda m: F.aggregate(F.map_values(m), F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    panel = panel.select(
        *AREA_YEAR, "fire",
        map_sum(F.coalesce("code_counts", empty)).alias("nonfire_calls"),
        map_sum(F.coalesce("result_counts", empty)).alias("inspections"),
        F.coalesce("code_counts", empty).alias("code_counts"),
        F.coalesce("result_counts", empty).alias("result_counts"),
        F.coalesce("violation_counts", empty).alias("violation_counts"),
        F.coalesce("lien_amount", F.lit(0.0)).alias("lien_amount"),
        F.coalesce("liens_satisfied", F.lit(0).cast("bigint")).alias("liens_satisfied"),
        F.coalesce("n_liens", F.lit(0).cast("bigint")).alias("n_liens"))
    return panel.join(profile, list(AREA))


def area_year_fire_counts(areas: DataFrame, placed_calls: DataFrame,
                          placed_findings: DataFrame, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """Fire flag, first fire and censored call and inspection counts per area-year.

    Each censored event stream is aggregated to one row per area-year before
    it meets the dense label table, so the joins are key-unique.
    """
    labels = fire_labels(areas, placed_calls, first_year, last_year)
    keys = list(AREA_YEAR)
    calls = (censor_to_first_fire(placed_calls.filter(F.col("fire") == 0), labels, "call_date")
             .groupBy(*AREA_YEAR).agg(F.count("*").alias("nonfire_calls")))
    found = (censor_to_first_fire(placed_findings.filter(F.col("inspection_date").isNotNull()),
                                  labels, "inspection_date")
             .groupBy(*AREA_YEAR).agg(F.count("*").alias("inspections")))
    return (labels.join(calls, keys, "left").join(found, keys, "left")
            .select(*AREA_YEAR, "fire", "first_fire",
                    F.coalesce("nonfire_calls", F.lit(0).cast("bigint")).alias("nonfire_calls"),
                    F.coalesce("inspections", F.lit(0).cast("bigint")).alias("inspections")))
