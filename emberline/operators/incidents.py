"""Fire-service calls: address normalisation and cleaning of both export layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import CALL_DATE_FORMATS, parse_date
from ..functions.text import (first_token, full_street_type, not_in_keep_null, scrub_street,
                              starts_with_digit, street_with_type, strip)
from ..session import shared_dir
from ..sources.files import write_and_read

# Call descriptions the commercial model leaves out: medical, traffic,
# lockout, cancelled and vehicle calls say nothing about building fire risk.
COMMERCIAL_DENY_DESCRIPTIONS = (
    "EMS call, adult patient",
    "Vehicle crash, injuries",
    "Vehicle crash, no injuries",
    "Lockout",
    "Cancelled en route",
    "Car fire",
)

# Call codes both models leave out (animal rescue, station tour, elevator).
DENY_CODES = (
    "540 - Animal rescue",
    "5532 - Station tour for school",
    "353 - Person stuck in elevator",
)

# Codes seen fewer times than this are dropped unless they are fire codes.
RARE_CODE_MIN_COUNT = 20


def normalized_recent(incidents: DataFrame, *extra: Column) -> DataFrame:
    """Recent layout: trimmed number, scrubbed street, code and date text, and ``extra`` columns."""
    return incidents.select(
        F.lit("recent").alias("source"),
        "call_no",
        strip("number").alias("house_number"),
        scrub_street(strip("street")).alias("street"),
        strip("full_code").alias("code"),
        "descript",
        "call_created_date",
        *extra,
    )


def normalized_legacy(legacy: DataFrame, *extra: Column) -> DataFrame:
    """Legacy layout: street joined to its type, two-space dash made one, and ``extra`` columns."""
    return legacy.select(
        F.lit("legacy").alias("source"),
        "call_no",
        strip("number").alias("house_number"),
        scrub_street(street_with_type("street", "st_type")).alias("street"),
        strip(F.replace(F.col("full_code"), F.lit("  -"), F.lit(" -"))).alias("code"),
        "descript",
        "call_created_date",
        *extra,
    )


def normalized_calls(incidents: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both layouts in one shape, one row per raw row (repeats kept)."""
    return normalized_recent(incidents).unionByName(normalized_legacy(legacy))


def normalize_incident_addresses(incidents: DataFrame, legacy: DataFrame) -> DataFrame:
    """Cleaned house number and street for every raw call row."""
    return normalized_calls(incidents, legacy).select(
        "source", "call_no", "house_number", "street")


def allowed(segment: str = "residential", deny_descriptions=COMMERCIAL_DENY_DESCRIPTIONS,
            deny_codes=DENY_CODES) -> Column:
    """True for calls that no denylist of the segment names; nulls are allowed."""
    codes = not_in_keep_null("code", deny_codes)
    if segment == "commercial":
        return codes & not_in_keep_null(strip("descript"), deny_descriptions)
    if segment != "residential":
        raise ValueError(f"unknown segment {segment!r}")
    return codes


def with_call_date(calls: DataFrame) -> DataFrame:
    return calls.withColumn("call_date", parse_date(first_token("call_created_date"), CALL_DATE_FORMATS))


def scoped_calls(calls: DataFrame, segment: str = "residential",
                 deny_descriptions=COMMERCIAL_DENY_DESCRIPTIONS,
                 deny_codes=DENY_CODES) -> DataFrame:
    """Apply the row-level rules: denylists (nulls kept) and a parsed call date."""
    out = with_call_date(calls.filter(allowed(segment, deny_descriptions, deny_codes)))
    return out.filter(F.col("call_date").isNotNull())


def rare_codes(calls: DataFrame, min_count: int = RARE_CODE_MIN_COUNT, keep_prefix: str = "1") -> DataFrame:
    """Codes seen fewer than ``min_count`` times that don't start with ``keep_prefix``, as a written table."""
    rare = (calls.filter(F.col("code").isNotNull())
            .groupBy("code").count()
            .filter((F.col("count") < min_count) & ~F.col("code").startswith(keep_prefix))
            .select("code"))
    spark = calls.sparkSession
    return write_and_read(spark, rare.coalesce(1), f"{shared_dir(spark)}/rare_codes")


def drop_rare_codes(calls: DataFrame, min_count: int = RARE_CODE_MIN_COUNT,
                    keep_prefix: str = "1") -> DataFrame:
    """Drop codes seen fewer than ``min_count`` times (before deduplication), except fire codes.

    Each task reduces its rows to one per code before the shuffle, so even a
    code carrying a large share of all calls moves only a handful of rows. The
    short list of rare codes is written first: as its size is known, it can be
    broadcast, and the calls themselves stay where they are.
    """
    return calls.join(rare_codes(calls, min_count, keep_prefix), "code", "left_anti")


def finish_calls(calls: DataFrame) -> DataFrame:
    """One row per distinct (house_number, street, call_date, code) with the fire flag."""
    return (calls.select("house_number", "street", "call_date", "code")
            .distinct()
            .withColumn("fire", starts_with_digit("code")))


def clean_incidents(incidents: DataFrame, legacy: DataFrame,
                    segment: str = "residential",
                    deny_descriptions=COMMERCIAL_DENY_DESCRIPTIONS,
                    deny_codes=DENY_CODES,
                    rare_min_count: int = RARE_CODE_MIN_COUNT) -> DataFrame:
    """Harmonised, dated, deduplicated calls of one model segment."""
    calls = scoped_calls(normalized_calls(incidents, legacy), segment,
                         deny_descriptions, deny_codes)
    return finish_calls(drop_rare_codes(calls, rare_min_count))


def call_accounting(incidents: DataFrame, legacy: DataFrame, profile: DataFrame, assessments: DataFrame) -> DataFrame:
    """What becomes of every raw call in the commercial model: counts by source, year and outcome.

    Calls are counted per address and code before they meet any other table,
    so a busy address is a few rows in the joins.
    """
    calls = normalized_calls(incidents, legacy)
    address = ["house_number", "street"]
    counted = (with_call_date(calls)
               .groupBy("source", F.year("call_date").alias("year"), allowed("commercial").alias("allowed"), "code", *address)
               .agg(F.count("*").alias("n")))
    rare = rare_codes(scoped_calls(calls, "commercial")).withColumn("rare", F.lit(True))
    known = (profile.select(*address, F.lit(True).alias("linked"))
             .unionByName(assessments.select(F.col("propertyhousenum").alias("house_number"),
                                             F.col("propertyaddress").alias("street"), F.lit(False).alias("linked")))
             .groupBy(*address).agg(F.max("linked").alias("linked")))
    outcome = (F.when(~F.col("allowed"), "denied").when(F.col("year").isNull(), "undated")
               .when(F.col("rare"), "rare_code").when(F.col("linked"), "linked")
               .when(~F.col("linked"), "out_of_scope").otherwise("unknown_address"))
    return (counted.join(rare, "code", "left").join(known, address, "left")
            .groupBy("source", "year", outcome.alias("outcome"))
            .agg(F.sum("n").alias("n_calls"), F.sum(F.col("n") * starts_with_digit("code")).alias("n_fires")))


def recover_lost_calls(incidents: DataFrame, legacy: DataFrame, assessments: DataFrame) -> DataFrame:
    """Calls at no assessed address, with the assessed street that lacks only its type in the call.

    Known streets are filed under what is left without their last word, once
    for calls that name that word as their type and once for calls that name
    none, so a call finds its candidates with one equality join.
    """
    address = ["house_number", "street"]
    known = assessments.select(F.col("propertyhousenum").alias("house_number"),
                               F.col("propertyaddress").alias("street")).distinct()
    any_type = F.lit("")
    calls = normalized_recent(incidents, any_type.alias("street_type")).unionByName(
        normalized_legacy(legacy, F.coalesce(full_street_type("st_type"), any_type).alias("street_type")))
    last_word = F.substring_index("street", " ", -1)
    shortened = F.left(F.col("street"), F.length("street") - F.length(last_word) - 1)
    fits = (known.where(F.col("street").contains(" ") & (last_word != ""))
            .select("house_number", shortened.alias("_shortened"), "street",
                    F.explode(F.array(any_type, last_word)).alias("street_type"))
            .groupBy("house_number", F.col("_shortened"), "street_type")
            .agg(F.count("*").alias("_fits"), F.min("street").alias("_found"))
            .withColumnRenamed("_shortened", "street"))
    return (calls.join(known, address, "left_anti").join(fits, [*address, "street_type"], "left")
            .select("source", "call_no", *address, starts_with_digit("code").alias("fire"),
                    F.coalesce("_fits", F.lit(0).cast("bigint")).alias("n_fits"),
                    F.when(F.col("_fits") == 1, F.col("_found")).alias("found_street")))
