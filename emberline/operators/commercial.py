"""Commercial address features: profiles, incident-inspection pairing, daily rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import months_before
from .inspections import VIOLATION_SEPARATOR
from .profile import entity_profile, rows_at_group_max

ADDRESS = ("house_number", "street")

# Address profile: output name -> assessment column.
ADDRESS_MEANS = {"lot_area": "lotarea", "sale_price": "saleprice",
                 "land_value": "fairmarketland", "building_value": "fairmarketbuilding"}
ADDRESS_MODES = {"class_desc": "classdesc", "use_desc": "usedesc", "school_desc": "schooldesc",
                 "owner_desc": "ownerdesc", "muni_desc": "munidesc", "neigh_desc": "neighcode",
                 "tax_desc": "taxdesc"}
PROFILE_COLUMNS = ("house_number", "street", *ADDRESS_MEANS, *ADDRESS_MODES)
HOLDOUT_MONTHS = 12


def _addressed(parcels: DataFrame) -> DataFrame:
    return (parcels.filter(F.col("propertyhousenum").isNotNull() & F.col("propertyaddress").isNotNull())
            .withColumnRenamed("propertyhousenum", "house_number")
            .withColumnRenamed("propertyaddress", "street"))


def address_profile(commercial: DataFrame) -> DataFrame:
    """Mean measures and most frequent categories over each address's parcels."""
    prof = entity_profile(_addressed(commercial), ADDRESS, ADDRESS_MODES, ADDRESS_MEANS)
    return prof.select(*PROFILE_COLUMNS)


def tied_address_categories(commercial: DataFrame) -> DataFrame:
    """Categories whose most frequent value is shared by several, with all of them.

    ``chosen`` marks the value that ``address_profile`` shows, the first in order.
    """
    pairs = F.array(*[F.struct(F.lit(out).alias("category"), F.col(source).alias("value"))
                      for out, source in ADDRESS_MODES.items()])
    category = [*ADDRESS, "category"]
    votes = _addressed(commercial).select(*ADDRESS, F.inline(pairs)).where("value is not null").groupBy(
        *category, "value").agg(F.count("*").alias("n_parcels"))
    tied = Window.partitionBy(*category)
    return (rows_at_group_max(votes, category, "n_parcels")
            .select("*", F.count("*").over(tied).alias("_values"), (F.min("value").over(tied) == F.col("value")).alias("chosen"))
            .where("_values > 1").drop("_values"))


def inspections_at_addresses(findings: DataFrame, commercial: DataFrame) -> DataFrame:
    """Inspection findings with the address of their parcel."""
    parcels = _addressed(commercial).select(F.col("parid").alias("parcel"), *ADDRESS)
    return findings.join(parcels, "parcel")


def profiled_calls(calls: DataFrame, profile: DataFrame) -> DataFrame:
    """Calls at addresses that have a profile."""
    return calls.join(profile.select(*ADDRESS), list(ADDRESS), "left_semi")


def incident_inspection_pairs(calls: DataFrame, located_findings: DataFrame) -> DataFrame:
    """Each call with every inspection at its address earlier in the same year.

    Year and month are part of the equi-key and the date order is a residual
    filter. An inspection is laid out once for each month left in its year, so
    the pairs of a busy address are made in many tasks and no pair is made twice.
    Calls are dealt to a set number of tasks: there are many more pairs than calls,
    so tasks merged by the size of their calls would take too long.
    Calls without a match stay once with null inspection columns.
    """
    tasks = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    c = (calls.withColumns({"_year": F.year("call_date"), "_month": F.month("call_date")})
         .repartition(tasks, *ADDRESS, "_year", "_month"))
    f = located_findings.select(*ADDRESS, F.col("year").alias("_year"), "parcel",
                                "inspection_date", "inspection_result", "violation",
                                F.explode(F.sequence(F.month("inspection_date"), F.lit(12))).alias("_month"))
    cond = ([c[k] == f[k] for k in (*ADDRESS, "_year", "_month")]
            + [f["inspection_date"] <= c["call_date"]])
    return (c.join(f, cond, "left")
            .select(c["house_number"], c["street"], "call_date", "code", "fire", "parcel",
                    "inspection_date", "inspection_result", "violation"))


def address_incident_days(calls: DataFrame, located_findings: DataFrame) -> DataFrame:
    """Daily call rollup per address with inspections so far that year.

    Calls and inspections are first reduced to one row per address and day,
    so each (address, year) group holds at most two rows per day however hot
    the address is. A running sum over that small group then counts the
    inspections on or before each call day, with no pairwise join.
    """
    days = (calls.groupBy(*ADDRESS, "call_date")
            .agg(F.max("fire").alias("fire"),
                 F.count_if(F.col("fire") == 0).alias("nonfire_calls"),
                 F.count_distinct(F.when(F.col("fire") == 0, F.col("code"))).alias("distinct_codes")))
    insp = (located_findings.filter(F.col("inspection_date").isNotNull())
            .select(*ADDRESS, "parcel", "inspection_date", "inspection_result", "violation")
            .distinct()
            .groupBy(*ADDRESS, F.col("inspection_date").alias("day")).agg(F.count("*").alias("n")))
    events = (days.select(*ADDRESS, F.col("call_date").alias("day"), F.lit(1).alias("kind"),
                          F.lit(0).cast("bigint").alias("n"), "fire", "nonfire_calls", "distinct_codes")
              .unionByName(insp.select(*ADDRESS, "day", F.lit(0).alias("kind"), "n",
                                       F.lit(None).cast("int").alias("fire"),
                                       F.lit(None).cast("bigint").alias("nonfire_calls"),
                                       F.lit(None).cast("bigint").alias("distinct_codes"))))
    w = (Window.partitionBy(*ADDRESS, F.year("day")).orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn("inspections_to_date", F.sum("n").over(w))
            .filter(F.col("kind") == 1)
            .select(*ADDRESS, F.col("day").alias("call_date"), "fire", "nonfire_calls",
                    "distinct_codes", "inspections_to_date"))


def holdout_window(as_of: str, months: int = HOLDOUT_MONTHS):
    """(cutoff, as_of) date columns of the trailing holdout."""
    end = F.to_date(F.lit(str(as_of)))
    return months_before(end, months), end


def missing_addresses(profile: DataFrame, calls: DataFrame, as_of: str,
                      months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Profiled addresses without a call in the trailing window, as all-zero rows."""
    cutoff, end = holdout_window(as_of, months)
    recent = calls.filter((F.col("call_date") > cutoff) & (F.col("call_date") <= end))
    return (profile.select(*ADDRESS).join(recent.select(*ADDRESS), list(ADDRESS), "left_anti")
            .select(*ADDRESS, F.lit(None).cast("date").alias("call_date"),
                    F.lit(0).alias("fire"), F.lit(0).cast("bigint").alias("nonfire_calls"),
                    F.lit(0).cast("bigint").alias("inspections_to_date")))


def trailing_holdout_split(days: DataFrame, as_of: str, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Train up to the cutoff (as_of minus ``months``), test after it."""
    cutoff, _ = holdout_window(as_of, months)
    return (days.filter(F.col("call_date").isNotNull())
            .select(*ADDRESS, "call_date",
                    F.when(F.col("call_date") <= cutoff, "train").otherwise("test").alias("split"),
                    cutoff.alias("cutoff")))


def _findings_to_date(days: DataFrame, located_findings: DataFrame, column: str, output: str) -> DataFrame:
    """Per address and call day: how often each value of ``column`` was found so far that year.

    Findings are first counted per address, day and value, so a year of an
    address joins at most its call days to its inspection days.
    """
    found = (located_findings.select(*ADDRESS, "parcel", "inspection_date", "inspection_result", "violation").distinct()
             .groupBy(*ADDRESS, "inspection_date", F.year("inspection_date").alias("_year"), F.col(column).alias("_value"))
             .agg(F.count("*").alias("_n")))
    calls = days.select(*ADDRESS, "call_date", F.year("call_date").alias("_year"))
    return (calls.join(found, [*ADDRESS, "_year"]).filter(F.col("inspection_date") <= F.col("call_date"))
            .groupBy(*ADDRESS, "call_date", "_value").agg(F.sum("_n").alias("_n"))
            .groupBy(*ADDRESS, "call_date")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("_value", "_n")))).alias(output)))


def address_day_features(calls: DataFrame, located_findings: DataFrame, profile: DataFrame, days: DataFrame,
                         as_of: str, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """The modelling table: one row per address and call day, split into train and test.

    ``codes`` are the day's non-fire call codes; the maps count the results and
    violations of the year's inspections so far. An address without a call in a
    split has one row there, with no date and nothing counted.
    """
    cutoff, end = holdout_window(as_of, months)
    codes = (calls.filter(F.col("code").isNotNull() & ~F.col("code").startswith("1"))
             .groupBy(*ADDRESS, "call_date").agg(F.sort_array(F.collect_set("code")).alias("codes")))
    key = [*ADDRESS, "call_date"]
    dated = (days.filter(F.col("call_date") <= end)
             .select(*ADDRESS, F.when(F.col("call_date") <= cutoff, "train").otherwise("test").alias("split"),
                     "call_date", F.col("fire").cast("int").alias("fire"))
             .join(codes, key, "left")
             .join(_findings_to_date(days, located_findings, "inspection_result", "result_counts"), key, "left")
             .join(_findings_to_date(days, located_findings, "violation", "violation_counts"), key, "left"))
    splits = F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split")
    quiet = (profile.select(*ADDRESS, splits)
             .join(dated.select(*ADDRESS, "split").distinct(), [*ADDRESS, "split"], "left_anti")
             .withColumn("fire", F.lit(0)))
    no_counts = F.create_map().cast("map<string,bigint>")
    return (dated.unionByName(quiet, allowMissingColumns=True)
            .select(*ADDRESS, "split", "call_date", "fire",
                    F.coalesce("codes", F.array().cast("array<string>")).alias("codes"),
                    F.coalesce("result_counts", no_counts).alias("result_counts"),
                    F.coalesce("violation_counts", no_counts).alias("violation_counts"))
            .join(profile, list(ADDRESS)))


def address_year_history(calls: DataFrame, located_findings: DataFrame) -> DataFrame:
    """Per address and calendar year: calls, fire calls, first fire date and inspections.

    Both sides are partial aggregates to one row per address-year before a
    full outer join on that key, so a busy address never meets its own rows
    pairwise. Years with only calls or only inspections keep zeros for the other.
    """
    c = (calls.groupBy(*ADDRESS, F.year("call_date").alias("year"))
         .agg(F.count("*").alias("n_calls"), F.count_if(F.col("fire") == 1).alias("fire_calls"),
              F.min(F.when(F.col("fire") == 1, F.col("call_date"))).alias("first_fire")))
    i = (located_findings.filter(F.col("inspection_date").isNotNull())
         .groupBy(*ADDRESS, "year").agg(F.count("*").alias("inspections")))
    zero = F.lit(0).cast("bigint")
    return (c.join(i, [*ADDRESS, "year"], "full")
            .select(*ADDRESS, F.col("year").cast("int"), F.coalesce("n_calls", zero).alias("n_calls"),
                    F.coalesce("fire_calls", zero).alias("fire_calls"), "first_fire",
                    F.coalesce("inspections", zero).alias("inspections")))


def address_forecast_rows(calls: DataFrame, located_findings: DataFrame, profile: DataFrame, days: list[str],
                          months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Every profiled address on each forecast day: what was known before it, and the fires after.

    Counts cover calls, fires and inspections dated before the day. ``fire``
    tells whether one follows within ``months`` months. Calls and findings are
    reduced to one row per address before they are laid out by day.
    """
    day = [F.to_date(F.lit(d)) for d in days]
    burning = F.col("fire") == 1

    def after(d: Column) -> Column:
        return F.max((burning & (F.col("call_date") >= d) & (F.col("call_date") < F.add_months(d, months))).cast("int"))

    known = calls.groupBy(*ADDRESS).agg(F.array(*[F.struct(
        F.count_if(F.col("call_date") < d).alias("calls"), F.count_if(burning & (F.col("call_date") < d)).alias("fires"),
        after(d).alias("fire")) for d in day]).alias("known"))
    inspected = (located_findings.select(*ADDRESS, "parcel", "inspection_date", "inspection_result", "violation").distinct()
                 .groupBy(*ADDRESS).agg(F.array(*[F.count_if(F.col("inspection_date") < d) for d in day]).alias("inspected")))
    rows = profile.join(known, list(ADDRESS), "left").join(inspected, list(ADDRESS), "left")
    rows = rows.select("*", F.posexplode(F.array(*day)).alias("at", "forecast_day"))
    at = lambda column: F.get(F.col(column), F.col("at"))
    none = F.lit(0).cast("bigint")
    return rows.select(*profile.columns, "forecast_day", F.coalesce(at("known")["calls"], none).alias("calls"),
                       F.coalesce(at("known")["fires"], none).alias("fires"),
                       F.coalesce(at("inspected"), none).alias("inspections"),
                       F.coalesce(at("known")["fire"], F.lit(0)).alias("fire"))


def violations_before_fires(calls: DataFrame, located_findings: DataFrame, as_of: str,
                            months: int = HOLDOUT_MONTHS) -> DataFrame:
    """How often a fire follows a visit that cites a violation, and how often one that doesn't.

    A visit is an address and inspection day; it counts if its ``months``
    months are over by ``as_of``. An address has at most one fire day per day of
    the calendar, so its fire days fit in one array, however many calls it has.
    """
    cutoff, _ = holdout_window(as_of, months)
    fires = calls.where("fire = 1").groupBy(*ADDRESS).agg(F.collect_set("call_date").alias("fire_days"))
    visited = F.col("inspection_date")
    burned = F.exists("fire_days", lambda day: (day > visited) & (day <= F.add_months(visited, months)))
    # Each visit also has a row without a violation, which counts the visit itself.
    cited = F.array_append(F.split("violation", f"\\Q{VIOLATION_SEPARATOR}\\E"), F.lit(None).cast("string"))
    visits = (located_findings.where(visited <= cutoff)
              .select(*ADDRESS, "inspection_date", F.explode(cited).alias("violation")).distinct()
              .join(fires, list(ADDRESS), "left"))
    counts = visits.groupBy("violation").agg(F.count("*").alias("n_visits"), F.count_if(burned).alias("n_burned"))
    total = counts.where("violation is null")
    others = total.select("n_visits").scalar() - F.col("n_visits")
    others_burned = total.select("n_burned").scalar() - F.col("n_burned")
    return counts.where("violation is not null").select(
        "violation", "n_visits", "n_burned", (F.col("n_burned") / F.col("n_visits")).alias("fire_rate"),
        F.try_divide(others_burned, others).alias("other_rate"))
