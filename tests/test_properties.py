"""Laws of the panel and the plans: density, censoring, partition independence, plan shape."""

import datetime as dt
import os

import pytest

from compare import rows_of_spark
from emberline.operators import panel
from emberline.plans import cleaning, commercial, residential


def d(s):
    return dt.date.fromisoformat(s)


def test_panel_is_areas_times_years(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    labels = residential.area_year_fire_labels(spark, root, 2009, 2013)
    areas = residential.area_profile(spark, root).count()
    assert labels.count() == areas * 5
    assert labels.select("tract", "block_group", "year").distinct().count() == areas * 5


def test_events_after_first_fire_change_nothing(spark):
    areas = spark.createDataFrame([(1, 1), (1, 2)], "tract int, block_group int")
    calls = [(1, 1, d("2015-03-01"), 2015, "111 - Fire", 1), (1, 1, d("2015-02-01"), 2015, "321 - EMS", 0),
             (1, 1, d("2015-03-01"), 2015, "745 - Alarm", 0), (1, 2, d("2015-05-05"), 2015, "745 - Alarm", 0)]
    schema = "tract int, block_group int, call_date date, year int, code string, fire int"
    findings = spark.createDataFrame([(1, 1, d("2015-01-10"), 2015, "Abated", "A :: B")],
                                     "tract int, block_group int, inspection_date date, year int, "
                                     "inspection_result string, violation string")
    base = panel.area_year_fire_counts(areas, spark.createDataFrame(calls, schema), findings, 2015, 2015)
    # Calls and inspections after the first fire of the year.
    late_calls = calls + [(1, 1, d("2015-06-01"), 2015, "321 - EMS", 0)]
    late_findings = findings.unionByName(spark.createDataFrame(
        [(1, 1, d("2015-07-01"), 2015, "Abated", "C")], findings.schema))
    after = panel.area_year_fire_counts(areas, spark.createDataFrame(late_calls, schema), late_findings, 2015, 2015)
    assert rows_of_spark(base) == rows_of_spark(after)
    got = {(r.block_group): r for r in base.collect()}
    # The fire-day alarm counts; a block group without a fire counts its whole year.
    assert (got[1].fire, got[1].nonfire_calls, got[1].inspections) == (1, 2, 1)
    assert (got[2].fire, got[2].nonfire_calls, got[2].first_fire) == (0, 1, None)


def test_results_survive_repartitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first = rows_of_spark(residential.area_year_fire_counts(spark, root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        second = rows_of_spark(residential.area_year_fire_counts(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(64 * 1024 * 1024))
    assert first == second


@pytest.mark.parametrize("job", [residential.area_year_fire_counts, residential.violation_token_counts,
                                 commercial.address_incident_days, commercial.incident_inspection_pairs,
                                 cleaning.clean_inspections, residential.area_profile])
def test_plans_stay_in_the_jvm_without_products(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
