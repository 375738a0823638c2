"""Commercial model jobs: boosted trees on address x call-day rows, and their publication."""

from __future__ import annotations

import datetime as dt
from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import commercial as K
from ..operators import evaluate as E
from ..operators import models as M
from ..operators import trees as T
from ..operators.profile import mean_skipping_nan, most_frequent
from ..operators.report import mean_band_by_dimension
from ..operators.vectors import fit_vocabulary
from ..session import table_path
from ..sources.files import write_and_read, write_run_partition
from .commercial import AS_OF, MONTHS, CommercialInputs
from .publish import publish_address_scores

ADDRESS = ["house_number", "street"]
DAY = ADDRESS + ["call_date"]
FORECAST = ADDRESS + ["forecast_day"]
DAY_FEATURES = ["nonfire_calls", "distinct_codes", "inspections_to_date"]
MEASURES = list(K.ADDRESS_MEANS)
CATEGORIES = list(K.ADDRESS_MODES)
# Earlier days whose outcomes a forecast learns from.
LEARNING_DAYS = 2


def fit_boosted_trees(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS,
                      preset: T.BoostPreset = M.BOOST_COMMERCIAL) -> DataFrame:
    """Boosted-tree fire probabilities for the test address-days."""
    c = CommercialInputs(spark, root)
    cutoff, _ = K.holdout_window(as_of, months)
    rows = write_and_read(spark, c.days().where(F.col("call_date").isNotNull()).join(c.profile, ADDRESS),
                          table_path(spark, "address_days"))
    train = F.col("call_date") <= cutoff
    design = M.fit_design(rows.where(train), [(n, F.col(n)) for n in DAY_FEATURES + MEASURES])
    frame = design.assemble(rows, DAY + ["fire"])
    data = M.training_matrix(frame.where(train), design, DAY)
    [model] = M.fit_each(spark, [lambda: T.fit_boosted_trees(data, preset)])
    return M.score(frame.where(~train), design, model, DAY + ["fire"])


def day_design(train: DataFrame) -> M.Design:
    """Profile measures and categories, and the codes, results and violations seen in training."""
    terms = [M.TermFeatures("code=", fit_vocabulary(train, F.col("codes")), F.col("codes"))]
    for column, prefix in (("result_counts", "result="), ("violation_counts", "violation=")):
        found = F.map_keys(column)
        terms.append(M.TermFeatures(prefix, fit_vocabulary(train, found), found, F.map_values(column)))
    return M.fit_design(train, [(n, F.col(n)) for n in MEASURES], categories=CATEGORIES, terms=terms)


def address_risk_run(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS,
                     preset: T.BoostPreset = M.BOOST_COMMERCIAL, run_id: str | None = None) -> DataFrame:
    """The commercial run: scores for every address and test call day, with reports.

    Writes the current scores and a dated snapshot of them, logs one metrics
    row for the run and writes the 50 most important features.
    """
    run = run_id or dt.date.fromisoformat(as_of).isoformat()
    rows = write_and_read(spark, CommercialInputs(spark, root).day_features(as_of, months),
                          table_path(spark, "address_day_features"))
    train = rows.where((F.col("split") == "train") & F.col("call_date").isNotNull())
    design = day_design(train)
    data = M.training_matrix(design.assemble(train, DAY + ["fire"]), design, DAY)
    [model] = M.fit_each(spark, [lambda: T.fit_boosted_trees(data, preset)])
    test = design.assemble(rows.where(F.col("split") == "test"), DAY + ["fire"] + CATEGORIES)
    scored = M.score(test, design, model, DAY + ["fire"] + CATEGORIES).select(
        *DAY, F.col("fire").alias("label"), "fire_pred", "risk_score", *CATEGORIES)
    scored = write_and_read(spark, scored, table_path(spark, "address_scores"), publish=True)
    write_run_partition(scored, table_path(spark, "address_score_snapshots"), run)
    cutoff, _ = K.holdout_window(as_of, months)
    metrics = E.run_metrics(E.confusion_matrix(scored, "label", "fire_pred")).withColumn("cutoff", cutoff)
    write_run_partition(metrics, table_path(spark, "run_metrics"), run)
    top = E.top_k(spark.createDataFrame(M.importances(model, design), "feature string, importance double"),
                  "importance", "feature", 50)
    write_run_partition(top, table_path(spark, "address_top_features"), run)
    return scored


def forecast_days(as_of: str, months: int) -> list[str]:
    """``LEARNING_DAYS`` days to learn from and two days to forecast, ``months`` months apart; the last is ``as_of``."""
    end = dt.date.fromisoformat(as_of)
    days = [(end.year * 12 + end.month - 1 - back * months, end.day) for back in range(LEARNING_DAYS + 1, -1, -1)]
    return [dt.date(m // 12, m % 12 + 1, min(d, monthrange(m // 12, m % 12 + 1)[1])).isoformat() for m, d in days]


def _forecasts(spark: SparkSession, c: CommercialInputs, days: list[str], months: int,
               preset: T.BoostPreset) -> list[tuple[DataFrame, M.Design, T.Trees]]:
    """Rows, features and model of each day that has ``LEARNING_DAYS`` days before it in ``days``."""
    rows = write_and_read(spark, K.address_forecast_rows(c.calls, c.findings, c.profile, days, months),
                          table_path(spark, "address_forecast_rows"))
    forecasts = []
    for i, day in enumerate(days[LEARNING_DAYS:]):
        here = F.col("forecast_day") == F.to_date(F.lit(day))
        train = rows.where(F.col("forecast_day").isin(*map(dt.date.fromisoformat, days[i:i + LEARNING_DAYS])))
        design = M.fit_design(train, [(n, F.col(n)) for n in ["calls", "fires", "inspections", *MEASURES]],
                              impute=MEASURES, categories=CATEGORIES)
        data = M.training_matrix(design.assemble(train, FORECAST + ["fire"]), design, FORECAST)
        forecasts.append((rows.where(here), design, data))
    models = M.fit_each(spark, [lambda data=data: T.fit_boosted_trees(data, preset) for _, _, data in forecasts])
    return [(found, design, model) for (found, design, _), model in zip(forecasts, models)]


def address_day_forecast(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS,
                         preset: T.BoostPreset = M.BOOST_COMMERCIAL) -> DataFrame:
    """Fire risk of every commercial address in the ``months`` months from a day on.

    The forecasts are for ``as_of``, whose outcome is open, and for the day
    ``months`` months earlier, whose outcome can be checked. A day's model
    learns from ``LEARNING_DAYS`` earlier days, which lie as far apart, so their
    outcomes were known by then and a later run repeats the forecast.
    """
    forecasts = _forecasts(spark, CommercialInputs(spark, root), forecast_days(as_of, months), months, preset)
    keep = FORECAST + ["fire"]
    earlier, latest = [M.score(design.assemble(rows, keep), design, model, keep) for rows, design, model in forecasts]
    label = F.when(F.col("forecast_day") < F.to_date(F.lit(as_of)), F.col("fire")).cast("int").alias("label")
    return earlier.unionByName(latest).select(*FORECAST, label, "risk_score", "fire_pred")


def explain_address_risk(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS,
                         preset: T.BoostPreset = M.BOOST_COMMERCIAL) -> DataFrame:
    """How much each factor raises or lowers an address's forecast for ``as_of``.

    The forecast's own model scores every address once as it is and once per
    factor with that factor made ordinary: nothing on record, the mean of a
    measure, or the most frequent category.
    """
    c = CommercialInputs(spark, root)
    [(rows, design, model)] = _forecasts(spark, c, forecast_days(as_of, months)[1:], months, preset)
    usual = c.profile.agg(*[mean_skipping_nan(m).alias(m) for m in MEASURES],
                          *[most_frequent(m).alias(m) for m in CATEGORIES]).first().asDict()
    ordinary = {"calls": {"calls": 0, "fires": 0}, "inspections": {"inspections": 0}, **{n: {n: v} for n, v in usual.items()}}
    changed = {column: F.when(F.col("factor") == factor, F.lit(value)).otherwise(F.col(column))
               for factor, columns in ordinary.items() for column, value in columns.items()}
    variants = rows.withColumn("factor", F.explode(F.array(*map(F.lit, ["", *ordinary])))).withColumns(changed)
    keep = ADDRESS + ["factor"]
    scored = M.score(design.assemble(variants, keep), design, model, keep)
    address = Window.partitionBy(*ADDRESS)
    as_it_is = F.max(F.when(F.col("factor") == "", F.col("risk_score"))).over(address)
    effects = (scored.select(*keep, as_it_is.alias("risk_score"), F.col("risk_score").alias("score_without"))
               .where("factor <> ''").withColumn("effect", F.col("risk_score") - F.col("score_without")))
    return effects.withColumn("rank", F.row_number().over(address.orderBy(F.desc("effect"), "factor")))


def publish_risk_run(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS,
                     preset: T.BoostPreset = M.BOOST_COMMERCIAL, run_id: str | None = None) -> DataFrame:
    """Score every commercial address, publish its highest score and report on the published rows."""
    run = run_id or dt.date.fromisoformat(as_of).isoformat()
    scored = address_risk_run(spark, root, as_of, months, preset, run)
    descriptors = {"muni_desc": "muni_desc", "use_desc": "use_desc", "state_desc": "class_desc"}
    # An address has the same descriptors on all its days.
    highest = scored.groupBy(*ADDRESS).agg(*[F.max(c).alias(c) for c in ("risk_score", *descriptors.values())])
    published = publish_address_scores(spark, root, highest, descriptors)
    write_run_partition(mean_band_by_dimension(published), table_path(spark, "published_report"), run)
    return published
