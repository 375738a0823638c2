"""Residential model jobs: forests and boosting on the block group by year panel.

Whatever is learned from the data (kept features, category levels, fill values,
feature selection, tuning) comes from a fit's own training rows.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as E
from ..operators import features as X
from ..operators import geography as G
from ..operators import models as M
from ..operators import report as R
from ..operators import trees as T
from ..operators.selection import candidate_thresholds, narrow_features
from ..operators.vectors import Vocabulary
from ..session import table_path
from ..sources.census import census_count_columns
from ..sources.files import read_csv, write_and_read, write_csv, write_run_partition
from .common import Sources
from .residential import area_year_panel

KEYS = ["year", "tract", "block_group"]
BASE_FEATURES = ["nonfire_calls", "inspections", "lien_amount", "liens_satisfied", "n_liens",
                 "lot_area", "sale_price", "building_value", "land_value"]
CATEGORIES = ["muni_desc", "school_desc", "neigh_desc", "tax_desc", "owner_desc", "use_desc"]
SCORE_COLUMNS = ["tract", "block_group", "year", "fire", "risk_score", "fire_pred"]

# Grid of the forest search: depth (None = no limit) x feature sampling x trees.
GRID_DEPTHS = (None, 3, 5, 10, 20)
GRID_MAX_FEATURES = ("sqrt", "log2")
GRID_TREES = (1, 10, 50, 60, 100, 500)
GRID_FOLDS = 3
# Sweep models that are fitted, and score the validation rows, at a time.
SWEEP_MODELS = 64

IMPORTANCES = "feature string, importance double"
RESULTS = ["tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "kappa", "hard_auc"]


def count_terms(panel: DataFrame, train: Column) -> list[M.TermFeatures]:
    """The panel's call, result and violation counts that occur often enough where ``train`` holds."""
    kept = [r.feature for r in X.kept_count_features(panel, train).where("kept").orderBy("feature").collect()]
    return [M.TermFeatures(prefix, Vocabulary(tuple(f.removeprefix(prefix) for f in kept if f.startswith(prefix))),
                           F.map_keys(column), F.map_values(column)) for column, prefix in X.COUNT_MAPS.items()]


def residential_design(panel: DataFrame, train: Column) -> M.Design:
    """Numeric, kept count and one-hot features, learned on the rows where ``train`` holds."""
    return M.fit_design(panel.where(train), [(c, F.col(c)) for c in BASE_FEATURES + census_count_columns()],
                        categories=CATEGORIES, terms=count_terms(panel, train))


class ResidentialData:
    """The written panel with features learned on the years up to ``train_end``."""

    def __init__(self, spark: SparkSession, root: str, train_end: int):
        self.spark, self.train_end = spark, train_end
        self.panel = area_year_panel(spark, root)
        self.design = residential_design(self.panel, F.col("year") <= train_end)
        self.frame = self.design.assemble(self.panel, KEYS + ["fire"])

    def until(self, year: int) -> T.Matrix:
        return M.training_matrix(self.frame.where(F.col("year") <= year), self.design, KEYS)

    def score(self, model: T.Trees, year: int, strict: bool = False) -> DataFrame:
        return M.score(self.frame.where(F.col("year") == year), self.design, model, KEYS + ["fire"],
                       strict).select(SCORE_COLUMNS)


def fit_random_forest(spark: SparkSession, root: str, preset: T.ForestPreset = M.FOREST_LARGE,
                      train_end: int = X.VALIDATE_END, test_year: int = X.TEST_END) -> DataFrame:
    """Forest fire probabilities for the test year's block groups."""
    data = ResidentialData(spark, root, train_end)
    model = M.grow_forest(data.frame.where(F.col("year") <= train_end), KEYS, preset)
    return M.forest_scores(data.frame.where(F.col("year") == test_year), model, KEYS + ["fire"]).select(SCORE_COLUMNS)


def fit_adaboost(spark: SparkSession, root: str, preset: T.StumpPreset = M.STUMPS,
                 train_end: int = X.VALIDATE_END, test_year: int = X.TEST_END) -> DataFrame:
    """Discrete AdaBoost (stumps) predictions for the test year's block groups."""
    data = ResidentialData(spark, root, train_end)
    rows = data.until(train_end)
    [model] = M.fit_each(spark, [lambda: T.fit_stumps(rows, preset)])
    return data.score(model, test_year, strict=True)


# ----------------------------------------------------------------- selection and tuning

def selected_panel_features(spark: SparkSession, root: str, chosen: list[str]) -> DataFrame:
    """Training, validation and test rows of the panel, all narrowed to the ``chosen`` count features.

    ``feature_values`` follows the names in ascending order; they are written as a table.
    """
    panel = X.year_split(area_year_panel(spark, root))
    design = M.fit_design(panel, [], terms=count_terms(panel, F.col("split") == "train"))
    names = sorted(chosen)
    write_and_read(spark, spark.createDataFrame(list(enumerate(names)), "position int, feature string"),
                   table_path(spark, "selected_features"), publish=True)
    rows = design.assemble(panel, ["tract", "block_group", "year", "split", "fire"])
    return narrow_features(rows, design.feature_names, names).select(
        "tract", "block_group", "year", "split", "fire", vector_to_array("features").cast("array<bigint>").alias("feature_values"))


@dataclass
class Selection:
    """Importances on the training years, the sweep over them, and the features it chose."""

    importances: list[tuple[str, float]]
    sweep: DataFrame
    columns: np.ndarray


def _importances(data: ResidentialData, rows: T.Matrix, preset: T.ForestPreset) -> list[tuple[str, float]]:
    [model] = M.fit_forests(data.spark, [(rows, preset, None)])
    return M.importances(model, data.design)


def feature_importance(spark: SparkSession, root: str, train_end: int = X.TRAIN_END,
                       preset: T.ForestPreset = M.FOREST_SWEEP) -> DataFrame:
    """Named impurity importances of the sweep forest fitted on training years."""
    data = ResidentialData(spark, root, train_end)
    model = M.grow_forest(data.frame.where(F.col("year") <= train_end), KEYS, preset)
    return spark.createDataFrame(M.forest_importances(model, data.design.feature_names), IMPORTANCES)


def select_features(data: ResidentialData, rows: T.Matrix, validate_year: int, run_id: str,
                    preset: T.ForestPreset = M.FOREST_SWEEP) -> Selection:
    """Refit a forest per importance threshold and keep the features with the best F1.

    Each threshold keeps a part of the features before it, so its forest only grows anew where it differs. The
    sweep is stored as the run's snapshot. Without any defined F1 all features stay.
    """
    spark = data.spark
    found = _importances(data, rows, preset)
    weights = np.array([v for _, v in found])
    candidates = candidate_thresholds(spark.createDataFrame(found, IMPORTANCES)).orderBy("position").collect()
    chosen = [np.flatnonzero(weights >= c.threshold) for c in candidates]
    frame = data.frame.where(F.col("year") == validate_year)
    counted = []
    for start in range(0, len(candidates), SWEEP_MODELS):
        sets = chosen[start:start + SWEEP_MODELS]
        model = M.fit_forest_versions(spark, rows, preset, sets)
        scored = M.score_each(frame, data.design, lambda x, model=model, count=len(sets): model.version_chances(x, count),
                              ["fire"])
        counted += [(start + r.setting, r.tn, r.fp, r.fn, r.tp) for r in
                    E.confusion_matrix(scored, "fire", "fire_pred", ["setting"]).collect()]
    counts = spark.createDataFrame(counted, "setting int, tn long, fp long, fn long, tp long")
    settings = spark.createDataFrame(
        [(i, float(c.threshold), c.feature, len(columns)) for i, (c, columns) in enumerate(zip(candidates, chosen))],
        "setting int, threshold double, last_feature string, n_features int")
    sweep = E.run_metrics(counts).join(settings, "setting").select(
        "threshold", "last_feature", "n_features", "accuracy", "kappa", "hard_auc", "recall", "precision", "f1")
    sweep = write_run_partition(sweep, table_path(spark, "feature_sweep"), run_id)
    best = E.best_row(sweep, "f1", "threshold").first()
    return Selection(found, sweep, np.flatnonzero(weights >= (best.threshold if best else 0.0)))


def tune_forest(data: ResidentialData, columns: np.ndarray) -> DataFrame:
    """F1 of every grid setting over expanding yearly folds of the training years.

    Per fold and feature sampling one forest of the largest size is grown in
    full. Smaller forests are its first trees, shallower ones the values its
    nodes hold at that depth.
    """
    spark = data.spark
    folds = X.expanding_folds(data.frame.where(F.col("year") <= data.train_end), GRID_FOLDS, "period")
    settings = list(product(GRID_DEPTHS, GRID_MAX_FEATURES, GRID_TREES))

    def chances(models: list[T.Trees], x: np.ndarray) -> np.ndarray:
        # (depths, samplings, rows, trees), then the mean over the first trees of each size.
        values = np.stack([m.values_at(x, GRID_DEPTHS) for m in models], axis=1)
        sizes = np.stack([values[..., :n].mean(axis=-1) for n in GRID_TREES], axis=2)
        return np.moveaxis(sizes, -1, 0).reshape(len(x), len(settings))

    parts = []
    for fold in range(GRID_FOLDS):
        part = folds.where(F.col("fold") == fold)
        rows = M.training_matrix(part.where("role = 'train'"), data.design, KEYS)
        models = M.fit_forests(spark, [(rows, T.ForestPreset(max(GRID_TREES), None, m), columns)
                                       for m in GRID_MAX_FEATURES])
        scored = M.score_each(part.where("role = 'test'"), data.design,
                              lambda x, models=models: chances(models, x), ["fold", "fire"])
        parts.append(E.confusion_matrix(scored, "fire", "fire_pred", ["fold", "setting"]))
    named = spark.createDataFrame([(i, *s) for i, s in enumerate(settings)],
                                  "setting int, depth int, max_features string, trees int")
    results = E.run_metrics(reduce(DataFrame.unionByName, parts)).select("setting", "f1")
    summary = E.summarize_folds(results, ["setting"]).join(named, "setting").select(
        "trees", "depth", "max_features", "mean_f1", "f1_2sd", "best")
    return write_and_read(spark, summary, table_path(spark, "grid_search"))


def _run_id(run_id: str | None) -> str:
    return run_id or dt.date.today().isoformat()


def feature_threshold_sweep(spark: SparkSession, root: str, train_end: int = X.TRAIN_END,
                            validate_year: int = X.VALIDATE_END, run_id: str | None = None) -> DataFrame:
    """Validation metrics of a small forest refitted for each importance threshold."""
    data = ResidentialData(spark, root, train_end)
    return select_features(data, data.until(train_end), validate_year, _run_id(run_id)).sweep


def grid_search(spark: SparkSession, root: str, train_end: int = X.TRAIN_END,
                validate_year: int = X.VALIDATE_END, run_id: str | None = None) -> DataFrame:
    """Forest size, depth and feature sampling tuned by F1 on three expanding yearly folds."""
    data = ResidentialData(spark, root, train_end)
    chosen = select_features(data, data.until(train_end), validate_year, _run_id(run_id))
    return tune_forest(data, chosen.columns)


@dataclass
class TunedRun:
    settings: T.ForestPreset
    importances: list[tuple[str, float]]
    scored: DataFrame


def _tuned_run(data: ResidentialData, validate_end: int, test_year: int, run_id: str) -> TunedRun:
    """Select, tune, refit on training and validation years, and score the test year."""
    chosen = select_features(data, data.until(data.train_end), validate_end, run_id)
    best = tune_forest(data, chosen.columns).where("best").first()
    preset = T.ForestPreset(best.trees, best.depth, best.max_features)
    names = [data.design.feature_names[i] for i in chosen.columns]
    frame = narrow_features(data.frame, data.design.feature_names, names)
    model = M.grow_forest(frame.where(F.col("year") <= validate_end), KEYS, preset)
    scored = M.forest_scores(frame.where(F.col("year") == test_year), model, KEYS + ["fire"]).select(SCORE_COLUMNS)
    return TunedRun(preset, M.forest_importances(model, names), scored)


def refit_and_test(spark: SparkSession, root: str, train_end: int = X.TRAIN_END,
                   validate_end: int = X.VALIDATE_END, test_year: int = X.TEST_END,
                   run_id: str | None = None) -> DataFrame:
    """Tuned forest refitted on train plus validation years; test-year metrics and report."""
    run = _run_id(run_id)
    tuned = _tuned_run(ResidentialData(spark, root, train_end), validate_end, test_year, run)
    write_run_partition(E.classification_report(tuned.scored, "fire", "fire_pred"),
                        table_path(spark, "area_classification_report"), run)
    return E.run_metrics(E.confusion_matrix(tuned.scored, "fire", "fire_pred")).select(
        F.lit(tuned.settings.trees).alias("trees"), F.lit(tuned.settings.depth).cast("int").alias("depth"),
        F.lit(tuned.settings.max_features).alias("max_features"), *RESULTS)


def area_risk_run(spark: SparkSession, root: str, train_end: int = X.TRAIN_END,
                  validate_end: int = X.VALIDATE_END, test_year: int = X.TEST_END,
                  run_id: str | None = None) -> DataFrame:
    """The residential run: panel, feature sweep, grid search, refit, reports and scores.

    Writes the panel (by year), the sweep snapshot, the grid summary, the test
    metrics and classification report, the top 50 importances and the scores.
    """
    run = _run_id(run_id)
    tuned = _tuned_run(ResidentialData(spark, root, train_end), validate_end, test_year, run)
    scored = write_and_read(spark, tuned.scored.select("tract", "block_group", "year", "fire", "fire_pred",
                                                       "risk_score"), table_path(spark, "area_scores"), publish=True)
    reports = {
        "area_test_metrics": E.run_metrics(E.confusion_matrix(scored, "fire", "fire_pred")),
        "area_classification_report": E.classification_report(scored, "fire", "fire_pred"),
        "area_top_features": E.top_k(spark.createDataFrame(tuned.importances, IMPORTANCES), "importance", "feature", 50),
    }
    for name, report in reports.items():
        write_run_partition(report, table_path(spark, name), run)
    return scored


def publish_area_risk(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Score every block group, publish the scores of all residential parcels and report on them."""
    run = _run_id(run_id)
    s = Sources(spark, root)
    rows = R.parcel_area_scores(area_risk_run(spark, root, run_id=run), s.residential(), G.city_parcels(s.raw.parcels))
    published = read_csv(spark, write_csv(rows, table_path(spark, "published_area_scores")), rows.schema)
    write_run_partition(R.mean_band_by_dimension(published, R.AREA_DIMENSIONS), table_path(spark, "published_area_report"), run)
    return published


# ----------------------------------------------------------------- cross-validation and history

def _score_parts(parts: list[tuple[DataFrame, Column, Column]], preset: T.ForestPreset, keep: list[str]) -> DataFrame:
    """For each (rows, train, test): fit features and forest on its train rows, score its test rows.

    Several parts are fitted side by side.
    """
    def score(part: tuple[DataFrame, Column, Column]) -> DataFrame:
        rows, train, test = part
        design = residential_design(rows, train)
        model = M.grow_forest(design.assemble(rows.where(train), KEYS + ["fire"]), KEYS, preset)
        return M.forest_scores(design.assemble(rows.where(test), keep), model, keep)

    with ThreadPoolExecutor(4) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, parts))


def cross_validated_scores(spark: SparkSession, root: str, k: int = 7, train_end: int = X.TRAIN_END,
                           preset: T.ForestPreset = M.FOREST_CV) -> DataFrame:
    """Held-out forest probabilities on expanding row folds of the training panel."""
    panel = area_year_panel(spark, root).where(F.col("year") <= train_end)
    folds = write_and_read(spark, X.expanding_folds(panel, k, "row"), table_path(spark, "panel_folds"))
    parts = [(folds.where(F.col("fold") == i), F.col("role") == "train", F.col("role") == "test") for i in range(k)]
    return _score_parts(parts, preset, ["fold", *KEYS, "fire"]).select(
        F.col("fold").cast("int"), "tract", "block_group", "year", "fire", "risk_score")


def residential_cv_roc(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Mean ROC curve with a band and AUCs over the cross-validation folds."""
    scored = write_and_read(spark, cross_validated_scores(spark, root, k), table_path(spark, "cv_scores"))
    curve = E.roc_curve(scored, "fire", "risk_score", by=["fold"])
    return E.mean_roc(E.interpolate_curve(curve, by=["fold"]), E.roc_auc(curve, by=["fold"]))


def area_year_scores_history(spark: SparkSession, root: str, first_year: int = 2008, last_year: int = 2017,
                             preset: T.ForestPreset = M.FOREST_CV) -> DataFrame:
    """Each year's block groups scored by a forest fitted on all earlier years."""
    panel = area_year_panel(spark, root, first_year, last_year)
    parts = [(panel, F.col("year") < year, F.col("year") == year) for year in range(first_year + 1, last_year + 1)]
    return _score_parts(parts, preset, KEYS + ["fire"]).select(SCORE_COLUMNS)


def model_comparison(spark: SparkSession, root: str, train_end: int = X.VALIDATE_END, test_year: int = X.TEST_END,
                     forest: T.ForestPreset = M.FOREST_LARGE, stumps: T.StumpPreset = M.STUMPS,
                     boost: T.BoostPreset = M.BOOST_COMPARISON) -> DataFrame:
    """Forest, AdaBoost and boosted trees trained on the same years, one metric row each."""
    data = ResidentialData(spark, root, train_end)
    rows = data.until(train_end)
    models = dict(zip(("random_forest", "adaboost", "boosted_trees"), M.fit_each(spark, [
        lambda: T.fit_forest(rows, forest), lambda: T.fit_stumps(rows, stumps),
        lambda: T.fit_boosted_trees(rows, boost)])))
    scored = reduce(DataFrame.unionByName, [data.score(model, test_year, strict=name == "adaboost").withColumn(
        "model", F.lit(name)) for name, model in models.items()])
    return E.run_metrics(E.confusion_matrix(scored, "fire", "fire_pred", ["model"])).select("model", *RESULTS)
