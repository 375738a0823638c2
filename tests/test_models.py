"""Models recover a planted signal, do not depend on data layout, and never look ahead."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators import models as M
from emberline.operators import trees as T
from emberline.operators.evaluate import binary_metrics
from emberline.operators.commercial import address_forecast_rows, incident_inspection_pairs
from emberline.plans import commercial, commercial_models, models, residential

SMALL = T.ForestPreset(trees=5, depth=4)


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        signal = rnd.random()
        noise = rnd.random()
        missing = None if rnd.random() < 0.1 else rnd.random()
        rows.append((i, int(signal > 0.6), signal, noise, missing))
    df = spark.createDataFrame(rows, "id int, fire int, signal double, noise double, sparse double")
    design = M.fit_design(df, [(c, F.col(c)) for c in ("signal", "noise", "sparse")])
    return design, design.assemble(df, ["id", "fire"])


@pytest.mark.parametrize("fit", [
    lambda data: T.fit_stumps(data, T.StumpPreset(15)),
    lambda data: T.fit_boosted_trees(data, T.BoostPreset(trees=10)),
    lambda data: T.fit_forest(data, T.ForestPreset(20, 5)),
])
def test_every_model_recovers_the_signal(spark, planted, fit):
    design, frame = planted
    data = M.training_matrix(frame, design, ["id"])
    [model] = M.fit_each(spark, [lambda: fit(data)])
    scored = M.score(frame, design, model, ["fire"])
    assert scored.filter("risk_score < 0 OR risk_score > 1").count() == 0
    assert scored.filter((F.col("risk_score") >= 0.5) != (F.col("fire_pred") == 1)).count() == 0
    assert binary_metrics(scored, "fire", "fire_pred").first().accuracy > 0.95
    found = dict(M.importances(model, design))
    assert found["signal"] == max(found.values())
    assert sum(found.values()) == pytest.approx(1.0)


def test_fits_do_not_depend_on_layout_or_blocks(spark, planted):
    design, frame = planted
    preset = T.ForestPreset(M.TREES_PER_TASK + 3, 5)
    chances = []
    for rows in (frame.coalesce(1), frame.orderBy(F.desc("id")).repartition(5)):
        [model] = M.fit_forests(spark, [(M.training_matrix(rows, design, ["id"], max_rows=300), preset, None)])
        chances.append({r.id: r.risk_score for r in M.score(frame, design, model, ["id"]).collect()})
    assert chances[0] == chances[1]


def test_spark_forests_recover_the_signal_in_any_layout(planted):
    design, frame = planted
    scores = []
    for rows in (frame.coalesce(1), frame.orderBy(F.desc("id")).repartition(5)):
        model = M.grow_forest(rows, ["id"], T.ForestPreset(20, 5))
        scores.append({r.id: (r.fire, r.risk_score, r.fire_pred) for r in M.forest_scores(rows, model, ["id", "fire"]).collect()})
    assert scores[0] == scores[1]
    assert all(0 <= p <= 1 and pred == (p >= 0.5) for _, p, pred in scores[0].values())
    assert sum(fire == pred for fire, _, pred in scores[0].values()) > 0.95 * len(scores[0])
    found = dict(M.forest_importances(model, design.feature_names))
    assert found["signal"] == max(found.values()) and sum(found.values()) == pytest.approx(1.0)
    quiet = M.grow_forest(frame.where("fire = 0"), ["id"], SMALL)
    assert {r.risk_score for r in M.forest_scores(frame, quiet, ["id"]).collect()} == {0.0}


def test_spark_forests_do_not_depend_on_the_shuffle_setting(spark, planted):
    _, frame = planted
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (2, 9):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            # The first line names the model object.
            found.append(M.grow_forest(frame, ["id"], SMALL).toDebugString.split("\n", 1)[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_spark_forests_take_categories_as_numbers_and_miss_no_rare_one(spark):
    rows = spark.range(40_000).select("id", (F.col("id") == 17).cast("int").alias("fire"), F.when(
        F.col("id") == 17, "rare").when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("kind"))
    design = M.fit_design(rows, [], categories=["kind"])
    model = M.grow_forest(design.assemble(rows, ["id", "fire"]), ["id"], T.ForestPreset(10, 3))
    # Spark writes "in {" for splits of features that it was told are categories.
    assert "<=" in model.toDebugString and " in {" not in model.toDebugString
    assert dict(M.forest_importances(model, design.feature_names))["kind=rare"] > 0


def test_spark_forests_keep_the_places_of_rows(planted):
    _, frame = planted
    assert M.grow_forest(frame, ["id"], SMALL).getCacheNodeIds()


def test_moderate_tables_are_fitted_in_several_partitions():
    assert [M.fit_partitions(n) for n in (0, 1_999, 12_000, 50_000, 900_000)] == [1, 1, 7, 8, 91]


def test_best_split_equals_brute_force():
    rng = np.random.default_rng(5)
    x, y = rng.integers(0, 6, (40, 5)).astype(float), rng.integers(0, 2, 40)

    def impurity(part):
        return 2 * len(part) * part.mean() * (1 - part.mean()) if len(part) else 0.0

    best = min(impurity(y[x[:, f] <= v]) + impurity(y[x[:, f] > v]) for f in range(5) for v in range(5))
    trees, data = T.Trees(), T.Matrix(x, y)
    T.grow(trees, data, data.labels, np.ones(40), 1, lambda: [np.arange(len(data.varied))])
    went = x[:, trees.feature[0]] <= trees.threshold[0]
    assert impurity(y[went]) + impurity(y[~went]) == pytest.approx(best)


def test_forest_splits_equal_brute_force_on_the_drawn_rows():
    rng = np.random.default_rng(8)
    x, y = rng.integers(0, 9, (60, 1)).astype(float), rng.integers(0, 2, 60)
    preset = T.ForestPreset(trees=1, depth=1)
    tree = T.fit_forest(T.Matrix(x, y), preset)
    rows = np.random.default_rng([preset.seed, 0]).integers(60, size=60)
    value, hit = x[rows, 0], y[rows]
    sides = lambda at: [hit[value <= at], hit[value > at]]
    impurity = lambda parts: sum(2 * len(p) * p.mean() * (1 - p.mean()) for p in parts)
    best = min(impurity(sides(at)) for at in np.unique(value)[:-1])
    found = sides(tree.threshold[0])
    assert impurity(found) == pytest.approx(best)
    assert tree.gain[0] == pytest.approx(impurity([hit]) / 2 - best / 2)
    assert tree.value[[tree.left[0], tree.right[0]]].tolist() == pytest.approx([p.mean() for p in found])


def test_smaller_and_shallower_forests_are_parts_of_a_large_one():
    rng = np.random.default_rng(6)
    x = rng.random((80, 4))
    data = T.Matrix(x, x[:, 0] + rng.random(80) > 1)
    large, small = (T.fit_forest(data, T.ForestPreset(n)) for n in (9, 4))
    assert np.allclose(large.values_at(x)[0][:, :4].mean(axis=1), small.probability(x))
    assert (large.values_at(x, (0, 1))[0] == large.value[large.roots]).all()


@pytest.mark.parametrize("preset", [T.ForestPreset(6), T.ForestPreset(6, 4, "log2")])
def test_forests_of_shrinking_features_equal_separate_fits(preset):
    rng = np.random.default_rng(3)
    # Most values are 0, so that many nodes draw features that cannot split them.
    x = rng.integers(0, 6, (300, 40)) * (rng.random((300, 40)) < 0.3).astype(float)
    data, order = T.Matrix(x, x[:, 0] + x[:, 1] + 6 * rng.random(300) > 5), rng.permutation(40)
    sets = [np.sort(order[gone:]) for gone in (0, 1, 2, 5, 6, 7, 8, 20, 21, 22, 35, 36, 37)]
    together, apart = T.fit_forest_versions(data, preset, sets), [T.fit_forest_versions(data, preset, [columns]) for columns in sets]
    asked = rng.integers(0, 6, (200, 40)).astype(float)
    assert (together.version_chances(asked, len(sets)) == np.stack([m.probability(asked) for m in apart], axis=1)).all()
    assert len(together.value) < 0.8 * sum(len(m.value) for m in apart)


def test_scoring_follows_a_bounded_number_of_places_at_a_time(monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.random((3000, 3))
    model = T.fit_boosted_trees(T.Matrix(x[:60], x[:60, 0] > 0.5), T.BoostPreset(trees=40))
    values_at, places = T.Trees.values_at, []
    monkeypatch.setattr(T.Trees, "values_at", lambda self, rows, *rest: places.append(
        len(rows) * len(self.roots)) or values_at(self, rows, *rest))
    found = model.probability(x)
    assert max(places) <= T.PLACES_AT_ONCE and sum(places) == len(x) * 40
    assert (found == 1 / (1 + np.exp(-values_at(model, x)[0].sum(axis=1)))).all()


def test_one_label_and_no_features_still_score():
    for x, y in ((np.ones((3, 2)), [0, 1, 1]), (np.arange(6.0).reshape(3, 2), [0, 0, 0])):
        data = T.Matrix(x, y)
        for model in (T.fit_forest(data, SMALL), T.fit_stumps(data, T.StumpPreset(3)),
                      T.fit_boosted_trees(data, T.BoostPreset(trees=3))):
            assert ((model.probability(x) >= 0) & (model.probability(x) <= 1)).all()
    assert (T.fit_forest(data, SMALL).probability(x) == 0).all()


def test_test_year_labels_and_later_years_change_no_score(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full = {(r.tract, r.block_group, r.year): r.risk_score for r in
            models.area_year_scores_history(spark, root, 2008, 2012, SMALL).collect()}
    shorter = {(r.tract, r.block_group, r.year): r.risk_score for r in
               models.area_year_scores_history(spark, root, 2008, 2010, SMALL).collect()}
    assert shorter == {k: v for k, v in full.items() if k[2] <= 2010}


def test_commercial_run_publishes_one_score_per_address(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    published = commercial_models.publish_risk_run(spark, root, preset=T.BoostPreset(trees=5)).cache()
    assert published.count() > 0
    assert published.where("risk_score is null or risk_score < 0 or risk_score > 1").count() == 0
    assert published.groupBy("address").agg(F.count_distinct("risk_score").alias("n")).where("n > 1").count() == 0


def test_day_features_count_the_inspections_to_date(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = commercial.address_day_features(spark, root).where("call_date is not null")
    total = lambda c: F.aggregate(F.map_values(c), F.lit(0).cast("long"), lambda a, x: a + x)
    days = commercial.address_incident_days(spark, root).select("house_number", "street", "call_date", "inspections_to_date")
    both = found.join(days, ["house_number", "street", "call_date"])
    assert both.count() == found.count() > 0
    assert both.where((total("result_counts") != F.col("inspections_to_date"))
                      | (total("violation_counts") != F.col("inspections_to_date"))).count() == 0


def test_forecast_knows_only_the_days_before(spark, data_dir):
    root, as_of = f"{data_dir}/sf0.001", "2016-01-01"
    preset = T.BoostPreset(trees=5)
    inputs = commercial.CommercialInputs(spark, root)
    rows = commercial_models.address_day_forecast(spark, root, as_of, preset=preset).collect()
    assert len(rows) == 2 * inputs.profile.count()
    assert {r.forecast_day.isoformat() for r in rows if r.label is None} == {as_of}
    burned = {(r.house_number, r.street) for r in inputs.calls.where("fire = 1 and year(call_date) = 2015").collect()}
    assert {(r.house_number, r.street) for r in rows if r.label == 1} == burned
    # The day that ended the first forecast's period starts the next one's.
    earlier = commercial_models.address_day_forecast(spark, root, "2015-01-01", preset=preset).where("label is null")
    assert ({(r.house_number, r.street): r.risk_score for r in earlier.collect()}
            == {(r.house_number, r.street): r.risk_score for r in rows if r.label is not None})


def test_forecast_rows_count_strictly_earlier_events(spark):
    day = lambda text: dt.date.fromisoformat(text)
    calls = spark.createDataFrame(
        [("1", "A ST", day("2014-12-31"), "1 - Fire", 1), ("1", "A ST", day("2015-01-01"), "1 - Fire", 1),
         ("1", "A ST", day("2015-12-31"), "5 - Leak", 0), ("2", "A ST", day("2016-01-01"), "1 - Fire", 1)],
        "house_number string, street string, call_date date, code string, fire int")
    findings = spark.createDataFrame(
        [("1", "A ST", "p", day("2015-01-01"), "Abated", "x")] * 2,
        "house_number string, street string, parcel string, inspection_date date, inspection_result string, violation string")
    profile = spark.createDataFrame([("1", "A ST"), ("2", "A ST"), ("3", "A ST")], "house_number string, street string")
    found = address_forecast_rows(calls, findings, profile, ["2015-01-01", "2016-01-01"], 12)
    got = {(r.house_number, r.forecast_day.year): (r.calls, r.fires, r.inspections, r.fire) for r in found.collect()}
    assert got == {("1", 2015): (1, 1, 0, 1), ("1", 2016): (3, 2, 1, 0), ("2", 2015): (0, 0, 0, 0),
                   ("2", 2016): (0, 0, 0, 1), ("3", 2015): (0, 0, 0, 0), ("3", 2016): (0, 0, 0, 0)}


def test_pairs_of_a_busy_address_are_made_in_many_tasks(spark):
    day = lambda month: dt.date(2015, month, 15)
    calls = spark.createDataFrame([("1", "A ST", day(m), "5 - Leak", 0) for m in range(1, 13)],
                                  "house_number string, street string, call_date date, code string, fire int")
    findings = spark.createDataFrame(
        [("1", "A ST", "p", d, 2015 if d else None, "Abated", "x") for d in (day(3), day(3), day(11), None)],
        "house_number string, street string, parcel string, inspection_date date, year int, inspection_result string, violation string")
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ("-1", "false")):
            spark.conf.set(name, value)
        found = incident_inspection_pairs(calls, findings).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert len({r.task for r in found}) > 1
    assert sorted((r.call_date.month, r.inspection_date and r.inspection_date.month or 0) for r in found) == sorted(
        [(1, 0), (2, 0)] + [(m, 3) for m in range(3, 13)] * 2 + [(11, 11), (12, 11)])


def test_panel_rows_keep_the_chosen_counts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    panel = {(r.tract, r.block_group, r.year): r for r in residential.area_year_panel(spark, root).collect()}
    codes = sorted({f"code={c}" for r in panel.values() if r.year <= 2015 for c in r.code_counts})[:3]
    results = sorted({f"result={c}" for r in panel.values() if r.year <= 2015 for c in r.result_counts})[:2]
    found = models.selected_panel_features(spark, root, results + codes).collect()
    assert {r.split for r in found} == {"train", "validate", "test"}
    for r in found:
        row = panel[r.tract, r.block_group, r.year]
        assert r.fire == row.fire
        assert r.feature_values == [row.code_counts.get(c.removeprefix("code="), 0) for c in codes] + [
            row.result_counts.get(c.removeprefix("result="), 0) for c in results]


def test_forest_jobs_score_every_row_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    panel = residential.area_year_panel(spark, root)
    tested = models.fit_random_forest(spark, root, SMALL)
    assert tested.count() == panel.where("year = 2017").count() == tested.select("tract", "block_group").distinct().count()
    weights = [r.importance for r in models.feature_importance(spark, root, preset=SMALL).collect()]
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1.0)
    folds = models.cross_validated_scores(spark, root, 3, preset=SMALL)
    size = panel.where("year <= 2015").count() // 4
    assert {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()} == dict.fromkeys(range(3), size)
    assert folds.where("risk_score is null or risk_score < 0 or risk_score > 1").count() == 0


def test_explained_scores_are_the_forecast_and_rank_every_factor(spark, data_dir):
    root, as_of, preset = f"{data_dir}/sf0.001", "2016-01-01", T.BoostPreset(trees=5)
    forecast = {(r.house_number, r.street): r.risk_score for r in commercial_models.address_day_forecast(
        spark, root, as_of, preset=preset).where("label is null").collect()}
    explained = {}
    for r in commercial_models.explain_address_risk(spark, root, as_of, preset=preset).collect():
        explained.setdefault((r.house_number, r.street), []).append(r)
    assert explained.keys() == forecast.keys()
    quiet = {(r.house_number, r.street) for r in commercial.CommercialInputs(spark, root).profile.collect()} - {
        (r.house_number, r.street) for r in commercial.CommercialInputs(spark, root).calls.collect()}
    for address, factors in explained.items():
        assert {r.risk_score for r in factors} == {forecast[address]}
        assert all(r.effect == r.risk_score - r.score_without for r in factors)
        in_order = sorted(factors, key=lambda r: (-r.effect, r.factor))
        assert [r["rank"] for r in in_order] == list(range(1, 14))
        assert address not in quiet or next(r.effect for r in factors if r.factor == "calls") == 0
    assert any(r.effect != 0 for factors in explained.values() for r in factors)
