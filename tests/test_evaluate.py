"""Evaluation operators against brute-force Python on built rows."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from emberline.operators import evaluate as E


@pytest.fixture(scope="module")
def scored(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(4):
        for i in range(40):
            label = rnd.random() < 0.3 + 0.1 * g
            score = round(min(1.0, max(0.0, rnd.gauss(0.6 if label else 0.4, 0.2))), 1)
            rows.append((g, int(label), score, int(score >= 0.5)))
    rows.append((9, 1, 0.7, 1))  # a group with one class only
    return rows, spark.createDataFrame(rows, "g int, label int, score double, pred int")


def counts(rows):
    out = {}
    for g, y, s, p in rows:
        c = out.setdefault(g, [0, 0, 0, 0])
        c[{(0, 0): 0, (0, 1): 1, (1, 0): 2, (1, 1): 3}[(y, p)]] += 1
    return out


def test_confusion_and_metrics(scored):
    rows, df = scored
    got = {r.g: r for r in E.binary_metrics(df, by=["g"]).collect()}
    kap = {r.g: r for r in E.cohen_kappa(df, by=["g"]).collect()}
    for g, (tn, fp, fn, tp) in counts(rows).items():
        n = tn + fp + fn + tp
        prec = tp / (tp + fp) if tp + fp else None
        rec = tp / (tp + fn) if tp + fn else None
        assert got[g].n == n and math.isclose(got[g].accuracy, (tp + tn) / n)
        assert (got[g].precision is None) == (prec is None)
        pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / n ** 2
        if pe != 1:
            assert math.isclose(kap[g].kappa, ((tp + tn) / n - pe) / (1 - pe), abs_tol=1e-12)
        else:
            assert kap[g].kappa is None


def test_roc_auc_equals_pair_ranking(scored):
    rows, df = scored
    aucs = {r.g: r.auc for r in E.roc_auc(E.roc_curve(df, by=["g"]), by=["g"]).collect()}
    assert 9 not in aucs
    for g in range(4):
        pos = [s for gg, y, s, _ in rows if gg == g and y == 1]
        neg = [s for gg, y, s, _ in rows if gg == g and y == 0]
        pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
        assert math.isclose(aucs[g], pairs / (len(pos) * len(neg)), abs_tol=1e-12)


def test_binned_auc_close_to_exact(scored):
    rows, df = scored
    pooled = df.filter("g < 9")
    exact = E.roc_auc(E.roc_curve(pooled.withColumn("k", F.lit(1)), by=["k"]), by=["k"]).first().auc
    got = E.roc_auc_binned(pooled).first()
    assert abs(got.auc - exact) <= 0.01 * exact
    assert got.n_pos + got.n_neg == pooled.count()


def test_interpolation_grid_and_mean_curve(scored):
    _, df = scored
    curve = E.roc_curve(df, by=["g"])
    interp = E.interpolate_curve(curve, by=["g"])
    assert interp.count() == 4 * 100
    assert interp.filter("point = 0 AND tpr != 0").count() == 0
    mean = E.mean_roc(interp, E.roc_auc(curve, by=["g"])).orderBy("fpr").collect()
    assert len(mean) == 100 and mean[-1].mean_tpr == 1.0
    assert all(0 <= r.tpr_lower <= r.mean_tpr <= r.tpr_upper <= 1 for r in mean)


def test_classification_report_weighted_row(scored):
    rows, df = scored
    rep = {r["class"]: r for r in E.classification_report(df).collect()}
    assert rep["weighted avg"].support == len(rows)
    w = sum(rep[c].f1 * rep[c].support for c in ("0", "1")) / len(rows)
    assert math.isclose(rep["weighted avg"].f1, w)


def test_best_threshold_lowest_wins_ties(spark):
    df = spark.createDataFrame([(1, 0.95), (0, 0.05)], "label int, score double")
    best = E.best_threshold(df).collect()
    assert len(best) == 1 and best[0].threshold == pytest.approx(0.1) and best[0].f1 == 1.0


def test_summarize_folds_best_is_unique(spark):
    rows = [(0.2, 0, 0.5), (0.2, 1, None), (0.4, 0, 0.25), (0.4, 1, 0.25)]
    df = spark.createDataFrame(rows, "threshold double, fold int, f1 double")
    out = {r.threshold: r for r in E.summarize_folds(df, ["threshold"]).collect()}
    assert out[0.2].mean_f1 == 0.25 and out[0.4].mean_f1 == 0.25
    assert out[0.2].best and not out[0.4].best
    assert out[0.2].f1_2sd == pytest.approx(0.5)


def test_interpolation_matches_knot_rule(scored):
    rows, df = scored
    curve = E.roc_curve(df, by=["g"])
    got = {(r.g, r.point): r.tpr for r in E.interpolate_curve(curve, by=["g"]).collect()}
    pts = {}
    for r in curve.collect():
        pts.setdefault(r.g, []).append((r.fpr, r.tpr))
    for g, p in pts.items():
        p.sort()
        for j in range(100):
            x = j / 99
            left = [q for q in p if q[0] <= x][-1]
            right = [q for q in p if q[0] > x]
            if j == 0:
                want = 0.0
            elif not right:
                want = left[1]
            else:
                r0 = right[0]
                want = left[1] + (r0[1] - left[1]) * (x - left[0]) / (r0[0] - left[0])
            assert math.isclose(got[(g, j)], want, abs_tol=1e-12), (g, j)
