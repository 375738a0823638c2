"""Evaluation of 0/1 predictions and scores, optionally per group.

Every metric is an aggregate (or arithmetic on one), so evaluation is a
single pass with map-side combining, whatever the number of rows. Undefined
ratios are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .order import running_totals

GRID_POINTS = 100
DEFAULT_THRESHOLDS = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "pred", by=()) -> DataFrame:
    """TN, FP, FN and TP per group (missing combinations count 0)."""
    lab, prd = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((lab == 0) & (prd == 0)).alias("tn"),
        F.count_if((lab == 0) & (prd == 1)).alias("fp"),
        F.count_if((lab == 1) & (prd == 0)).alias("fn"),
        F.count_if((lab == 1) & (prd == 1)).alias("tp"))


def metric_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> dict[str, Column]:
    """Accuracy, precision, recall, F1, kappa and hard-label AUC from counts."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in (tn, fp, fn, tp))
    n = tn + fp + fn + tp
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    po = _ratio(tp + tn, n)
    pe = _ratio((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    tpr, tnr = recall, _ratio(tn, tn + fp)
    return {
        "n": n.cast("bigint"),
        "accuracy": po,
        "precision": precision,
        "recall": recall,
        "f1": _ratio(2 * precision * recall, precision + recall),
        "po": po,
        "pe": pe,
        "kappa": F.when(pe != 1, _ratio(po - pe, 1 - pe)),
        "tpr": tpr,
        "tnr": tnr,
        "hard_auc": (tpr + tnr) / 2,
    }


def with_metrics(counts: DataFrame, names) -> DataFrame:
    """Append the named metric columns to a table of confusion counts."""
    m = metric_columns()
    return counts.select("*", *[m[n].alias(n) for n in names])


def binary_metrics(df: DataFrame, label="label", pred="pred", by=()) -> DataFrame:
    """n, accuracy and positive-class precision, recall and F1 per group."""
    out = with_metrics(confusion_matrix(df, label, pred, by), ["n", "accuracy", "precision", "recall", "f1"])
    return out.select(*by, "n", "accuracy", "precision", "recall", "f1")


def cohen_kappa(df: DataFrame, label="label", pred="pred", by=()) -> DataFrame:
    """Observed and chance agreement and Cohen's kappa per group."""
    out = with_metrics(confusion_matrix(df, label, pred, by), ["po", "pe", "kappa"])
    return out.select(*by, "po", "pe", "kappa")


def hard_label_auc(df: DataFrame, label="label", pred="pred", by=()) -> DataFrame:
    """Mean of true positive and true negative rates of 0/1 predictions."""
    out = with_metrics(confusion_matrix(df, label, pred, by), ["tpr", "tnr", "hard_auc"])
    return out.select(*by, "tpr", "tnr", "hard_auc")


def run_metrics(counts: DataFrame) -> DataFrame:
    """Counts plus the six logged metrics of a model run."""
    return with_metrics(counts, ["accuracy", "precision", "recall", "f1", "kappa", "hard_auc"])


def roc_curve(df: DataFrame, label="label", score="score", by=()) -> DataFrame:
    """ROC points per group: the origin, then one point per distinct score.

    Rows are first reduced to one row per (group, score) with positive and
    negative counts; running sums over those rows give the rates. Groups
    lacking either class give no points.
    """
    keys = list(by)
    per_score = (df.groupBy(*keys, F.col(score).alias("threshold"))
                 .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
                 .withColumn("n", F.lit(1)))
    pts = (running_totals(per_score, ["pos", "neg", "n"], keys, [F.desc("threshold")])
           .filter((F.col("all_pos") > 0) & (F.col("all_neg") > 0))
           .select(*keys, F.col("upto_n").alias("point"), "threshold",
                   (F.col("upto_neg") / F.col("all_neg")).alias("fpr"),
                   (F.col("upto_pos") / F.col("all_pos")).alias("tpr")))
    origin = (pts.filter(F.col("point") == 1)
              .select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return origin.unionByName(pts).withColumn("point", F.col("point").cast("int"))


def roc_auc(curve: DataFrame, by=()) -> DataFrame:
    """Trapezoid area under each group's ROC curve.

    Each point meets the one before it by its number, so a long curve is
    spread over many tasks.
    """
    place = lambda point: F.struct(*by, point.alias("point"))
    here = curve.select(*by, "fpr", "tpr", place(F.col("point") - 1).alias("_before"))
    before = curve.select(place(F.col("point")).alias("_place"), F.col("fpr").alias("_x"), F.col("tpr").alias("_y"))
    area = (F.col("fpr") - F.col("_x")) * (F.col("tpr") + F.col("_y")) / 2
    return here.join(before, F.col("_before") == F.col("_place")).groupBy(*by).agg(F.sum(area).alias("auc"))


def roc_auc_binned(df: DataFrame, label="label", score="score", bins: int = 1 << 16) -> DataFrame:
    """Pooled ROC area from scores bucketed into ``bins`` equal-width bins of [0, 1].

    The aggregate has at most ``bins`` rows however many rows are scored,
    so the ordered pass over bins is bounded. Ties inside a bin count one
    half, which is exact when a bin holds one distinct score; the error is
    at most half the share of (positive, negative) pairs sharing a bin.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = (df.filter(F.col(score).isNotNull())
               .groupBy(b.alias("bin"))
               .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    contrib = per_bin.select("pos", "neg",
                             (F.col("neg") * (F.coalesce(F.sum("pos").over(above), F.lit(0)) + F.col("pos") / 2))
                             .alias("_c"))
    total = contrib.agg(F.sum("pos").cast("bigint").alias("n_pos"),
                        F.sum("neg").cast("bigint").alias("n_neg"), F.sum("_c").alias("_c"))
    return (total
            .select(F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("_c") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
                    "n_pos", "n_neg"))


def interpolate_curve(curve: DataFrame, by=(), points: int = GRID_POINTS) -> DataFrame:
    """Linear TPR at ``points`` even FPR values j/(points-1); the first is forced to 0.

    The left knot of a grid value is the last curve point at or before it, the
    right knot the first one after it. Only the first and last curve point of
    each gap between grid values can be a knot, so windows run over a few
    hundred rows per group, however long its curve is.
    """
    keys, last = list(by), points - 1
    grid_value = lambda j: j / F.lit(last)
    # The first grid value at or after a curve point; the division may be off by one place.
    near = F.ceil(F.col("fpr") * last)
    gap = (F.when(grid_value(near - 1) >= F.col("fpr"), near - 1)
           .when(grid_value(near) < F.col("fpr"), near + 1).otherwise(near)).cast("int")
    knot = F.struct(F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    gaps = curve.groupBy(*keys, gap.alias("point")).agg(F.min(knot).alias("first"), F.max(knot).alias("last"))
    grid = (gaps.select(*keys).distinct()
            .select(*keys, F.explode(F.sequence(F.lit(0), F.lit(last))).alias("point")))
    rows = gaps.unionByName(grid, allowMissingColumns=True).groupBy(*keys, "point").agg(
        F.max("first").alias("first"), F.max("last").alias("last"))
    ordered = Window.partitionBy(*keys).orderBy("point")
    found = rows.select(
        *keys, "point", grid_value(F.col("point")).alias("fpr"),
        F.last("last", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("l"),
        F.first("first", ignorenulls=True).over(ordered.rowsBetween(1, Window.unboundedFollowing)).alias("r"))
    between = F.col("l.y") + (F.col("r.y") - F.col("l.y")) * (F.col("fpr") - F.col("l.x")) / (F.col("r.x") - F.col("l.x"))
    tpr = F.when(F.col("point") == 0, F.lit(0.0)).when(F.col("r").isNull(), F.col("l.y")).otherwise(between)
    return found.select(*keys, "point", "fpr", tpr.alias("tpr"))


def mean_roc(interpolated: DataFrame, aucs: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Mean curve over groups with a one-SD band, its area and the SD of group AUCs.

    Both inputs are small: ``points`` rows per group and one AUC per group.
    """
    per_point = (interpolated.groupBy("point")
                 .agg(F.avg("tpr").alias("_mean"), F.stddev_pop("tpr").alias("sd"), F.first("fpr").alias("fpr")))
    mean_tpr = F.when(F.col("point") == points - 1, F.lit(1.0)).otherwise(F.col("_mean"))
    curve = per_point.select("point", "fpr", mean_tpr.alias("mean_tpr"), "sd")
    w = Window.orderBy("point")
    step = F.coalesce((F.col("fpr") - F.lag("fpr").over(w)) * (F.col("mean_tpr") + F.lag("mean_tpr").over(w)) / 2,
                      F.lit(0.0))
    curve = curve.withColumn("_step", step)
    return (curve.withColumn("mean_auc", F.sum("_step").over(Window.partitionBy()))
            .withColumn("auc_sd", aucs.agg(F.stddev_pop("auc")).scalar())
            .select("fpr", "mean_tpr",
                    F.greatest(F.lit(0.0), F.col("mean_tpr") - F.col("sd")).alias("tpr_lower"),
                    F.least(F.lit(1.0), F.col("mean_tpr") + F.col("sd")).alias("tpr_upper"),
                    "mean_auc", "auc_sd"))


def classification_report(df: DataFrame, label="label", pred="pred") -> DataFrame:
    """Per-class precision, recall, F1 and support plus the support-weighted average."""
    c = confusion_matrix(df, label, pred)
    z = lambda a, b: F.coalesce(_ratio(a, b), F.lit(0.0))
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))

    def cls(name, tp_, fp_, fn_):
        p, r = z(tp_, tp_ + fp_), z(tp_, tp_ + fn_)
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        z(2 * p * r, p + r).alias("f1"), (tp_ + fn_).cast("bigint").alias("support"))

    per_class = c.select(F.inline(F.array(cls("1", tp, fp, fn), cls("0", tn, fn, fp))))
    weighted = per_class.agg(
        F.lit("weighted avg").alias("class"),
        *[z(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(m) for m in ("precision", "recall", "f1")],
        F.sum("support").cast("bigint").alias("support"))
    return per_class.unionByName(weighted)


def threshold_metrics(df: DataFrame, label="label", score="score", thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 of ``score >= t`` for each candidate t."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    per_score = df.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    exploded = per_score.select("*", F.explode(ts).alias("threshold"))
    hit = F.col("_s") >= F.col("threshold")
    counts = exploded.groupBy("threshold").agg(
        F.sum(F.when(~hit, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(hit, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(hit, F.col("_pos")).otherwise(0)).alias("tp"))
    return with_metrics(counts, ["precision", "recall", "f1"])


def best_row(df: DataFrame, metric: str, tie: str, ascending_tie: bool = True) -> DataFrame:
    """The row with the highest non-null ``metric``; ties go to the smallest ``tie``."""
    tie_order = F.asc(tie) if ascending_tie else F.desc(tie)
    return df.filter(F.col(metric).isNotNull()).orderBy(F.desc(metric), tie_order).limit(1)


def best_threshold(df: DataFrame, label="label", score="score", thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """The score threshold with the highest F1 (lowest threshold on ties)."""
    return best_row(threshold_metrics(df, label, score, thresholds), "f1", "threshold") \
        .select("threshold", "f1", "precision", "recall")


def summarize_folds(results: DataFrame, params, metric: str = "f1") -> DataFrame:
    """Mean and twice the population SD of a per-fold metric per parameter set.

    A null metric counts as 0. ``best`` marks the highest mean; ties go to
    the first set in ``params`` order.
    """
    m = F.coalesce(F.col(metric), F.lit(0.0))
    summary = results.groupBy(*params).agg(F.avg(m).alias(f"mean_{metric}"),
                                           (2 * F.stddev_pop(m)).alias(f"{metric}_2sd"))
    rank = F.row_number().over(Window.orderBy(F.desc(f"mean_{metric}"), *[F.asc(p) for p in params]))
    return summary.withColumn("best", rank == 1)


def top_k(df: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """The k largest values (ties by name ascending), ranked from 1."""
    w = Window.orderBy(F.desc(value), F.asc(name))
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select(F.col("rank").cast("int"), name, value)
