"""Model designs, fits and scores on Spark.

Features are named numbers, one-hot categories and terms of fitted vocabularies, kept
in one sparse vector, so importances keep their names; missing numbers take training means.
Single forests are grown by Spark on all labelled rows. Boosted models, and the many
forests of a search, take a Spark job per level and tree that way; they learn from a
bounded number of labelled rows, chosen by a hash of their keys and put in key
order, one Spark task per fit. Either way a fit does not depend on how the data
is laid out, and rows are scored where they are.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import trees as T
from .trees import BoostPreset, ForestPreset, Matrix, StumpPreset, Trees, fit_forest, joined
from .vectors import SparseRows, Vocabulary

# A model is fitted on at most this many labelled rows.
MAX_FIT_ROWS = 10_000
TREES_PER_TASK = 50
# Rows in a partition of a Spark fit. Each partition sends statistics of every tree node that is
# being split, so many small partitions cost far more than the rows themselves. The first few
# partitions are smaller, or moderate tables would leave most processors idle.
ROWS_PER_PARTITION = 10_000
FIRST_PARTITIONS = 8
ROWS_PER_FIRST_PARTITION = 2_000
# Up to this many rows, Spark looks at all of them for split points with its default of 32 bins.
ROWS_FOR_SPLITS = 10_000
# Spark grows no deeper trees.
SPARK_MAX_DEPTH = 30
# Numbers that a scoring task lays out in full at a time (32 MB).
CELLS_AT_ONCE = 1 << 22

# Forest presets: the feature sweep, the tuned default and the comparison run.
FOREST_SWEEP = ForestPreset(trees=65)
FOREST_CV = ForestPreset(trees=60, depth=10)
FOREST_LARGE = ForestPreset(trees=500, depth=10, max_features="log2")
BOOST_COMMERCIAL = BoostPreset()
BOOST_COMPARISON = BoostPreset(depth=6, min_split_loss=0.0, column_share=1.0)
STUMPS = StumpPreset()


# ----------------------------------------------------------------- design

@dataclass(frozen=True)
class TermFeatures:
    """One feature per vocabulary term, named with ``prefix``; see ``Vocabulary.encode``."""

    prefix: str
    vocabulary: Vocabulary
    terms: Column
    counts: Column | None = None


@dataclass
class Design:
    """Named features: numeric expressions (imputed), terms, and one-hot categories.

    Categories are indexed on training rows with an extra slot for unseen or
    null values, which the encoder drops, so they encode as all zeros; the
    vector stays sparse however many levels there are.
    """
    names: list[str]
    exprs: list[Column]
    means: list[float | None]
    terms: list[TermFeatures] = field(default_factory=list)
    categories: list[str] = field(default_factory=list)
    indexer: object = None
    encoder: object = None

    @property
    def feature_names(self) -> list[str]:
        labels = self.indexer.labelsArray if self.indexer is not None else []
        return (self.names + [t.prefix + term for t in self.terms for term in t.vocabulary.terms]
                + [f"{c}={v}" for c, ls in zip(self.categories, labels) for v in ls])

    def assemble(self, df: DataFrame, keep=()) -> DataFrame:
        """Add an imputed ``features`` vector (named slots) to ``df``."""
        cols = [F.coalesce(e.cast("double"), F.lit(float(m) if m is not None else 0.0)).alias(f"_f{i}")
                for i, (e, m) in enumerate(zip(self.exprs, self.means))]
        cats = [F.col(c).cast("string").alias(f"_c{i}") for i, c in enumerate(self.categories)]
        # The assembler needs to know how long each vector is.
        found = [t.vocabulary.encode(t.terms, t.counts).alias(
            f"_t{i}", metadata={"ml_attr": {"num_attrs": len(t.vocabulary.terms)}}) for i, t in enumerate(self.terms)]
        wide = df.select(*keep, *cols, *found, *cats)
        inputs = [f"_f{i}" for i in range(len(cols))] + [f"_t{i}" for i in range(len(found))]
        if self.categories:
            wide = self.encoder.transform(self.indexer.transform(wide))
            inputs += [f"_o{i}" for i in range(len(self.categories))]
        out = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(wide)
        return out.select(*keep, "features")


def fit_design(train: DataFrame, named: list[tuple[str, Column]], impute=None,
               categories=(), terms=()) -> Design:
    """Fix the feature list, learn imputation means and category levels on training rows.

    ``impute`` names the numeric features that can be missing (default: all);
    indicators and counts already filled with 0 need no mean.
    """
    names = [n for n, _ in named]
    exprs = [e for _, e in named]
    wanted = set(names if impute is None else impute)
    idx = [i for i, n in enumerate(names) if n in wanted]
    means: list[float | None] = [0.0] * len(names)
    if idx:
        row = train.agg(*[F.avg(F.when(~F.isnan(exprs[i].cast("double")), exprs[i].cast("double"))).alias(f"m{i}")
                          for i in idx]).first()
        for i in idx:
            means[i] = row[f"m{i}"]
    cats = list(categories)
    indexer = encoder = None
    if cats:
        raw = train.select(*[F.col(c).cast("string").alias(f"_c{i}") for i, c in enumerate(cats)])
        indexer = StringIndexer(inputCols=[f"_c{i}" for i in range(len(cats))],
                                outputCols=[f"_i{i}" for i in range(len(cats))],
                                handleInvalid="keep", stringOrderType="alphabetAsc").fit(raw)
        encoder = OneHotEncoder(inputCols=[f"_i{i}" for i in range(len(cats))],
                                outputCols=[f"_o{i}" for i in range(len(cats))],
                                dropLast=True).fit(indexer.transform(raw))
    return Design(names, exprs, means, list(terms), cats, indexer, encoder)


# ----------------------------------------------------------------- fits and scores

def training_matrix(frame: DataFrame, design: Design, keys: list[str], label: str = "fire",
                    max_rows: int = MAX_FIT_ROWS) -> Matrix:
    """Up to ``max_rows`` labelled rows of an assembled frame, in key order."""
    chosen = frame.where(F.col(label).isNotNull()).select(
        *keys, F.col(label).cast("double").alias("_y"), F.col("features").alias("_x"))
    rows = chosen.orderBy(F.xxhash64(*keys), *keys).limit(max_rows).orderBy(*keys).select("_x", "_y").toArrow()
    return Matrix(SparseRows.read(rows["_x"], len(design.feature_names)), rows["_y"].to_numpy())


def fit_each(spark: SparkSession, fits: list[Callable[[], Trees]]) -> list[Trees]:
    """Run independent fits, each in a Spark task of its own; models come back in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield pa.record_batch([[i], [pickle.dumps(fits[i]())]], ["fit", "model"])

    if not fits:
        return []
    done = spark.range(0, len(fits), 1, len(fits)).mapInArrow(run, "fit long, model binary").collect()
    return [pickle.loads(row.model) for row in sorted(done, key=lambda row: row.fit)]


def fit_forests(spark: SparkSession, wanted: list[tuple[Matrix, ForestPreset, np.ndarray | None]]) -> list[Trees]:
    """Fit several forests at once; large ones are grown in blocks of trees."""
    def block(data: Matrix, preset: ForestPreset, columns: np.ndarray | None, first: int) -> Callable[[], Trees]:
        return lambda: fit_forest(data, preset, columns, first, min(preset.trees, first + TREES_PER_TASK))

    blocks = [(i, block(*forest, first)) for i, forest in enumerate(wanted)
              for first in range(0, forest[1].trees, TREES_PER_TASK)]
    parts = fit_each(spark, [fit for _, fit in blocks])
    return [joined([p for (j, _), p in zip(blocks, parts) if j == i]) for i in range(len(wanted))]


def fit_forest_versions(spark: SparkSession, rows: Matrix, preset: ForestPreset, columns: list[np.ndarray]) -> Trees:
    """The forests for several sets of columns, each a part of the one before; a task grows a tree for all of them."""
    return joined(fit_each(spark, [lambda number=number: T.fit_forest_versions(rows, preset, columns, number, number + 1)
                                   for number in range(preset.trees)]))


def fit_partitions(rows: int) -> int:
    """Partitions of a Spark fit on so many rows."""
    return max(min(FIRST_PARTITIONS, 1 + rows // ROWS_PER_FIRST_PARTITION), 1 + rows // ROWS_PER_PARTITION)


def grow_forest(frame: DataFrame, keys: list[str], preset: ForestPreset,
                label: str = "fire") -> RandomForestClassificationModel:
    """A forest fitted by Spark on all labelled rows of an assembled frame.

    Rows are dealt and ordered by key, as the draws of a tree depend on both. The number of
    partitions follows from the number of rows alone. Both labels are declared, so rows without
    a fire still give a model.

    The description of the features is left out: Spark would send the list of all one-hot slots
    along with the statistics of every node. As numbers, 0 and 1 split the same way. Spark looks for
    split points in as many rows as the square of the bins, so the bins grow with the rows and no rare
    value is missed. Each row's places in the trees are kept, so that the trees grown so far need not be
    sent to every task of every level.
    """
    both = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}
    labelled = frame.where(F.col(label).isNotNull())
    count = labelled.count()
    dealt = labelled.repartition(fit_partitions(count), *keys).sortWithinPartitions(*keys)
    forest = RandomForestClassifier(numTrees=preset.trees, maxDepth=preset.depth or SPARK_MAX_DEPTH,
                                    maxBins=32 if count <= ROWS_FOR_SPLITS else math.isqrt(count) + 1,
                                    featureSubsetStrategy=preset.max_features, seed=preset.seed, cacheNodeIds=True)
    return forest.fit(dealt.select(F.col("features").alias("features", metadata={}),
                                   F.col(label).cast("double").alias("label", metadata=both)))


def forest_scores(frame: DataFrame, model: RandomForestClassificationModel, keep: list[str]) -> DataFrame:
    """Fire probability (the mean share of fires in the leaves a row reaches) and 0/1 prediction."""
    scored = model.transform(frame).select(*keep, F.get(vector_to_array("probability"), F.lit(1)).alias("risk_score"))
    return scored.withColumn("fire_pred", (F.col("risk_score") >= 0.5).cast("int"))


def forest_importances(model: RandomForestClassificationModel, names: list[str]) -> list[tuple[str, float]]:
    """Named impurity importances, which sum to 1 if any tree splits."""
    return list(zip(names, model.featureImportances.toArray().tolist()))


def score_each(frame: DataFrame, design: Design, chances: Callable[[np.ndarray], np.ndarray], keep: list[str],
               strict: bool = False) -> DataFrame:
    """Score every row under several settings: ``keep``, setting (from 0), risk_score, fire_pred.

    ``chances`` gives a probability per row and setting. ``strict`` predicts a
    fire only above one half, not at it.
    """
    width = len(design.feature_names)

    @F.arrow_udf("array<double>")
    def score(features: pa.Array) -> pa.Array:
        blocks = [chances(x) for x in SparseRows.read(features, width).blocks(CELLS_AT_ONCE)]
        found = np.concatenate(blocks) if blocks else np.empty((0, 1))
        bounds = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))

    scored = frame.select(*keep, F.posexplode(score("features")).alias("setting", "risk_score"))
    hit = F.col("risk_score") > 0.5 if strict else F.col("risk_score") >= 0.5
    return scored.withColumn("fire_pred", hit.cast("int"))


def score(frame: DataFrame, design: Design, model: Trees, keep: list[str], strict: bool = False) -> DataFrame:
    """Fire probability and 0/1 prediction of every row of an assembled frame."""
    return score_each(frame, design, lambda x: model.probability(x)[:, None], keep, strict).drop("setting")


def importances(model: Trees, design: Design) -> list[tuple[str, float]]:
    """Named impurity importances, which sum to 1 if any tree splits."""
    names = design.feature_names
    return list(zip(names, map(float, model.importances(len(names)))))
