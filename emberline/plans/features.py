"""Residential feature jobs: count-feature pruning, one-hot, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as X
from .common import Sources
from .residential import FIRST_YEAR, LAST_YEAR, _labels, area_year_panel


def drop_low_mass_columns(spark: SparkSession, root: str, train_end: int = X.TRAIN_END,
                          ratio: float = X.LOW_MASS_RATIO) -> DataFrame:
    """Which panel count features have enough training mass to keep."""
    return X.drop_low_mass_columns(area_year_panel(spark, root), train_end, ratio)


def one_hot_features(spark: SparkSession, root: str, train_end: int = X.TRAIN_END) -> DataFrame:
    """One-hot profile categories per panel row, vocabularies from training years."""
    s = Sources(spark, root)
    return X.one_hot_features(_labels(s, FIRST_YEAR, LAST_YEAR), s.area_profile(), train_end)


def year_split(spark: SparkSession, root: str, train_end: int = X.TRAIN_END,
               validate_end: int = X.VALIDATE_END, test_end: int = X.TEST_END) -> DataFrame:
    """Panel rows labelled train, validate or test by year."""
    labels = _labels(Sources(spark, root), FIRST_YEAR, LAST_YEAR)
    return X.year_split(labels.select("tract", "block_group", "year"), train_end, validate_end, test_end)


def expanding_folds(spark: SparkSession, root: str, k: int = 3, mode: str = "period",
                    train_end: int = X.TRAIN_END) -> DataFrame:
    """Expanding time-ordered folds over the training panel rows."""
    labels = _labels(Sources(spark, root), FIRST_YEAR, LAST_YEAR)
    rows = labels.filter(labels.year <= train_end).select("tract", "block_group", "year")
    return X.expanding_folds(rows, k, mode).select("fold", "tract", "block_group", "year", "role")
