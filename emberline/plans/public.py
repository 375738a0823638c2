"""Public jobs: calls and fire risk per census block, for users who may not see addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import blocks as B
from ..operators import evaluate as E
from ..operators import models as M
from ..operators.trees import ForestPreset
from ..session import table_path
from ..sources.files import write_and_read, write_run_partition
from .commercial import AS_OF, MONTHS
from .common import Sources

# Earlier periods whose outcomes a run learns from.
LEARNING_PERIODS = 2


def public_call_release(spark: SparkSession, root: str) -> DataFrame:
    """Calls per census block, day and code; written as a table."""
    s = Sources(spark, root)
    located = B.address_blocks(s.raw.assessments, B.parcel_blocks(s.raw.parcels))
    return write_and_read(spark, B.calls_by_block(s.clean_incidents("residential"), located),
                          table_path(spark, "public_calls"), publish=True)


def public_risk_run(spark: SparkSession, root: str, as_of: str = AS_OF, months: int = MONTHS,
                    preset: ForestPreset = M.FOREST_CV, run_id: str | None = None) -> DataFrame:
    """Fire risk of every census block in the ``months`` months up to ``as_of``, from the public calls.

    Writes the public calls and adds the run's metrics to the log.
    """
    s = Sources(spark, root)
    blocks = B.parcel_blocks(s.raw.parcels)
    rows = B.block_period_rows(public_call_release(spark, root), s.findings("residential"),
                               B.block_profile(s.raw.assessments, blocks), blocks, as_of, months, LEARNING_PERIODS + 1)
    rows = write_and_read(spark, rows, table_path(spark, "block_periods"))
    train, keys = rows.where("period > 0"), [*B.BLOCK, "period"]
    measures = list(B.BLOCK_MEANS)
    design = M.fit_design(train, [(n, F.col(n)) for n in ["calls", "fires", "inspections", *measures]],
                          impute=measures, categories=list(B.BLOCK_MODES))
    model = M.grow_forest(design.assemble(train, [*keys, "fire"]), keys, preset)
    keep = [*B.BLOCK, "fire"]
    scored = M.forest_scores(design.assemble(rows.where("period = 0"), keep), model, keep).select(
        *B.BLOCK, F.col("fire").alias("label"), "risk_score", "fire_pred")
    scored = write_and_read(spark, scored, table_path(spark, "block_scores"), publish=True)
    metrics = E.run_metrics(E.confusion_matrix(scored, "label", "fire_pred")).withColumn(
        "cutoff", F.add_months(F.to_date(F.lit(as_of)), -months))
    write_run_partition(metrics, table_path(spark, "run_metrics"), run_id or f"public-{as_of}")
    return scored
