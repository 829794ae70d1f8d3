"""Curves of all wells on one regular depth grid."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from borelog.functions.readings import finite_reading
from borelog.operators.views import dedup_depth
from borelog.schema import CURVES, READINGS

# Grid steps of one block. A well is cut into blocks, so its depths spread over many tasks.
BLOCK_STEPS = 128
# Curves that hold codes, which have no values in between.
FLAGS = ["btsflag"]


def finite_samples(df: DataFrame) -> DataFrame:
    """``well_id, seq`` and the curves, missing readings (infinities too) as NULL, one row per
    well and depth: the latest. Rows without a depth drop."""
    rows = df.select("well_id", "seq", *[finite_reading(c).alias(c) for c in CURVES]).where(F.col("depth").isNotNull())
    return dedup_depth(rows)


def _between(above: Column, below: Column, depth: Column, max_gap: float, flag: bool) -> Column:
    """The value at ``depth`` from the nearest readings (depth, value) at or above it and below it."""
    gap, share = below["depth"] - above["depth"], depth - above["depth"]
    nearer = F.when(share <= below["depth"] - depth, above["value"]).otherwise(below["value"])
    value = nearer if flag else above["value"] + (below["value"] - above["value"]) * share / gap
    return F.when(above["depth"] == depth, above["value"]).when(gap <= max_gap, value)


def resample_curves(df: DataFrame, step: float = 0.5, max_gap: float = 2.0) -> DataFrame:
    """Per well and whole multiple of ``step``, the curves there: ``well_id, depth`` and the readings.

    A reading at a grid depth stays as it is. Elsewhere a value is interpolated linearly
    between the curve's nearest readings above and below, if they are at most ``max_gap``
    apart; a flag takes the nearer one, the shallower on a tie. Grid depths without any
    value are left out.

    Rows closer than ``max_gap`` to the edge of a block are copied into the next one, which
    makes blocks independent. A row then gives the grid depths from its own depth up to the
    following row's, since no curve has a reading between the two."""
    width = step * BLOCK_STEPS
    block = lambda depth: F.floor(depth / F.lit(width)).cast("long")
    rows = finite_samples(df).drop("seq")
    rows = rows.withColumn("_blk", F.explode(F.sequence(block(F.col("depth") - max_gap), block(F.col("depth") + max_gap))))
    down = Window.partitionBy("well_id", "_blk").orderBy("depth")
    up = Window.partitionBy("well_id", "_blk").orderBy(F.desc("depth"))
    reading = lambda c: F.when(F.col(c).isNotNull(), F.struct("depth", F.col(c).alias("value")))
    near = rows.select(
        "well_id", "_blk", "depth", F.lead("depth").over(down).alias("_next"),
        *[F.last(reading(c), ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_a_{c}") for c in READINGS],
        *[F.last(reading(c), ignorenulls=True).over(up.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_b_{c}") for c in READINGS])
    own = F.ceil(F.col("depth") / step)
    last = F.when(F.col("_next") - F.col("depth") <= max_gap, F.ceil(F.col("_next") / step) - 1).otherwise(F.floor(F.col("depth") / step))
    grid = (near.where(last >= own).withColumn("_k", F.explode(F.sequence(own, last)))
            .where(F.floor(F.col("_k") / BLOCK_STEPS) == F.col("_blk")).withColumn("_grid", F.col("_k") * F.lit(float(step))))
    values = [_between(F.col(f"_a_{c}"), F.col(f"_b_{c}"), F.col("_grid"), max_gap, c in FLAGS).alias(c) for c in READINGS]
    return grid.select("well_id", F.col("_grid").alias("depth"), *values).where(F.coalesce(*READINGS).isNotNull())
