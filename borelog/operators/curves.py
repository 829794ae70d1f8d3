"""Curve-level views for plotting: labels, plot series, unbroken segments and gaps.

The curve catalog is a fixed plotting dimension (one row per curve), so it is
broadcast; samples are never shuffled to meet it.
"""

from pyspark.sql import DataFrame, Window, functions as F

from borelog.functions.readings import masked
from borelog.functions.text import shortest_double_text
from borelog.schema import READINGS


def unpivot_curves(df: DataFrame, ids, curves=READINGS, mask: bool = True) -> DataFrame:
    """One row per input row and curve: ``ids..., curve, value``."""
    vals = df.select(*ids, *[(masked(c) if mask else F.col(c)).alias(c) for c in curves])
    return vals.unpivot(list(ids), list(curves), "curve", "value")


def label_curves(long_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Description and unit of each curve reading; a curve missing from the
    catalog gets its upper-cased name and ``Units``."""
    cat = F.broadcast(catalog.select(
        F.col("curve").alias("_curve"), F.col("descr").alias("_descr"), F.col("unit").alias("_unit")
    ))
    j = long_df.join(cat, long_df["curve"] == cat["_curve"], "left")
    known = F.col("_curve").isNotNull()
    return j.select(
        *[c for c in long_df.columns],
        F.when(known, F.col("_descr")).otherwise(F.upper("curve")).alias("descr"),
        F.when(known, F.col("_unit")).otherwise(F.lit("Units")).alias("unit"),
    )


def track_series(view: DataFrame, catalog: DataFrame, by=("well_id",)) -> DataFrame:
    """Plot-ready ``(depth, value)`` series with track and axis scale, for each
    catalog curve that is a column of the view and has a value in that well.
    Gaps stay as NULL values so the plot breaks there."""
    cat = catalog.select("curve", "track", "scale", "lo", "hi", "overlay")
    curves = [c for c in READINGS if c in view.columns]
    long_df = unpivot_curves(view, [*by, "depth"], curves, mask=False)
    # Readings per (well, curve) over the view itself: one row per depth of
    # the window, so the group stays small and the view is computed once.
    n = F.count("value").over(Window.partitionBy(*by, "curve"))
    return (
        long_df.join(F.broadcast(cat), "curve")
        .withColumn("_n", n)
        .where(F.col("_n") > 0)
        .select(*by, "curve", "track", "scale", "lo", "hi", "overlay", "depth", "value")
    )


def _ordered(by):
    return Window.partitionBy(*by, "curve").orderBy("depth")


def curve_segments(view: DataFrame, curves=READINGS, by=("well_id",)) -> DataFrame:
    """Unbroken runs of readings per curve, in depth order: ``top, base, samples``.

    A running count of missing readings numbers the runs; rows of one run share
    it. The window is per (well, curve) over the live view, which holds one row
    per depth inside the display window, so its groups are bounded by the
    depth resolution and not by how many samples a well logged."""
    long_df = unpivot_curves(view, [*by, "depth"], curves, mask=False)
    upto = _ordered(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = long_df.withColumn("_run", F.sum(F.col("value").isNull().cast("long")).over(upto))
    return (
        runs.where(F.col("value").isNotNull())
        .groupBy(*by, "curve", "_run")
        .agg(F.min("depth").alias("top"), F.max("depth").alias("base"),
             F.count("*").alias("samples"))
        .drop("_run")
    )


def curve_gap_runs(view: DataFrame, curves=READINGS, by=("well_id",)) -> DataFrame:
    """Runs of missing readings lying between two readings of the same curve."""
    long_df = unpivot_curves(view, [*by, "depth"], curves, mask=False)
    w = _ordered(by)
    present = F.col("value").isNotNull().cast("long")
    runs = long_df.withColumns({
        "_before": F.sum(present).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_total": F.sum(present).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    return (
        runs.where(F.col("value").isNull() & (F.col("_before") > 0)
                   & (F.col("_total") > F.col("_before")))
        .groupBy(*by, "curve", "_before")
        .agg(F.min("depth").alias("top"), F.max("depth").alias("base"),
             F.count("*").alias("samples"))
        .drop("_before")
    )


def curve_header(headers: DataFrame) -> DataFrame:
    """Header parameters as text: a missing value is the empty string."""
    return headers.select(
        "well_id", "mnemonic", "descr", "unit",
        F.coalesce(shortest_double_text("value"), F.lit("")).alias("value_text"),
    )
