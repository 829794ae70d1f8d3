"""Checks of logged depths and readings against headers and earlier passes."""

from pyspark.sql import DataFrame, Window, functions as F

from borelog.functions.las import strip_text
from borelog.functions.readings import finite_reading
from borelog.operators.ranking import group_quantiles, with_next
from borelog.schema import READINGS

# Depth range, in feet, whose neighbouring depths are compared in one task.
DEPTH_BLOCK = 256.0


def header_depth_check(samples: DataFrame, headers: DataFrame, ends: float = 1.5, step: float = 0.05) -> DataFrame:
    """Per well of either table, the header's start, stop and step beside those logged.

    The latest usable header value counts. The logged step is the exact median of the gaps
    between neighbouring depths. Start and stop may be off by ``ends`` logged steps, the
    step by the share ``step``; ``disagrees`` says that at least one check fails. A value
    that can't be had is NULL, as is a check that needs it."""
    name, value = F.upper(strip_text("mnemonic")), finite_reading("value")
    latest = lambda mnemonic: F.max_by(value, F.when((name == mnemonic) & value.isNotNull(), F.col("seq")))
    header = headers.groupBy("well_id").agg(latest("STRT").alias("header_start"), latest("STOP").alias("header_stop"), latest("STEP").alias("header_step"))
    depths = samples.select("well_id", finite_reading("depth").alias("depth"))
    logged = depths.groupBy("well_id").agg(F.min("depth").alias("logged_start"), F.max("depth").alias("logged_stop"))
    gaps = with_next(depths.where("depth is not null"), ["well_id"], "depth", "_next", DEPTH_BLOCK).select("well_id", (F.col("_next") - F.col("depth")).alias("_gap"))
    steps = group_quantiles(gaps, ["well_id"], "_gap", [0.5]).withColumnRenamed("q0", "logged_step")
    out = logged.join(steps, "well_id", "left").join(header, "well_id", "full")
    near = lambda a, b, most: F.abs(F.col(a) - F.col(b)) <= most * F.col("logged_step")
    checks = {"start_ok": near("header_start", "logged_start", ends), "stop_ok": near("header_stop", "logged_stop", ends),
              "step_ok": near("header_step", "logged_step", step)}
    fails = [F.coalesce(~F.col(c), F.lit(False)) for c in checks]
    return out.withColumns(checks).select("well_id", "header_start", "header_stop", "header_step", "logged_start", "logged_stop", "logged_step",
                                          *checks, (fails[0] | fails[1] | fails[2]).alias("disagrees"))


def repeat_pass_check(samples: DataFrame, curves=READINGS) -> DataFrame:
    """Per well and curve with readings repeated at the same depth, how far each differs from
    the reading before it: ``repeats, mean_abs_diff, max_abs_diff`` and the depths ``top`` and
    ``base`` between which they lie. Replayed rows change nothing.

    Rows meet by well and depth, never a whole well."""
    rows = samples.select("well_id", "seq", *[finite_reading(c).alias(c) for c in ["depth", *curves]]).where("depth is not null")
    # one shuffle serves both the removal of copies and the window
    rows = rows.repartition("well_id", "depth").dropDuplicates(["well_id", "depth", "seq"])
    before = Window.partitionBy("well_id", "depth").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    diffs = rows.select("well_id", "depth", *[F.abs(F.col(c) - F.last(c, ignorenulls=True).over(before)).alias(c) for c in curves])
    wide = diffs.groupBy("well_id").agg(*[F.struct(
        F.lit(c).alias("curve"), F.count(c).alias("repeats"), F.avg(c).alias("mean_abs_diff"), F.max(c).alias("max_abs_diff"),
        F.min(F.when(F.col(c).isNotNull(), F.col("depth"))).alias("top"), F.max(F.when(F.col(c).isNotNull(), F.col("depth"))).alias("base")).alias(c)
        for c in curves])
    return wide.select("well_id", F.inline(F.array(*curves))).where("repeats > 0")
