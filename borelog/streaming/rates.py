"""How fast wells get deeper, from the live topic.

The stream keeps a small summary of each well and time window, which a late message still
changes. Depth gained depends on all earlier windows, so it is worked out from the
summaries when they are read: a late message then corrects every window that it bears on.
"""

from pyspark.sql import DataFrame, Window, functions as F

from borelog.functions.codec import json_decode_struct
from borelog.functions.readings import finite_reading
from borelog.streaming.consumer import unique_messages

MINUTES = 10


def depth_windows(messages: DataFrame, minutes: int = MINUTES, horizon: str = None) -> DataFrame:
    """Per well and time window (from whole multiples of ``minutes`` in UTC): the messages
    with a depth, and their largest and smallest depth. A streaming aggregate to emit in
    update mode. Messages without a key or a usable depth are left out."""
    depth = finite_reading(json_decode_struct("value", ["depth"])["depth"])
    rows = (unique_messages(messages, horizon).where(F.col("key").isNotNull())
            .select(F.col("key").cast("string").alias("well_id"), "timestamp", depth.alias("depth")).where(F.col("depth").isNotNull()))
    return (rows.groupBy("well_id", F.window("timestamp", f"{minutes} minutes").alias("_w"))
            .agg(F.count(F.lit(1)).alias("samples"), F.max("depth").alias("deepest"), F.min("depth").alias("shallowest"))
            .select("well_id", F.col("_w.start").alias("window_start"), "samples", "deepest", "shallowest"))


def penetration_rates(windows: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """``depth_windows`` with the depth gained over all earlier windows of the well, and feet
    per hour. A well's first window gains what lies between its own smallest and largest depth."""
    earlier = Window.partitionBy("well_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("deepest").over(earlier), F.col("shallowest"))
    return (windows.withColumn("gained", F.greatest(F.col("deepest") - reached, F.lit(0.0)))
            .select("well_id", "window_start", "samples", "deepest", "gained", (F.col("gained") * (60 / minutes)).alias("feet_per_hour")))
