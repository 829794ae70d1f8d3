"""The live depth tail and the live view it feeds.

Per well, a cursor holds the deepest depth passed so far. In each micro-batch
a row passes when its (masked) depth is deeper than the cursor as it stood
before the batch; rows of one batch do not affect each other. A row with a
depth that does not pass is late. Afterwards the cursor moves to the deepest
passed depth.

The cursor table has one row per well, so the batch joins it without
shuffling the samples once Spark sees its size; it is kept as a versioned
state table (see ``state``). Because batches never pass the same depth of a
well twice, the live view grows by appending each batch's passed rows, deduped
by depth and cut to the window, and never has to be rewritten.
"""

from pyspark.sql import DataFrame, functions as F, types as T

from borelog.operators.stats import curve_stats
from borelog.operators.views import dedup_depth, depth_window, mask_sentinel
from borelog.schema import CURVES, DEPTH_WINDOW
from borelog.sources.tables import write_batch
from borelog.streaming.runner import run_together
from borelog.streaming.state import VersionedState

CURSOR_SCHEMA = "well_id string, cursor double"


def tail_batch(rows: DataFrame, cursors: DataFrame):
    """``(passed, late)`` rows of one masked batch, each with its ``cursor``."""
    with_depth = rows.where(F.col("depth").isNotNull()).join(cursors, "well_id", "left")
    deeper = F.col("cursor").isNull() | (F.col("depth") > F.col("cursor"))
    return with_depth.where(deeper), with_depth.where(~deeper)


def view_bucket(buckets: int):
    """A hash bucket for a well. The view's files are sorted by it, so refreshing
    a few wells skips the parts of each file that hold none of them."""
    return F.pmod(F.xxhash64("well_id"), F.lit(buckets)).cast("int")


def advance(cursors: DataFrame, passed: DataFrame) -> DataFrame:
    """Each well's cursor moved to its deepest passed depth (one aggregate)."""
    moved = cursors.unionByName(passed.select("well_id", F.col("depth").alias("cursor")))
    return moved.groupBy("well_id").agg(F.max("cursor").alias("cursor"))


class LiveTail:
    """``foreachBatch`` function for the depth tail and its outputs.

    Each output is optional: ``tail_out`` (passed rows), ``late_out`` (late
    rows with the cursor they failed), ``view_out`` (the live view) and
    ``stats_out`` (statistics of the view, rewritten per touched well)."""

    def __init__(self, state_dir: str, tail_out: str = None, late_out: str = None,
                 view_out: str = None, stats_out: str = None, mask_columns=CURVES,
                 stats_columns=CURVES, lo: float = DEPTH_WINDOW[0], hi: float = DEPTH_WINDOW[1],
                 prepare=None, view_buckets: int = 64):
        self.state = VersionedState(f"{state_dir}/cursors", CURSOR_SCHEMA)
        self.tail_out, self.late_out = tail_out, late_out
        self.view_out, self.stats_out = view_out, stats_out
        self.mask_columns, self.stats_columns = list(mask_columns), list(stats_columns)
        self.lo, self.hi = lo, hi
        self.prepare = prepare
        self.view_buckets = view_buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.prepare is not None:
            batch = self.prepare(batch, batch_id)
        rows = mask_sentinel(batch, self.mask_columns).persist()
        try:
            cursors = self.state.before(spark, batch_id)
            passed, late = tail_batch(rows, cursors)
            cols = rows.columns
            writes = [lambda: self.state.write(advance(cursors, passed), batch_id)]
            if self.tail_out:
                writes.append(lambda: write_batch(passed.select(*cols), self.tail_out, batch_id, ()))
            if self.late_out:
                writes.append(lambda: write_batch(late.select(*cols, "cursor"), self.late_out, batch_id, ()))
            if self.view_out:
                writes.append(lambda: self._write_view(passed.select(*cols), batch_id, spark))
            run_together(*writes)
        finally:
            rows.unpersist()

    def _write_view(self, passed: DataFrame, batch_id: int, spark) -> None:
        added = dedup_depth(depth_window(passed, self.lo, self.hi))
        if not self.stats_out:
            write_batch(added, self.view_out, batch_id, ())
            return
        # A column and not folders: those would add up to buckets times batches, all listed in each batch.
        added = (added.withColumn("bucket", view_bucket(self.view_buckets))
                 .repartition("bucket").sortWithinPartitions("bucket").persist())
        try:
            write_batch(added, self.view_out, batch_id, ())
            self._refresh_stats(added, spark)
        finally:
            added.unpersist()

    def _refresh_stats(self, added: DataFrame, spark) -> None:
        """Recompute the statistics of the wells this batch added rows for,
        reading only their buckets of the view."""
        buckets = [r[0] for r in added.select("bucket").distinct().collect()]
        if not buckets:
            return
        touched = added.select("well_id").distinct()
        schema = T.StructType(added.schema.fields + [T.StructField("batch_id", T.IntegerType())])
        view = (spark.read.schema(schema).parquet(self.view_out)
                .where(F.col("bucket").isin(buckets))
                .join(touched, "well_id", "left_semi"))
        stats = curve_stats(view, self.stats_columns, mask=False, quartiles="grouped")
        (stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("well_id").parquet(self.stats_out))
