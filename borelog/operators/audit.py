"""Data-quality audits over stored samples and raw messages."""

from pyspark.sql import DataFrame, functions as F

from borelog.functions.codec import is_json_object
from borelog.functions.readings import is_singular, masked
from borelog.operators.ranking import prior_max
from borelog.schema import CURVES, READINGS, SENTINEL


def raw_enriched_reconcile(raw: DataFrame) -> DataFrame:
    """Per (well, day): raw rows, singular rows, the enriched rows they leave,
    and all-NULL rows (undecodable messages)."""
    all_null = F.lit(True)
    for c in CURVES:
        all_null = all_null & F.col(c).isNull()
    return (
        raw.groupBy("well_id", "log_date")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(is_singular("r09p", "r39p")).alias("singular_rows"),
            F.count_if(all_null).alias("all_null_rows"),
        )
        .select("well_id", "log_date", "raw_rows", "singular_rows",
                (F.col("raw_rows") - F.col("singular_rows")).alias("enriched_rows"),
                "all_null_rows")
    )


def daily_ingest_volume(df: DataFrame) -> DataFrame:
    """Per day: rows, wells, replayed rows (rows minus distinct seq) and rows
    whose depth is missing (NULL, NaN or the sentinel)."""
    return (
        df.groupBy("log_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("well_id").alias("wells"),
            F.count_distinct("seq").alias("_seqs"),
            F.count_if(masked("depth").isNull()).alias("missing_depth"),
        )
        .select("log_date", "rows", "wells", (F.col("rows") - F.col("_seqs")).alias("replayed"),
                "missing_depth")
    )


def well_summary(df: DataFrame, readings=READINGS) -> DataFrame:
    """One line per well: rows, distinct depths, depth range, dates and how many
    curves carry at least one reading (after masking)."""
    d = masked("depth")
    present = [(F.count(masked(c)) > 0).cast("int") for c in readings]
    return df.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(d).alias("depths"),
        F.min(d).alias("min_depth"),
        F.max(d).alias("max_depth"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        sum(present[1:], present[0]).alias("curves_present"),
    )


def sample_duplicate_audit(df: DataFrame) -> DataFrame:
    """Per well: rows, replayed rows, depths logged under two or more distinct
    ``seq``, and the most distinct ``seq`` at one such depth (0 when none).

    One pass: rows fold to one row per (well, seq, depth) with its copy count
    (copies share their depth), then per (well, depth), then per well."""
    per_seq = (df.select("well_id", "seq", masked("depth").alias("depth"))
               .groupBy("well_id", "seq", "depth").agg(F.count(F.lit(1)).alias("_copies")))
    per_depth = per_seq.groupBy("well_id", "depth").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_seqs"))
    relogged = F.col("depth").isNotNull() & (F.col("_seqs") >= 2)
    return per_depth.groupBy("well_id").agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_seqs")).alias("replayed"),
        F.count_if(relogged).alias("relogged_depths"),
        F.coalesce(F.max(F.when(relogged, F.col("_seqs"))), F.lit(0)).cast("long").alias("max_copies"),
    )


def late_sample_report(df: DataFrame) -> DataFrame:
    """Rows that arrive no deeper than their well already reached: per well in
    ``seq`` order, depth <= the largest depth among rows with a smaller ``seq``.
    Missing depths are ignored and identical replayed rows count once."""
    rows = (
        df.select("well_id", "seq", "log_date", masked("depth").alias("depth"))
        .where(F.col("depth").isNotNull())
    )
    return (
        prior_max(rows, ["well_id"], "seq", "depth", out="high_water", distinct=True)
        .where(F.col("depth") <= F.col("high_water"))
        .select("well_id", "seq", "log_date", "depth", "high_water")
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each (partition, offset) once: a message landed twice is one message."""
    return messages.dropDuplicates(["partition", "offset"])


def quarantine_reason(key="key", value="value"):
    """``no_key``, ``not_json`` or NULL for a message that can become a sample."""
    return (
        F.when(F.col(key).isNull(), F.lit("no_key"))
        .when(~is_json_object(F.col(value)), F.lit("not_json"))
    )


def split_messages(messages: DataFrame):
    """``(passed, quarantined)``: messages that can become a sample of a known
    well, unchanged, and the others with the first reason that applies."""
    tagged = distinct_messages(messages).withColumn("reason", quarantine_reason())
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "value", "reason")
    return passed, quarantined


def message_quarantine(messages: DataFrame) -> DataFrame:
    return split_messages(messages)[1]


def message_retry_audit(messages: DataFrame) -> DataFrame:
    """Messages a producer sent more than once under different offsets: per
    (key, exact value bytes) with two or more distinct positions."""
    return (
        distinct_messages(messages.select("key", "value", "partition", "offset"))
        .groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"))
        .where(F.col("copies") >= 2)
        .select(F.col("key").cast("string").alias("well_id"), "value", "copies", "first_offset")
    )


def message_counts(messages: DataFrame, sentinel: float = SENTINEL) -> DataFrame:
    """Per well: messages, those whose value is one JSON object, and those
    holding a JSON number under ``depth`` that is not the sentinel."""
    from borelog.functions.codec import json_decode_struct

    depth = json_decode_struct(F.col("value"), ["depth"], narrow=False)["depth"]
    return (
        messages.select(
            F.col("key").cast("string").alias("well_id"),
            is_json_object(F.col("value")).alias("_ok"),
            depth.alias("_depth"),
        )
        .groupBy("well_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("_ok").alias("decoded"),
            F.count_if(F.col("_depth").isNotNull() & (F.col("_depth") != sentinel)).alias("with_depth"),
        )
    )


def depth_step_audit(df: DataFrame, decimals: int = 2, gap_factor: float = 1.5) -> DataFrame:
    """Per well, how regularly it was logged in depth.

    Over the well's distinct (masked) depths: ``step`` is the most frequent
    spacing between consecutive depths (rounded to ``decimals``, which absorbs
    the 32-bit rounding of stored depths; the smaller on ties; NULL when every
    spacing rounds to zero, and then so are ``expected`` and ``missing``), ``expected``
    the depths a regular log at that step would hold from ``min_depth`` to
    ``max_depth``, ``missing`` how many of them are absent, and ``gaps`` how
    many spacings exceed ``gap_factor`` steps.

    The ordered pass runs over one row per distinct depth of a well; it folds
    into a small histogram of spacings per well (carrying the depth extent),
    from which everything else is read."""
    from pyspark.sql import Window

    depths = (df.select("well_id", masked("depth").alias("depth"))
              .where(F.col("depth").isNotNull())
              .distinct())
    w = Window.partitionBy("well_id").orderBy("depth")
    spacing = depths.withColumn("_gap", F.round(F.col("depth") - F.lag("depth").over(w), decimals))
    hist = spacing.groupBy("well_id", "_gap").agg(
        F.count(F.lit(1)).alias("_n"), F.min("depth").alias("_lo"), F.max("depth").alias("_hi"))
    spaced = F.col("_gap") > 0
    per_well = Window.partitionBy("well_id")
    hist = hist.withColumn("_step", F.max(F.when(spaced, F.struct(F.col("_n"), -F.col("_gap")))).over(per_well))
    step = -F.col("_step")["col2"]
    out = hist.groupBy("well_id").agg(
        F.sum("_n").alias("depths"), F.min("_lo").alias("min_depth"), F.max("_hi").alias("max_depth"),
        F.first(step).alias("step"),
        F.sum(F.when(spaced & (F.col("_gap") > step * gap_factor), F.col("_n")).otherwise(0)).alias("gaps"),
    )
    expected = (F.round((F.col("max_depth") - F.col("min_depth")) / F.col("step")) + 1).cast("long")
    return out.select(
        "well_id", "depths", "min_depth", "max_depth", "step",
        expected.alias("expected"), (expected - F.col("depths")).alias("missing"),
        F.when(F.col("step").isNotNull(), F.col("gaps")).cast("long").alias("gaps"),
    )


def stored_counts(rows: DataFrame, layer: str) -> DataFrame:
    """Per day and well of a stored table: its rows, and its samples (distinct ``seq``)."""
    return (rows.groupBy("log_date", "well_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("samples"))
            .select(F.lit(layer).alias("layer"), "log_date", "well_id", "rows", "samples"))
