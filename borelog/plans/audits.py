"""Data-quality audit jobs."""

from pyspark.sql import DataFrame, SparkSession

from borelog.operators import audit as A, checks as K
from borelog.plans import load
from borelog.plans.samples import samples


def raw_enriched_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and day: raw, singular, enriched and all-NULL row counts."""
    return A.raw_enriched_reconcile(samples(spark, data_dir))


def daily_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows, wells, replayed rows and rows without a usable depth."""
    return A.daily_ingest_volume(samples(spark, data_dir))


def well_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well: rows, distinct depths, depth range, dates and curves carrying data."""
    return A.well_summary(samples(spark, data_dir))


def sample_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well: replayed rows and depths logged more than once."""
    return A.sample_duplicate_audit(samples(spark, data_dir))


def late_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples arriving no deeper than their well already reached."""
    return A.late_sample_report(samples(spark, data_dir))


def message_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once under different offsets."""
    return A.message_retry_audit(load(spark, data_dir, "log_messages"))


def message_quarantine(spark: SparkSession, data_dir: str, quarantine: str = None,
                       passed: str = None) -> DataFrame:
    """Split the messages: failing ones (with the reason) go to a quarantine
    table, the others, unchanged, to a table of clean messages that the
    sample tables are fed from. Returns the failing ones."""
    from borelog.streaming.runner import run_together
    from borelog.workspace import fresh_dir

    quarantine = quarantine or fresh_dir(spark, "message_quarantine")
    passed = passed or fresh_dir(spark, "clean_messages")
    tagged = A.distinct_messages(load(spark, data_dir, "log_messages")).withColumn(
        "reason", A.quarantine_reason()).persist()
    try:
        bad = tagged.where("reason IS NOT NULL").select("partition", "offset", "key", "value", "reason").checkpoint()
        good = tagged.where("reason IS NULL").drop("reason")
        run_together(lambda: bad.write.mode("append").parquet(quarantine),
                     lambda: good.write.mode("append").parquet(passed))
    finally:
        tagged.unpersist()
    return bad


def header_depth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well, the header's start, stop and step against the logged depths."""
    return K.header_depth_check(samples(spark, data_dir), load(spark, data_dir, "header_loads"))


def repeat_pass_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and curve, how far readings logged again at a depth differ from the earlier ones."""
    return K.repeat_pass_check(samples(spark, data_dir))


def depth_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well: logged depth step, expected and missing depths, coverage breaks."""
    return A.depth_step_audit(samples(spark, data_dir))
