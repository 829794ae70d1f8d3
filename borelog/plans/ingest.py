"""LAS loading and publishing jobs over the ``las_lines`` table."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from borelog.operators import las as L
from borelog.plans import load
from borelog.schema import CURVES
from borelog.sources import topic
from borelog.workspace import fresh_dir


def las_data_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each LAS file's data-section lines: after the first ``~A`` line, or all lines without one."""
    return L.las_data_section(load(spark, data_dir, "las_lines"))


def las_drop_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every LAS line stripped of surrounding white space, blank and ``#`` lines left out."""
    return L.las_drop_comments(load(spark, data_dir, "las_lines"))


def las_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every LAS line split into tokens at runs of white space, with the token count."""
    return L.las_tokens(load(spark, data_dir, "las_lines")).withColumn(
        "n_tokens", F.col("n_tokens").cast("int"))


def las_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate data lines that are samples: at least 14 tokens, all numeric."""
    return L.las_valid_rows(load(spark, data_dir, "las_lines"))


def las_bind_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 14 numbers of each sample line named as the curves, as doubles."""
    return L.las_bind_curves(load(spark, data_dir, "las_lines"))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per LAS file: candidate data lines and the samples accepted from them."""
    return L.ingest_counts(load(spark, data_dir, "las_lines"))


def las_header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameters in the header sections of LAS files."""
    return L.las_parameters(load(spark, data_dir, "las_lines"))


def las_rejected_lines(spark: SparkSession, data_dir: str, quarantine: str = None) -> DataFrame:
    """Rejected candidate lines, also appended to a quarantine table."""
    quarantine = quarantine or fresh_dir(spark, "las_quarantine")
    rejected = L.las_rejected_lines(load(spark, data_dir, "las_lines")).checkpoint()
    rejected.write.mode("append").parquet(quarantine)
    return rejected


def las_to_samples(spark: SparkSession, data_dir: str, raw_table: str = None,
                   counts_table: str = None, run_date=None) -> DataFrame:
    """Load LAS files straight into the raw daily table (dated ``run_date``,
    today by default), log per-file line counts, and return the loaded rows.

    The source file stays on each stored row, so a well's several files keep
    apart (``seq`` is the line number within its file)."""
    lines = load(spark, data_dir, "las_lines")
    raw_table = raw_table or fresh_dir(spark, "raw")
    counts_table = counts_table or fresh_dir(spark, "las_ingest_counts")
    day = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    samples = L.las_samples(lines).withColumn("log_date", day).checkpoint()
    samples.write.mode("append").partitionBy("log_date").parquet(raw_table)
    L.ingest_counts(lines).withColumn("log_date", day).write.mode("append").parquet(counts_table)
    return samples.select("well_id", "file_name", "seq", *CURVES)


def las_publish(spark: SparkSession, data_dir: str, topic_path: str = None,
                counts_table: str = None) -> DataFrame:
    """Publish one JSON message per sample line to the sample topic, log
    per-file line counts, and return the messages sent."""
    lines = load(spark, data_dir, "las_lines")
    staged = L.las_messages(lines).checkpoint()
    topic_path = topic_path or fresh_dir(spark, "topic")
    counts_table = counts_table or fresh_dir(spark, "las_publish_counts")
    topic.publish(staged, topic_path, order=("key", "file_name", "line_no"))
    L.ingest_counts(lines).write.mode("append").parquet(counts_table)
    return staged
