"""Runnable jobs over a folder of Parquet tables.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet`` (``well_logs``, ``log_messages``, ``las_lines``,
``well_headers``, ``curve_catalog``, ``page_cursors``), plus keyword
parameters with documented defaults, and returns a DataFrame. Jobs that write
tables put them in a fresh folder under ``spark.checkpoint.dir`` and return
what they read back.
"""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


# The example day and run date the jobs use when none is given.
EXAMPLE_DAY = "2026-03-20"
EXAMPLE_RUN_DATE = "2026-04-01"
