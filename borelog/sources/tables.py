"""The raw and enriched daily sample tables.

A daily table is a Parquet table partitioned by ``log_date`` (the partition
replaces the layout's date-suffixed table names), so reading one day
prunes to one folder and range predicates on ``depth`` reach the scan.
Tables written by the streaming consumer carry a second partition level,
``batch_id``, so a replayed micro-batch overwrites exactly its own files.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from borelog.schema import ENRICHED_SCHEMA, SAMPLE_SCHEMA
from borelog.workspace import append_partitions, fresh_dir


def ensure_tables(spark: SparkSession, namespace: str, location: str,
                  raw: str = "well_logs", enriched: str = "petrophysics",
                  partition_by=("log_date",)) -> dict:
    """Create the namespace and the raw and enriched tables if absent.

    Tables a stream writes are partitioned by ``("batch_id", "log_date")``.
    Returns the table paths ``{"raw": ..., "enriched": ...}``."""
    paths = {"raw": f"{location}/{raw}", "enriched": f"{location}/{enriched}"}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name, schema, path in ((raw, SAMPLE_SCHEMA, paths["raw"]),
                               (enriched, ENRICHED_SCHEMA, paths["enriched"])):
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
        if "batch_id" in partition_by:
            fields.append("`batch_id` int")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({', '.join(fields)}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'"
        )
    # A table that already existed keeps its own location.
    return {"raw": table_location(spark, f"{namespace}.{raw}"),
            "enriched": table_location(spark, f"{namespace}.{enriched}")}


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _append_days(df: DataFrame, target: str) -> None:
    """One append for each ``log_date``, in date order, so that a reader that sees a day
    also sees all earlier ones. The rows are written once, and their files then moved."""
    staging = fresh_dir(df.sparkSession, "appended")
    df.write.partitionBy("log_date").parquet(staging)
    append_partitions(df.sparkSession, staging, target)


def append_raw(df: DataFrame, target: str) -> None:
    """Append decoded samples unchanged (sentinels, duplicates and all-NULL rows
    included) to the raw table; earlier files are never rewritten."""
    _append_days(_conform(df, SAMPLE_SCHEMA), target)


def append_enriched(df: DataFrame, target: str) -> None:
    """Append enriched samples (curves plus ``phi`` and ``sw``)."""
    _append_days(_conform(df, ENRICHED_SCHEMA), target)


def read_table(spark: SparkSession, target: str, schema=SAMPLE_SCHEMA) -> DataFrame:
    """A daily table with its columns in schema order (Spark puts partition
    columns last when it reads a partitioned folder)."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def scan_daily(spark: SparkSession, target: str, day, schema=SAMPLE_SCHEMA) -> DataFrame:
    """All columns of one day's partition. A day without a partition gives an
    empty result; a missing or unreadable table is an error."""
    return read_table(spark, target, schema).where(F.col("log_date") == F.lit(day).cast("date"))


def write_batch(df: DataFrame, target: str, batch_id: int, partition_by=("log_date",)) -> None:
    """Write one micro-batch so that writing it again replaces it: the rows go
    to the batch's own folder ``batch_id=N`` (partitioned inside by
    ``partition_by``), which an overwrite replaces as a whole."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{target.rstrip('/')}/batch_id={int(batch_id)}")
