"""Row-level jobs over the stored samples and the raw messages."""

from pyspark.sql import DataFrame, SparkSession

from borelog.functions.codec import json_encode as encode
from borelog.functions.readings import porosity as phi, water_saturation as sw
from borelog.operators import enrich as E, views as V
from borelog.operators.messages import decode_messages, repaired_messages
from borelog.plans import EXAMPLE_RUN_DATE, load
from borelog.schema import CURVES, SAMPLE_SCHEMA
from borelog.workspace import fresh_dir

_SAMPLE_COLUMNS = [f.name for f in SAMPLE_SCHEMA.fields]


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "well_logs").select(*_SAMPLE_COLUMNS)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored sample as a UTF-8 JSON object of its 14 named curves."""
    return samples(spark, data_dir).select("well_id", "seq", encode(CURVES).alias("value"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoded into 14 nullable curves, keyed by partition and offset."""
    return decode_messages(load(spark, data_dir, "log_messages")).drop("seq")


def message_repair_backfill(spark: SparkSession, data_dir: str, table: str = None) -> DataFrame:
    """Samples recovered from messages that name or write numbers differently, written to a
    table of their own (``table``, replaced as a whole, or a fresh folder) and read back."""
    repaired = repaired_messages(load(spark, data_dir, "log_messages"))
    table = table or fresh_dir(spark, "repaired_samples")
    repaired.write.mode("overwrite").parquet(table)
    return spark.read.schema(repaired.schema).parquet(table)


def valid_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which formula inputs of each sample are usable, and how many curves are."""
    return E.reading_flags(samples(spark, data_dir))


def porosity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porosity of each sample (NULL where r15p is not a usable reading)."""
    return samples(spark, data_dir).select("well_id", "seq", phi("r15p").alias("phi"))


def water_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water saturation of each sample (NULL where an input is unusable or the ratio is -1)."""
    return samples(spark, data_dir).select("well_id", "seq", sw("r09p", "r39p").alias("sw"))


def enrich_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-singular sample with porosity and water saturation added."""
    return E.enrich_samples(samples(spark, data_dir))


def singular_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples whose saturation denominator is zero; they stay out of enrichment."""
    return E.singular_samples(samples(spark, data_dir))


def route_daily(spark: SparkSession, data_dir: str, run_date=EXAMPLE_RUN_DATE) -> DataFrame:
    """Each row stamped with the run date and the names of the dated tables it goes to."""
    return E.route_daily(samples(spark, data_dir), run_date)


def mask_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with the sentinel and NaN turned into NULL in all curves."""
    return V.mask_sentinel(samples(spark, data_dir))


def depth_window(spark: SparkSession, data_dir: str, lo: float = 7500.0, hi: float = 11000.0) -> DataFrame:
    """The samples inside the display depth window."""
    return V.depth_window(samples(spark, data_dir), lo, hi)


def dedup_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and masked depth, the latest sample (highest seq)."""
    return V.dedup_depth(V.mask_sentinel(samples(spark, data_dir)))
