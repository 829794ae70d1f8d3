"""Petrophysical enrichment: porosity and water saturation per sample.

A singular sample (both resistivities valid and ``1 + r09p/r39p`` exactly 0)
has no saturation; it reaches the raw table only and never the enriched one.
"""

from pyspark.sql import DataFrame, functions as F

from borelog.functions.readings import is_singular, porosity, valid_reading, water_saturation
from borelog.schema import CURVES


def with_derived(df: DataFrame) -> DataFrame:
    """All input columns plus ``phi`` and ``sw``; no row removed."""
    return df.withColumns({"phi": porosity("r15p"), "sw": water_saturation("r09p", "r39p")})


def enrich_samples(df: DataFrame) -> DataFrame:
    """Every non-singular row, unchanged, plus ``phi`` and ``sw``."""
    return with_derived(df.where(~is_singular("r09p", "r39p")))


def singular_samples(df: DataFrame) -> DataFrame:
    """The rows left out of enrichment."""
    return df.where(is_singular("r09p", "r39p")).select(
        "well_id", "seq", "log_date", "depth", "r09p", "r39p"
    )


def reading_flags(df: DataFrame, curves=CURVES) -> DataFrame:
    """Validity of the formula inputs and the number of valid curves per row."""
    n_valid = sum((valid_reading(c).cast("int") for c in curves), F.lit(0))
    return df.select(
        "well_id", "seq",
        valid_reading("r15p").alias("r15p_valid"),
        valid_reading("r09p").alias("r09p_valid"),
        valid_reading("r39p").alias("r39p_valid"),
        n_valid.cast("int").alias("n_valid"),
    )


def route_daily(df: DataFrame, run_date) -> DataFrame:
    """Stamp a run's rows with its date and name the dated tables they go to.

    ``raw_table`` is ``well_logs_yyyyMMdd``; ``enriched_table`` is
    ``petrophysics.petrophysics_yyyyMMdd``, NULL for singular rows."""
    day = F.lit(run_date).cast("date")
    suffix = F.date_format(day, "yyyyMMdd")
    return df.select(
        "well_id", "seq",
        day.alias("log_date"),
        F.concat(F.lit("well_logs_"), suffix).alias("raw_table"),
        F.when(~is_singular("r09p", "r39p"),
               F.concat(F.lit("petrophysics.petrophysics_"), suffix)).alias("enriched_table"),
    )
