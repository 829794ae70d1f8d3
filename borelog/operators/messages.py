"""Sample messages to rows."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, functions as F

from borelog.functions.codec import is_json_object, json_decode_struct, json_repair_struct
from borelog.schema import CURVES


def decode_messages(messages: DataFrame, keep=()) -> DataFrame:
    """Messages to rows: ``partition, offset, well_id`` (key as UTF-8), ``seq``
    (the offset), the columns named in ``keep`` and the curves narrowed to
    32-bit float; a value that is not a JSON object gives all-NULL curves."""
    head = ["partition", "offset", "well_id", "seq", *keep]
    return messages.select(
        "partition", "offset",
        F.col("key").cast("string").alias("well_id"),
        F.col("offset").alias("seq"),
        *keep,
        json_decode_struct(F.col("value")).alias("_p"),
    ).select(*head, *[F.col("_p")[c].alias(c) for c in CURVES])


def repaired_messages(messages: DataFrame) -> DataFrame:
    """Messages from which lenient reading recovers at least one curve that strict decoding
    misses: ``partition, offset, well_id``, the 14 curves and ``repaired``, the number of
    curves recovered. A number as text and a field name in another case are recovered.

    Each (partition, offset) counts once, and values that are not one JSON object are left out."""
    rows = (messages.where(is_json_object("value")).dropDuplicates(["partition", "offset"])
            .select("partition", "offset", F.col("key").cast("string").alias("well_id"), "value", json_decode_struct("value").alias("_strict")))
    missing = [F.col("_strict")[c].isNull() for c in CURVES]
    rows = rows.where(reduce(or_, missing)).withColumn("_lenient", json_repair_struct("value"))
    repaired = sum((F.when(gap & F.col("_lenient")[c].isNotNull(), 1).otherwise(0) for c, gap in zip(CURVES, missing)), F.lit(0))
    return (rows.withColumn("repaired", repaired.cast("int")).where("repaired > 0")
            .select("partition", "offset", "well_id", *[F.coalesce(F.col("_strict")[c], F.col("_lenient")[c]).alias(c) for c in CURVES], "repaired"))
