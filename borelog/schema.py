"""Names, constants and schemas shared by every job.

The curve order is the column order of the LAS data lines and of the stored
tables; the sentinel marks a missing reading in every curve, depth included.
"""

from pyspark.sql import types as T

# The 14 logged curves, in file order; depth is the index curve.
CURVES = [
    "depth", "dgrc", "btvpvs", "btcs", "btsflag", "btcss", "r15p",
    "r09p", "r39p", "r27p", "ewxt", "alcdlc", "tnps", "aldclc",
]
# Every curve except the depth index.
READINGS = CURVES[1:]

SENTINEL = -999.25          # missing-value marker in every curve
MATRIX_DENSITY = 2.65       # divisor of the porosity formula
DEPTH_WINDOW = (7500.0, 11000.0)   # display window, inclusive, in feet
PAGE_SIZE = 1000            # rows per dashboard page
SAMPLE_TOPIC = "rig.wl.samples"
TOPIC_PARTITIONS = 12

# Columns of the stored sample tables.
KEYS = ["well_id", "seq", "log_date"]
DERIVED = ["phi", "sw"]

SAMPLE_SCHEMA = T.StructType(
    [T.StructField("well_id", T.StringType()),
     T.StructField("seq", T.LongType()),
     T.StructField("log_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in CURVES]
)

ENRICHED_SCHEMA = T.StructType(
    SAMPLE_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in DERIVED]
)

# Decoded message payload: 32-bit floats, as the topic consumer narrows them.
MESSAGE_PAYLOAD_SCHEMA = T.StructType([T.StructField(c, T.FloatType()) for c in CURVES])

# Column layout of a message topic (the Kafka source layout).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LAS_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
