"""Streaming jobs over the sample topic.

Each job streams the ``log_messages`` table from its earliest message (the
table file is the topic as delivered, read through a glob that names exactly
that file), drains it with an ``availableNow`` trigger and returns what its
sink holds. Production runs start the same streaming functions on a Kafka
source with the one-second trigger.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from borelog.plans import EXAMPLE_RUN_DATE
from borelog.schema import ENRICHED_SCHEMA, SAMPLE_SCHEMA, SAMPLE_TOPIC, TOPIC_SCHEMA
from borelog.sources.streamed import StreamedTable
from borelog.streaming import consumer as C, rates as R
from borelog.streaming.runner import run_to_end, start_foreach, start_sink
from borelog.workspace import fresh_dir, fresh_name

DRAIN = {"availableNow": True}


def table_stream(spark: SparkSession, data_dir: str, table: str, schema) -> DataFrame:
    """One table file of ``data_dir`` as a file stream."""
    glob = f"{data_dir.rstrip('/')}/{{{table}.parquet}}"
    return spark.readStream.schema(schema).parquet(glob)


def topic_messages(spark: SparkSession, data_dir: str, topic: str = SAMPLE_TOPIC) -> DataFrame:
    return table_stream(spark, data_dir, "log_messages", TOPIC_SCHEMA).where(F.col("topic") == topic)


def kafka_subscribe(spark: SparkSession, data_dir: str, work: str = None) -> DataFrame:
    """Every message of the topic once, with its key, value and position."""
    work = work or fresh_dir(spark, "subscribe")
    msgs = C.unique_messages(topic_messages(spark, data_dir)).select("partition", "offset", "key", "value")
    run_to_end(start_sink(msgs, f"{work}/out", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/out").select("partition", "offset", "key", "value")


def stream_enrich(spark: SparkSession, data_dir: str, work: str = None) -> DataFrame:
    """Decoded, enriched messages (singular ones left out), appended per batch."""
    work = work or fresh_dir(spark, "enrich")
    rows = C.enriched_stream(topic_messages(spark, data_dir))
    run_to_end(start_sink(rows, f"{work}/out", f"{work}/checkpoint", DRAIN))
    cols = ["well_id", "seq"] + [c for c in C.ENRICHED_COLUMNS if c not in ("well_id", "seq", "log_date")]
    return spark.read.parquet(f"{work}/out").select(*cols)


def stream_quarantine(spark: SparkSession, data_dir: str, work: str = None) -> DataFrame:
    """Messages without a key or a JSON object value, appended to a quarantine table."""
    work = work or fresh_dir(spark, "quarantine")
    bad = C.quarantined(topic_messages(spark, data_dir))
    run_to_end(start_sink(bad, f"{work}/out", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/out").select("partition", "offset", "key", "value", "reason")


def stream_ingest_counts(spark: SparkSession, data_dir: str, work: str = None) -> DataFrame:
    """Running per-well message counts, emitted in update mode after each batch."""
    work = work or fresh_dir(spark, "ingest_counts")
    counts = C.running_counts(topic_messages(spark, data_dir))
    q = start_foreach(counts, C.LatestRows(f"{work}/out"), f"{work}/checkpoint", DRAIN, output_mode="update")
    run_to_end(q)
    return C.latest_per_key(spark, f"{work}/out", "well_id").select(
        "well_id", "messages", "decoded", "with_depth")


def stream_penetration_rate(spark: SparkSession, data_dir: str, work: str = None) -> DataFrame:
    """Per well and ten-minute window of the topic: depth gained and feet per hour. Run again
    with the same ``work`` folder, the stream goes on from its checkpoint."""
    work = work or fresh_dir(spark, "penetration")
    windows = R.depth_windows(topic_messages(spark, data_dir))
    run_to_end(start_foreach(windows, C.LatestRows(f"{work}/out"), f"{work}/checkpoint", DRAIN, output_mode="update"))
    return R.penetration_rates(C.latest_per_key(spark, f"{work}/out", "well_id", "window_start"))


def start_consumer(messages: DataFrame, run_date, raw, enriched, checkpoint: str,
                   trigger=None, horizon: str = None, partitions: int = None):
    """Start the topic consumer writing the raw and enriched daily tables, each given as a
    ``StreamedTable`` or a folder. ``partitions`` as in ``start_foreach``. Without ``horizon``
    the positions seen grow with the topic, and are kept on disk."""
    rows = C.decoded_rows(C.unique_messages(messages, horizon), run_date)
    return start_foreach(rows, C.DualSink(raw, enriched), checkpoint, trigger, partitions=partitions,
                         large_state=horizon is None)


def daily_tables(spark: SparkSession, namespace: str, location: str) -> tuple[StreamedTable, StreamedTable]:
    """The raw and the enriched table of streamed samples, created if absent. Their rows can
    be queried by name, as ``<namespace>.well_logs`` and ``<namespace>.petrophysics``, after
    each micro-batch."""
    made = (StreamedTable(f"{namespace}.well_logs", f"{location}/well_logs", SAMPLE_SCHEMA),
            StreamedTable(f"{namespace}.petrophysics", f"{location}/petrophysics", ENRICHED_SCHEMA))
    for table in made:
        table.create(spark)
    return made


def topic_to_daily_tables(spark: SparkSession, data_dir: str, run_date=EXAMPLE_RUN_DATE,
                          work: str = None, namespace: str = None) -> DataFrame:
    """Consume the topic into the raw and enriched daily tables (created if
    absent); returns the enriched table. Without ``work`` the tables live in a
    fresh folder under a namespace of their own."""
    if work is None:
        work, namespace = fresh_dir(spark, "consumer"), namespace or fresh_name("wells")
    raw, enriched = daily_tables(spark, namespace or "wells", f"{work}/tables")
    run_to_end(start_consumer(topic_messages(spark, data_dir), run_date, raw, enriched, f"{work}/checkpoint", DRAIN))
    return spark.table(enriched.name)
