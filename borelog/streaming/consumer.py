"""The topic consumer: messages to the raw and enriched daily tables.

The consumer keeps each (partition, offset) once (a message landed twice is
one message), decodes it, stamps the run date and writes every micro-batch to
both tables. Each table is written by a dynamic overwrite of the batch's own
``batch_id`` partition, so a batch replayed after a restart replaces what its
first attempt left, and both tables end as one uninterrupted run would leave
them.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from borelog.operators.audit import distinct_messages, message_counts, quarantine_reason
from borelog.operators.enrich import enrich_samples
from borelog.operators.messages import decode_messages
from borelog.schema import ENRICHED_SCHEMA, SAMPLE_SCHEMA
from borelog.sources.streamed import StreamedTable
from borelog.sources.tables import write_batch
from borelog.streaming.runner import run_together
from borelog.workspace import read_stored

SAMPLE_COLUMNS = [f.name for f in SAMPLE_SCHEMA.fields]
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]


def sample_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """Stored samples landing as Parquet files in a folder, as a stream."""
    reader = spark.readStream.schema(SAMPLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def unique_messages(messages: DataFrame, horizon: str = None) -> DataFrame:
    """Each (partition, offset) once. Without ``horizon`` the seen positions are
    kept for the life of the query; with one (``"2 days"``), positions older
    than the producer-time watermark are forgotten and bounded state is traded
    for dropping copies that arrive later than that."""
    if horizon is None:
        return distinct_messages(messages)
    return (messages.withWatermark("timestamp", horizon)
            .dropDuplicatesWithinWatermark(["partition", "offset"]))


def decoded_rows(messages: DataFrame, run_date=None, keep=()) -> DataFrame:
    """Decoded sample rows (``well_id, seq, [log_date,] curves``); ``keep``
    names message columns to carry along."""
    rows = decode_messages(messages, keep).drop("partition", "offset")
    if run_date is not None:
        rows = rows.withColumn("log_date", F.lit(run_date).cast("date"))
    return rows


def enriched_stream(messages: DataFrame, horizon: str = None) -> DataFrame:
    """Decoded and enriched rows in append mode, singular rows left out."""
    return enrich_samples(decoded_rows(unique_messages(messages, horizon)))


def _write(rows: DataFrame, target, batch_id: int) -> None:
    if isinstance(target, StreamedTable):
        target.write_batch(rows, batch_id)
    else:
        write_batch(rows, target, batch_id)


class DualSink:
    """``foreachBatch`` function writing a batch to the raw and enriched tables, each a
    ``StreamedTable`` or the path of a folder.

    Returns nothing; ``then`` (optional) receives the enriched batch."""

    def __init__(self, raw: str, enriched: str, then=None):
        self.raw, self.enriched, self.then = raw, enriched, then

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SAMPLE_COLUMNS).persist()
        try:
            enriched = enrich_samples(rows).select(*ENRICHED_COLUMNS)
            then = None if self.then is None else (lambda: self.then(enriched, batch_id))
            run_together(lambda: _write(rows, self.raw, batch_id),
                         lambda: _write(enriched, self.enriched, batch_id),
                         then)
        finally:
            rows.unpersist()


def read_daily(spark: SparkSession, path: str, enriched: bool = False) -> DataFrame:
    """A daily table written by batches, without their numbers."""
    schema = ENRICHED_SCHEMA if enriched else SAMPLE_SCHEMA
    return read_stored(spark, path, schema).select(*schema.fieldNames())


def running_counts(messages: DataFrame, horizon: str = None) -> DataFrame:
    """Running per-well counts of messages, decodable ones and ones with a depth
    (a streaming aggregate; emit it in update mode)."""
    return message_counts(unique_messages(messages, horizon))


class LatestRows:
    """``foreachBatch`` function for update-mode output: each batch's updated
    rows go to their own ``batch_id`` partition; the newest row per key is the
    current value."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.path, batch_id, ())


def latest_per_key(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "batch_id"]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
            .select([F.col("_r")[c].alias(c) for c in cols]))


def quarantined(messages: DataFrame, horizon: str = None) -> DataFrame:
    """Messages without a key or a JSON object value, with the reason."""
    return (unique_messages(messages, horizon)
            .withColumn("reason", quarantine_reason())
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "value", "reason"))
