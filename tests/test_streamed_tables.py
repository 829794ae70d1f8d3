"""Streamed daily tables: visible by name after each batch, merged without changing a row."""

from collections import Counter

from pyspark.sql import functions as F

from borelog.schema import SAMPLE_SCHEMA
from borelog.sources.streamed import StreamedTable
from borelog.workspace import fresh_name
from tests.helpers import samples_df


def contents(spark, table):
    return Counter(map(str, spark.table(table.name).collect()))


def test_batches_merge_and_replay(spark, scratch):
    table = StreamedTable(f"{fresh_name('wells')}.well_logs", scratch("streamed"), SAMPLE_SCHEMA)
    table.create(spark)
    table.create(spark)
    assert spark.table(table.name).count() == 0
    table.merge(spark)
    rows = samples_df(spark, [{"seq": i // 2, "depth": i, "log_date": f"2026-03-{1 + i % 5:02d}"} for i in range(120)])
    rows = rows.withColumn("log_date", F.when(F.col("depth") > 3, F.col("log_date"))).cache()  # some rows without a date
    batches = [rows.where(f"depth % 3 = {b}") for b in range(3)]
    seen = 0
    for i, batch in enumerate(batches):
        table.write_batch(batch, i)
        seen += batch.count()
        assert spark.table(table.name).count() == seen
    table.write_batch(batches[2], 2)
    whole = Counter(map(str, rows.collect()))
    assert contents(spark, table) == whole
    many = len(table.current_parts(spark))
    table.merge(spark)
    assert len(table.current_parts(spark)) == 6 < many
    assert contents(spark, table) == whole
    table.write_batch(batches[2], 2)
    table.merge(spark)
    assert contents(spark, table) == whole
    table.write_batch(batches[0], 3)
    table.write_batch(batches[0].limit(0), 4)
    table.merge(spark)
    table.write_batch(batches[0], 3)
    assert contents(spark, table) == whole + Counter(map(str, batches[0].collect()))


def test_positions_seen_are_kept_on_disk(spark, data_root, scratch):
    from borelog.plans.streams import DRAIN, start_consumer, topic_messages

    work, session = scratch("consumer"), dict(spark.conf.getAll)
    messages = topic_messages(spark, f"{data_root}/sf0.001")
    query = start_consumer(messages, "2026-04-01", f"{work}/raw", f"{work}/enriched", f"{work}/checkpoint", DRAIN, partitions=2)
    query.awaitTermination()
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numRowsTotal"] == messages_once(spark, data_root)
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert dict(spark.conf.getAll) == session


def messages_once(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.001/log_messages.parquet").where("topic = 'rig.wl.samples'")
    return stored.select("partition", "offset").distinct().count()
