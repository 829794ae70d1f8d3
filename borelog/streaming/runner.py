"""Starting streaming queries with a trigger and a checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# The consumer's production trigger: a micro-batch every second.
PRODUCTION_TRIGGER = {"processingTime": "1 second"}
#: Keeps a stream's state on disk; Spark's default holds two versions of it in memory.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _with_trigger(writer, trigger):
    return writer.trigger(**(trigger or PRODUCTION_TRIGGER))


def start_foreach(stream: DataFrame, fn, checkpoint: str, trigger=None,
                  output_mode: str = "append", name: str = None, partitions: int = None,
                  large_state: bool = False) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` on every micro-batch.

    ``partitions`` is the number of parts for the stream's state and for the shuffles of its
    micro-batches, instead of the session's. Streams don't adapt it to the rows at hand, and
    every part costs files in each batch: small, frequent batches want about one for each
    core. ``large_state`` keeps the state on disk, for streams whose state grows as they run.
    A checkpoint keeps the settings it was started with."""
    w = stream.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    conf = stream.sparkSession.conf
    settings = {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    if large_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ON_DISK
        settings["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        return _with_trigger(w, trigger).start()  # the stream takes a copy of the session's settings
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def start_sink(stream: DataFrame, path: str, checkpoint: str, trigger=None,
               fmt: str = "parquet", partition_by=()) -> StreamingQuery:
    """Append a stream to a file sink; the sink's log makes every row land once."""
    w = (stream.writeStream.format(fmt).outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _with_trigger(w, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to drain."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_together(*actions) -> None:
    """Run independent Spark actions (closures) as concurrent jobs and wait
    for all of them; the first failure is raised. The threads inherit the
    caller's job properties, so stopping a query cancels their jobs too."""
    from pyspark import InheritableThread

    actions = [a for a in actions if a is not None]
    if len(actions) <= 1:
        for a in actions:
            a()
        return
    errors = []

    def guarded(action):
        def run():
            try:
                action()
            except BaseException as e:
                errors.append(e)
        return run

    threads = [InheritableThread(target=guarded(a)) for a in actions]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
