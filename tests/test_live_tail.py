"""The live depth tail, the live view and their restart behaviour, driven
through Structured Streaming over small landing files built here."""

import datetime
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from borelog.operators.paging import first_page, next_page
from borelog.schema import CURVES
from borelog.streaming.consumer import DualSink, sample_stream
from borelog.streaming.runner import run_to_end, start_foreach
from borelog.streaming.tail import LiveTail
from tests.helpers import samples_df

DRAIN = {"availableNow": True}
# Batches of one well as (seq, depth); the 2nd file of batch 2 is empty.
BATCHES = [
    [(1, 7499.5), (2, 7500.0), (3, 8000.0), (4, 8000.0), (5, None)],
    [(6, 7900.0), (7, 8000.0), (8, 11000.0)],
    [],
    [(9, 11000.5)],
]


def write_batch_file(folder, i, rows, day):
    cols = {"well_id": ["W-1"] * len(rows), "seq": [s for s, _ in rows],
            "log_date": [day] * len(rows)}
    for c in CURVES:
        cols[c] = [d for _, d in rows] if c == "depth" else [float(s) for s, _ in rows]
    schema = pa.schema([("well_id", pa.string()), ("seq", pa.int64()), ("log_date", pa.date32())]
                       + [(c, pa.float64()) for c in CURVES])
    path = os.path.join(folder, f"{i:03d}.parquet")
    pq.write_table(pa.table(cols, schema=schema), path)
    t = time.time() - 100 + i
    os.utime(path, (t, t))


def land(folder, batches, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start):
        write_batch_file(folder, i, rows, datetime.date(2026, 3, 1) + datetime.timedelta(days=i))


def run_tail(spark, landing, work, **outputs):
    tail = LiveTail(f"{work}/state", **{k: f"{work}/{k}" for k in outputs})
    stream = sample_stream(spark, landing, max_files_per_trigger=1)
    run_to_end(start_foreach(stream, tail, f"{work}/checkpoint", DRAIN))


def forget_commit(checkpoint, batch_id):
    """Make a finished batch look unfinished, as if the query died before its commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)


def seqs(spark, path):
    return sorted(r["seq"] for r in spark.read.parquet(path).select("seq").collect())


def test_tail_view_and_late_rows(spark, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(landing, BATCHES)
    run_tail(spark, landing, work, tail_out=1, late_out=1, view_out=1, stats_out=1)
    assert seqs(spark, f"{work}/tail_out") == [1, 2, 3, 4, 8, 9]
    assert seqs(spark, f"{work}/view_out") == [2, 4, 8]
    late = {(r["seq"], r["cursor"]) for r in spark.read.parquet(f"{work}/late_out").collect()}
    assert late == {(6, 8000.0), (7, 8000.0)}
    cursor = LiveTail(f"{work}/state").state.latest(spark).first()
    assert cursor["cursor"] == 11000.5
    assert sorted(os.listdir(f"{work}/state/cursors")) == ["v=2", "v=3"]
    stats = {r["curve"]: r for r in spark.read.parquet(f"{work}/stats_out").collect()}
    assert stats["depth"]["n"] == 3 and stats["depth"]["max"] == 11000.0


def test_restart_midway_equals_one_run(spark, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(landing, BATCHES[:2])
    run_tail(spark, landing, work, tail_out=1, view_out=1)
    land(landing, BATCHES[2:], start=2)
    run_tail(spark, landing, work, tail_out=1, view_out=1)
    assert seqs(spark, f"{work}/tail_out") == [1, 2, 3, 4, 8, 9]
    assert seqs(spark, f"{work}/view_out") == [2, 4, 8]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(landing, BATCHES)
    run_tail(spark, landing, work, tail_out=1, view_out=1)
    commits = sorted(int(n) for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit())
    forget_commit(f"{work}/checkpoint", commits[-1])
    run_tail(spark, landing, work, tail_out=1, view_out=1)
    assert seqs(spark, f"{work}/tail_out") == [1, 2, 3, 4, 8, 9]
    assert seqs(spark, f"{work}/view_out") == [2, 4, 8]


def test_dual_sink_replay_keeps_tables(spark, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(landing, BATCHES)
    stream = sample_stream(spark, landing, max_files_per_trigger=1)
    sink = DualSink(f"{work}/raw", f"{work}/enriched")
    run_to_end(start_foreach(stream, sink, f"{work}/checkpoint", DRAIN))
    forget_commit(f"{work}/checkpoint", 3)
    run_to_end(start_foreach(sample_stream(spark, landing, 1), sink, f"{work}/checkpoint", DRAIN))
    assert seqs(spark, f"{work}/raw") == list(range(1, 10))
    assert seqs(spark, f"{work}/enriched") == list(range(1, 10))


def test_paging_loses_the_split_depth(spark):
    rows = samples_df(spark, [{"seq": s, "depth": d} for s, d in BATCHES[0]])
    page = first_page(rows, "2026-03-20", limit=3).orderBy("rank").collect()
    assert [(r["rank"], r["seq"]) for r in page] == [(1, 1), (2, 2), (3, 3)]
    cursors = spark.createDataFrame([(7, "W-1", 8000.0, datetime.datetime(2026, 3, 20))],
                                    "session_id long, well_id string, last_depth double, updated_at timestamp")
    assert next_page(rows, cursors, limit=3).count() == 0
    nan_cursor = spark.createDataFrame([(7, "W-1", float("nan"), datetime.datetime(2026, 3, 20))],
                                       "session_id long, well_id string, last_depth double, updated_at timestamp")
    assert [r["seq"] for r in next_page(rows, nan_cursor, limit=3).orderBy("rank").collect()] == [1, 2, 3]




def test_stream_has_partitions_of_its_own(spark, tmp_path):
    """State and shuffles follow the number given, and the session keeps its setting."""
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(landing, BATCHES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = sample_stream(spark, landing, max_files_per_trigger=1).dropDuplicates(["seq"])
    run_to_end(start_foreach(stream, DualSink(f"{work}/raw", f"{work}/enriched"), f"{work}/checkpoint", DRAIN, partitions=3))
    assert sorted(n for n in os.listdir(f"{work}/checkpoint/state/0") if n.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert seqs(spark, f"{work}/raw") == list(range(1, 10))


def test_view_has_one_folder_for_each_batch(spark, tmp_path):
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    land(landing, BATCHES)
    run_tail(spark, landing, work, view_out=1, stats_out=1)
    folders = [os.path.relpath(f, f"{work}/view_out") for f, _, _ in os.walk(f"{work}/view_out")]
    assert sorted(folders) == [".", *(f"batch_id={i}" for i in range(len(BATCHES)))]
