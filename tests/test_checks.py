"""Resampling, header and repeat checks, LAS headers and exports, on hand-worked rows."""

import datetime
import json
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from borelog.operators.checks import header_depth_check, repeat_pass_check
from borelog.operators.resample import resample_curves
from borelog.plans import streams
from tests.helpers import samples_df


def test_resample(spark):
    rows = [{"seq": 1, "depth": 63.9, "dgrc": 10, "btsflag": 1}, {"seq": 2, "depth": 64.4, "dgrc": 20, "btsflag": 2}, {"seq": 3, "depth": 65.0, "dgrc": math.nan, "btcs": 5},
            {"seq": 4, "depth": 66.4, "dgrc": 40, "btsflag": 3}, {"seq": 5, "depth": 69.0, "dgrc": 0}, {"seq": 6, "depth": 69.0, "dgrc": 7}, {"seq": 7, "depth": math.inf, "dgrc": 1},
            {"seq": 8, "depth": -0.5, "btcs": 1}, {"seq": 9, "depth": 0.5, "btcs": 3}]
    got = {r.depth: (r.dgrc, r.btcs, r.btsflag) for r in resample_curves(samples_df(spark, rows)).collect()}
    near = lambda x: pytest.approx(x, rel=1e-12)
    assert got == {-0.5: (None, 1, None), 0.0: (None, near(2), None), 0.5: (None, 3, None), 64.0: (near(12), None, 1), 64.5: (near(21), None, 2), 65.0: (near(26), 5, 2),
                   65.5: (near(31), None, 3), 66.0: (near(36), None, 3), 69.0: (7, None, None)}
    assert resample_curves(samples_df(spark, [])).collect() == []


def test_header_depths(spark):
    headers = spark.createDataFrame(
        [("a", 1, " strt ", 100.0), ("a", 2, "STRT", 90.0), ("a", 3, "STRT", -999.25), ("a", 1, "STOP", 103.0), ("a", 1, "Step\t", 0.5), ("b", 1, "STEP", 1.0)],
        "well_id string, seq long, mnemonic string, value double")
    rows = [{"well_id": "a", "seq": i, "depth": d} for i, d in enumerate([90, 90.5, 90.5, 91, 102, 103, None])] + [{"well_id": "c", "seq": 9, "depth": 1}]
    got = {r.well_id: tuple(r)[1:] for r in header_depth_check(samples_df(spark, rows), headers).collect()}
    assert got == {"a": (90, 103, 0.5, 90, 103, 0.75, True, True, False, True), "b": (None, None, 1, None, None, None, None, None, None, False),
                   "c": (None, None, None, 1, 1, None, None, None, None, False)}


def test_repeat_passes(spark):
    rows = [{"seq": s, "depth": d, "dgrc": x} for s, d, x in [(1, 10, 5), (2, 10, None), (3, 10, 8), (3, 10, 8), (4, 10, 7), (5, 11, 0), (6, 11, -999.25), (7, 11, 2), (8, 12, 1)]]
    assert [tuple(r) for r in repeat_pass_check(samples_df(spark, rows)).collect()] == [("W-1", "dgrc", 3, 2.0, 3.0, 10.0, 11.0)]
    assert repeat_pass_check(samples_df(spark, [])).collect() == []


def test_penetration_rate(spark, data_root, scratch):
    folder, windows, seen = os.path.join(data_root, "sf0.01"), defaultdict(list), set()
    for r in spark.read.parquet(f"{folder}/log_messages.parquet").where("topic = 'rig.wl.samples' and key is not null").collect():
        try:
            depth = json.loads(bytes(r["value"]))["depth"]
        except (ValueError, TypeError, KeyError):
            continue
        at = (r["partition"], r["offset"])
        if at in seen or isinstance(depth, (str, bool, type(None))) or not math.isfinite(depth) or np.float32(depth) == -999.25:
            continue
        seen.add(at)
        when = r["timestamp"]
        windows[bytes(r["key"]).decode(), when - datetime.timedelta(minutes=when.minute % 10, seconds=when.second, microseconds=when.microsecond)].append(float(np.float32(depth)))
    want, reached = {}, {}
    for (well, start), depths in sorted(windows.items()):
        gained = max(max(depths) - reached.get(well, min(depths)), 0)
        reached[well] = max(reached.get(well, -math.inf), *depths)
        want[well, start] = (len(depths), max(depths), gained, 6 * gained)
    work = scratch("rate")
    for _ in range(2):  # the second run goes on from the checkpoint
        got = {(r.well_id, r.window_start): tuple(r)[2:] for r in streams.stream_penetration_rate(spark, folder, work).collect()}
        assert got == want
