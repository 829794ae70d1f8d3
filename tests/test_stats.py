"""Statistics, the report layout, presence, segments and gaps on the
specified cases."""

import pytest
from pyspark.sql import functions as F

from borelog.functions.text import shortest_double_text, two_decimals
from borelog.operators.curves import curve_gap_runs, curve_segments, track_series
from borelog.operators.stats import curve_stats, curve_stats_approx, stats_report, wide_stats
from borelog.operators.views import mask_sentinel
from borelog.schema import CURVES
from tests.helpers import samples_df

VALUES = [1.0, 2.0, -999.25, 3.0, 10.0, None]


def rows(spark):
    return samples_df(spark, [{"seq": i, "depth": 8000.0 + i, "dgrc": v} for i, v in enumerate(VALUES)])


def test_stats_of_masked_values(spark):
    got = {r["curve"]: r for r in curve_stats(rows(spark), CURVES).collect()}
    g = got["dgrc"]
    assert (g["n"], g["mean"], g["min"], g["max"]) == (4, 4.0, 1.0, 10.0)
    assert g["std"] == pytest.approx(4.08248290463863, abs=1e-15)
    assert (g["q25"], g["q50"], g["q75"]) == (1.75, 2.5, 4.75)
    empty = got["btcs"]
    assert empty["n"] == 0 and empty["mean"] is None and empty["q50"] is None


def test_single_value_has_no_std(spark):
    one = samples_df(spark, [{"seq": 1, "depth": 8000.0, "dgrc": 5.0}])
    assert {r["curve"]: r for r in curve_stats(one, CURVES).collect()}["dgrc"]["std"] is None


def test_report_layout(spark):
    rep = {r["stat"]: r for r in stats_report(wide_stats(rows(spark), CURVES), CURVES).collect()}
    assert [rep[s]["DGRC"] for s in ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]] == \
        ["4.00", "4.00", "4.08", "1.00", "1.75", "2.50", "4.75", "10.00"]
    assert rep["count"]["BTCS"] == "0.00" and rep["mean"]["BTCS"] is None


def test_two_decimals_and_header_text(spark):
    vals = [0.125, 2.675, -0.001, 12345678.9, None, float("inf"), float("-inf"), float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert [r[0] for r in df.select(two_decimals("x")).collect()] == \
        ["%.2f" % v if v is not None else None for v in vals]
    df = spark.createDataFrame([(8050.5,), (12264.0,), (-999.25,), (1.5e20,), (2.5e-7,), (None,)], "x double")
    assert [r[0] for r in df.select(shortest_double_text("x")).collect()] == \
        ["8050.5", "12264.0", "-999.25", "150000000000000000000.0", "0.00000025", None]


def test_segments_and_gaps(spark):
    view = rows(spark).withColumn("dgrc", F.when(F.col("dgrc") != -999.25, F.col("dgrc")))
    segs = sorted((r["top"], r["base"], r["samples"]) for r in curve_segments(view, ["dgrc"]).collect())
    assert segs == [(8000.0, 8001.0, 2), (8003.0, 8004.0, 2)]
    gaps = [(r["top"], r["base"], r["samples"]) for r in curve_gap_runs(view, ["dgrc"]).collect()]
    assert gaps == [(8002.0, 8002.0, 1)]


def test_empty_curve_left_out_of_tracks(spark, data_root):
    import os

    catalog = spark.read.parquet(os.path.join(data_root, "sf0.001", "curve_catalog.parquet"))
    view = mask_sentinel(samples_df(spark, [{"seq": 1, "depth": 8000.0, "dgrc": 5.0, "btcs": -999.25}]))
    curves = {r["curve"] for r in track_series(view, catalog).collect()}
    assert "dgrc" in curves and "btcs" not in curves


def test_approx_quartiles_within_rank_error(spark, data_root):
    import os

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "well_logs.parquet"))
    exact = {(r["well_id"], r["curve"]): r for r in curve_stats(df, CURVES).collect()}
    vals = {}
    from borelog.functions.readings import masked
    for r in df.select("well_id", *[masked(c).alias(c) for c in CURVES]).collect():
        for c in CURVES:
            if r[c] is not None:
                vals.setdefault((r["well_id"], c), []).append(r[c])
    for r in curve_stats_approx(df, CURVES).collect():
        k = (r["well_id"], r["curve"])
        assert r["n"] == exact[k]["n"] and r["min"] == exact[k]["min"] and r["max"] == exact[k]["max"]
        if r["n"] == 0:
            assert r["q50"] is None
            continue
        assert r["mean"] == pytest.approx(exact[k]["mean"], rel=1e-9)
        s = sorted(vals[k])
        n = len(s)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = [i for i, v in enumerate(s) if v == q]
            assert ranks, (k, q)
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_quartiles_equal_grouped(spark, data_root, folder):
    import os

    from tests.support import diff, spark_rows

    df = spark.read.parquet(os.path.join(data_root, folder, "well_logs.parquet"))
    ranked = spark_rows(curve_stats(df, CURVES, quartiles="ranked"))
    grouped = spark_rows(curve_stats(df, CURVES, quartiles="grouped"))
    assert diff(ranked, grouped) == ""


@pytest.mark.parametrize("values", [[1.0] + [float("inf")] * 4, [float("-inf")] * 4 + [2.0], [3.0], [1.0, 2.0]])
def test_ranked_equals_grouped_on_infinities(spark, values):
    df = spark.createDataFrame([("W", v) for v in values], "well_id string, dgrc double")
    ranked, grouped = ([tuple(r[c] for c in ("q25", "q50", "q75")) for r in curve_stats(df, ["dgrc"], quartiles=q).collect()]
                       for q in ("ranked", "grouped"))
    assert ranked == grouped
