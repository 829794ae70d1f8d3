"""Physical plans: filters reach the scan, only needed columns are read,
pages are group-limited before the shuffle, and Python runs only where the
design says so."""

import os

from borelog.plans import paging, views


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_prunes_and_pushes_the_window(spark, data_root):
    p = plan(views.porosity_saturation_profile(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(depth), GreaterThanOrEqual(depth,7500.0), LessThanOrEqual(depth,11000.0)" in p
    assert "ReadSchema: struct<well_id:string,seq:bigint,depth:double,r15p:double,r09p:double,r39p:double>" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_first_page_limits_before_the_shuffle(spark, data_root):
    p = plan(paging.first_page(spark, os.path.join(data_root, "sf0.01")))
    assert p.count("WindowGroupLimit") >= 2
    assert "PartitionFilters" in p or "PushedFilters: [IsNotNull(log_date), EqualTo(log_date" in p


def test_only_the_polling_walk_runs_python(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    assert "FlatMapGroupsInPandas" in plan(paging.paged_poll_replay(spark, d))
    for job in (views.curve_stats, views.stats_report, views.curve_segments, views.track_series):
        p = plan(job(spark, d))
        assert "Python" not in p and "Pandas" not in p
