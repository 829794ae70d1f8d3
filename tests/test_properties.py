"""Properties over generated inputs."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F
from borelog.operators.enrich import enrich_samples, singular_samples
from borelog.operators.ranking import global_rank, prior_max
from borelog.operators.views import dedup_depth, mask_sentinel
from tests.helpers import samples_df

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
reading = st.one_of(
    st.none(), st.sampled_from([0.0, -999.25, float("nan"), float("inf"), -1.5]),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: float(np.float32(x))),
)
row = st.fixed_dictionaries({c: reading for c in ["depth", "r15p", "r09p", "r39p", "dgrc"]})


def same(a, b):
    if a is None or b is None:
        return a is b
    return (math.isnan(a) and math.isnan(b)) or a == b


@SETTINGS
@given(st.lists(row, min_size=0, max_size=25))
def test_raw_rows_are_enriched_plus_singular(spark, rows):
    df = samples_df(spark, [dict(r, seq=i) for i, r in enumerate(rows)])
    assert enrich_samples(df).count() + singular_samples(df).count() == len(rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from([None, 7500.0, 7500.5, -999.25, float("nan")])),
                min_size=1, max_size=30))
def test_dedup_is_idempotent_and_keeps_latest(spark, pairs):
    df = mask_sentinel(samples_df(spark, [{"seq": i, "depth": d, "dgrc": float(w)} for i, (w, d) in enumerate(pairs)]))
    once = dedup_depth(df)
    twice = dedup_depth(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    latest = {}
    for i, (_, d) in enumerate(pairs):
        k = None if d is None or d != d or d == -999.25 else d
        latest[k] = max(latest.get(k, -1), i)
    assert sorted(r["seq"] for r in once.collect()) == sorted(latest.values())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-5, 5))),
                min_size=0, max_size=40))
def test_global_rank_is_consecutive_in_order(spark, pairs):
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(pairs)], "k string, v int, i int").repartition(3)
    ranked = global_rank(df, [F.desc_nulls_last("v"), F.asc("i")]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(pairs) + 1))
    by_rank = [(r["v"], r["i"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    want = sorted(((v, i) for i, (_, v) in enumerate(pairs)), key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
    assert by_rank == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.floats(0, 100, allow_nan=False)), min_size=0, max_size=40))
def test_prior_max_over_blocks(spark, pairs):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(pairs)], "k string, o long, v double")
    got = {r["o"]: r["prior_max"] for r in prior_max(df, ["k"], "o", "v", block_size=4).collect()}
    for i, (k, _) in enumerate(pairs):
        before = [v for j, (k2, v) in enumerate(pairs) if j < i and k2 == k]
        assert got[i] == (max(before) if before else None)


number = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(repr),
    st.sampled_from(["inf", "-Infinity", "NaN", "1e3", ".5", "5."]),
)
