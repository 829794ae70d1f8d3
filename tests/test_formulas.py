"""Porosity, water saturation and singular rows on the specified cases."""

import math

import pytest

from borelog.operators.enrich import enrich_samples, singular_samples
from tests.helpers import narrowed, samples_df

NAN, INF = float("nan"), float("inf")
CASES = [
    (2.0, 1.0, 3.0, 0.24528301886792447, 0.75),
    (2.3, 2.0, 2.0, 0.13207548969196825, 0.5),
    (2.65, 3.0, 1.0, -3.5987710145235496e-08, 0.25),
    (10.0, -1.0, 2.0, -2.7735849056603774, 2.0),
    (0.0, 0.0, 3.0, None, None),
    (-999.25, 1.0, -999.25, None, None),
    (None, 1.0, 0.0, None, None),
    (NAN, NAN, 3.0, NAN, NAN),
    (NAN, NAN, NAN, NAN, NAN),
    (2.0, INF, -INF, 0.24528301886792447, NAN),
]


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(b):
        return math.isnan(a)
    return a == b


@pytest.mark.parametrize("r15p,r09p,r39p,phi,sw", CASES)
def test_formula_cases(spark, r15p, r09p, r39p, phi, sw):
    df = samples_df(spark, [{"seq": 1, "r15p": narrowed(r15p), "r09p": narrowed(r09p), "r39p": narrowed(r39p)}])
    out = enrich_samples(df).collect()
    assert len(out) == 1
    assert same(out[0]["phi"], phi) and same(out[0]["sw"], sw)


def test_singular_row_reaches_raw_only(spark):
    df = samples_df(spark, [{"seq": 1, "r15p": 2.0, "r09p": -3.0, "r39p": 3.0},
                            {"seq": 2, "r15p": 2.0, "r09p": NAN, "r39p": NAN},
                            {"seq": 3, "r15p": 2.0, "r09p": INF, "r39p": -INF}])
    assert [r["seq"] for r in enrich_samples(df).collect()] == [2, 3]
    assert [r["seq"] for r in singular_samples(df).collect()] == [1]
