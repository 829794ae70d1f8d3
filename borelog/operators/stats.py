"""Per-well summary statistics of curves.

All statistics of all curves come from one grouped aggregate per well (partial
aggregation before the shuffle, so a well holding a large share of the rows is
folded on the map side), and only the small aggregated result is reshaped into
one row per (well, curve) or one row per (well, statistic).

Quartiles are exact, by linear interpolation at position ``(n-1)p`` (as
pandas and DuckDB's ``quantile_cont``), computed one of two ways:

* ``quartiles="ranked"``: ranks from a range-partitioned sort
  (``ranking.group_quantiles``), so a well of any size is spread over many
  tasks; the default, and the form for stored tables;
* ``quartiles="grouped"``: Spark's ``percentile`` aggregate, which keeps a
  group's distinct values in one task. Right for live views, where a well has
  at most one row per depth inside the display window.

``curve_stats_approx`` gives ``percentile_approx`` quartiles
with bounded memory.
"""

from pyspark.sql import DataFrame, functions as F

from borelog.functions.readings import masked
from borelog.functions.text import two_decimals
from borelog.operators.ranking import group_quantiles
from borelog.schema import CURVES, READINGS

QUARTILES = [0.25, 0.5, 0.75]
REPORT_STATS = [("count", "n"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max")]


def _aggregates(c: str, quartiles: str, approx_accuracy):
    x = F.col(c)
    out = [
        F.count(x).alias(f"{c}__n"),
        F.avg(x).alias(f"{c}__mean"),
        F.stddev_samp(x).alias(f"{c}__std"),
        F.min(x).alias(f"{c}__min"),
        F.max(x).alias(f"{c}__max"),
    ]
    if quartiles == "approx":
        out.append(F.percentile_approx(x, QUARTILES, approx_accuracy).alias(f"{c}__q"))
    elif quartiles == "grouped":
        out.append(F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES])).alias(f"{c}__q"))
    return out


def wide_stats(df: DataFrame, curves=CURVES, by=("well_id",), quartiles: str = "ranked",
               mask: bool = True, approx_accuracy: int = 10000) -> DataFrame:
    """One row per group with ``<curve>__<stat>`` columns (quartiles as an array
    ``<curve>__q``). Missing values (NULL, and with ``mask`` the sentinel and NaN)
    are skipped; a curve without values has n = 0 and NULL statistics.

    ``quartiles`` is ``"ranked"``, ``"grouped"`` or ``"approx"``
    (see above)."""
    by = list(by)
    cols = [masked(c).alias(c) if mask else F.col(c) for c in curves]
    src = df.select(*by, *cols)
    aggs = [a for c in curves for a in _aggregates(c, quartiles, approx_accuracy)]
    wide = src.groupBy(*by).agg(*aggs)
    if quartiles != "ranked":
        return wide
    long_df = src.unpivot(by, list(curves), "_curve", "_value")
    q = group_quantiles(long_df, [*by, "_curve"], "_value", QUARTILES)
    q = q.groupBy(*by).pivot("_curve", list(curves)).agg(
        F.first(F.array("q0", "q1", "q2")))
    q = q.select(*by, *[F.col(c).alias(f"{c}__q") for c in curves])
    return wide.join(q, by, "left")


def _long(wide: DataFrame, curves, by, with_std: bool = True) -> DataFrame:
    entries = []
    for c in curves:
        fields = [
            F.lit(c).alias("curve"),
            F.col(f"{c}__n").cast("long").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
        ]
        if with_std:
            fields.append(F.col(f"{c}__std").alias("std"))
        fields += [
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"),
            F.col(f"{c}__q")[1].alias("q50"),
            F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        ]
        entries.append(F.struct(*fields))
    return wide.select(*by, F.inline(F.array(*entries)))


def curve_stats(df: DataFrame, curves=CURVES, by=("well_id",), mask: bool = True,
                quartiles: str = "ranked") -> DataFrame:
    """One row per (group, curve): ``n, mean, std, min, q25, q50, q75, max``."""
    return _long(wide_stats(df, curves, by, quartiles, mask), curves, list(by))


def curve_stats_approx(df: DataFrame, curves=CURVES, by=("well_id",),
                       accuracy: int = 10000, mask: bool = True) -> DataFrame:
    """Like ``curve_stats`` without ``std``, quartiles from ``percentile_approx``
    (rank error about n / accuracy); count, mean, min and max stay exact."""
    wide = wide_stats(df, curves, by, "approx", mask, accuracy)
    return _long(wide, curves, list(by), with_std=False)


def stats_report(wide: DataFrame, curves=CURVES, by=("well_id",)) -> DataFrame:
    """``wide_stats`` laid out as one row per (group, statistic) and one text
    column per curve, upper-cased, to two decimals (count too).

    The aggregated statistics (a few rows per group) are unpivoted to one
    value per (group, statistic, curve), formatted by a single expression and
    pivoted back, which keeps the generated code small."""
    def value(c, key):
        if key.startswith("q"):
            return F.col(f"{c}__q")[{"q25": 0, "q50": 1, "q75": 2}[key]]
        return F.col(f"{c}__{key}")

    by = list(by)
    names = [c.upper() for c in curves]
    entries = [
        F.struct(F.lit(label).alias("stat"), F.lit(c.upper()).alias("_curve"),
                 value(c, key).cast("double").alias("_value"))
        for label, key in REPORT_STATS for c in curves
    ]
    long_df = wide.select(*by, F.inline(F.array(*entries)))
    texts = long_df.select(*by, "stat", "_curve", two_decimals("_value").alias("_text"))
    return (texts.groupBy(*by, "stat").pivot("_curve", names).agg(F.first("_text"))
            .select(*by, "stat", *names))


def curve_presence(df: DataFrame, curves=READINGS, by=("well_id",)) -> DataFrame:
    """Per (group, curve): whether some reading is not NULL, NaN or the sentinel."""
    agg = df.groupBy(*by).agg(*[(F.count(masked(c)) > 0).alias(c) for c in curves])
    entries = [F.struct(F.lit(c).alias("curve"), F.col(c).alias("present")) for c in curves]
    return agg.select(*by, F.inline(F.array(*entries)))


def depth_high_water(df: DataFrame, by=("well_id",)) -> DataFrame:
    """Per group, the deepest depth that is not missing, before any window."""
    return df.groupBy(*by).agg(F.max(masked("depth")).alias("high_water"))
