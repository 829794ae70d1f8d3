"""Masking, the depth window, depth dedup and the live view built from them.

The live view is what the dashboard shows for a well: masked readings, one row
per depth (the latest, i.e. highest ``seq``) inside the display window.
"""

from pyspark.sql import DataFrame, functions as F, types as T

from borelog.functions.readings import masked_columns
from borelog.operators.enrich import enrich_samples
from borelog.schema import CURVES, DEPTH_WINDOW


def mask_sentinel(df: DataFrame, columns=CURVES) -> DataFrame:
    """The sentinel and NaN turned into NULL in the given columns; zero stays."""
    return df.withColumns(masked_columns([c for c in columns if c in df.columns]))


def depth_window(df: DataFrame, lo: float = DEPTH_WINDOW[0], hi: float = DEPTH_WINDOW[1]) -> DataFrame:
    """Rows with ``lo <= depth <= hi``; NULL and NaN depths drop.

    A plain range predicate on the stored column, so it reaches the Parquet
    scan as a pushed filter and skips row groups."""
    d = F.col("depth")
    return df.where((d >= F.lit(float(lo))) & (d <= F.lit(float(hi))) & ~F.isnan(d))


_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.BooleanType)


def dedup_depth(df: DataFrame, keys=("well_id", "depth"), order: str = "seq") -> DataFrame:
    """One row per key, the one with the highest ``order``.

    A grouped ``max_by`` rather than a ranking window: the partial aggregate
    folds re-logged and replayed rows before the shuffle, and a key with many
    rows (all NULL depths of a well, say) never has to fit in one sort buffer.
    Rows that tie on ``order`` are identical copies, so any of them is right,
    and taking each column's value at the highest ``order`` separately picks
    the same row; with fixed-width columns that runs as a hash aggregate."""
    cols = df.columns
    values = [c for c in cols if c not in keys]
    if all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in values):
        aggs = [(F.max(order) if c == order else F.max_by(c, order)).alias(c) for c in values]
        return df.groupBy(*keys).agg(*aggs).select(*cols)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select([F.col("_row")[c].alias(c) for c in cols])
    )


def live_view(df: DataFrame, enrich: bool = True, lo: float = DEPTH_WINDOW[0],
              hi: float = DEPTH_WINDOW[1]) -> DataFrame:
    """The dashboard's view of a set of samples.

    Window first (it commutes with masking and dedup, since neither changes a
    depth inside the window), then enrichment, masking and dedup by depth."""
    rows = depth_window(df, lo, hi)
    if enrich:
        rows = enrich_samples(rows)
    return dedup_depth(mask_sentinel(rows, [c for c in rows.columns if c in CURVES + ["phi", "sw"]]))
