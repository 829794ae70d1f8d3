"""Live-view, statistics and plotting jobs."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from borelog.functions.readings import masked
from borelog.operators import curves as C, stats as S, views as V
from borelog.operators.enrich import enrich_samples
from borelog.operators.resample import resample_curves
from borelog.plans import EXAMPLE_DAY, load
from borelog.plans.samples import samples
from borelog.schema import CURVES, DERIVED


def _day(df: DataFrame, day) -> DataFrame:
    return df.where(F.col("log_date") == F.lit(day).cast("date"))


def live_view_refresh(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY) -> DataFrame:
    """One day's live view: enriched rows, masked, one row per well and depth
    (the latest) inside the depth window."""
    return V.live_view(_day(samples(spark, data_dir), day))


def porosity_saturation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well, the distribution of porosity and water saturation between
    depths 7500 and 11000, after masking and depth dedup.

    Only the five columns the formulas and dedup need are read, the depth
    window is pushed into the scan, and the dedup folds re-logged depths on
    the map side before the per-well statistics."""
    rows = V.depth_window(samples(spark, data_dir).select(
        "well_id", "seq", "depth", "r15p", "r09p", "r39p"))
    rows = enrich_samples(rows).select(
        "well_id", "seq", "depth", masked("phi").alias("phi"), masked("sw").alias("sw"))
    view = V.dedup_depth(rows)
    return S.curve_stats(view, DERIVED, mask=False, quartiles="grouped")


def curve_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and curve: whether any usable reading exists."""
    return S.curve_presence(samples(spark, data_dir))


def curve_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and curve: count, mean, std, min, exact quartiles and max of the masked readings."""
    return S.curve_stats(samples(spark, data_dir), CURVES)


def curve_stats_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per well and curve: exact count, mean, min and max with approximate quartiles."""
    return S.curve_stats_approx(samples(spark, data_dir), CURVES, accuracy=accuracy)


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well: the curve statistics as one two-decimal text row per statistic."""
    return S.stats_report(S.wide_stats(samples(spark, data_dir), CURVES), CURVES)


def live_view_stats_report(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY) -> DataFrame:
    """The statistics panel for one day: every numeric column of the live view."""
    view = V.live_view(_day(samples(spark, data_dir), day))
    cols = CURVES + DERIVED
    return S.stats_report(S.wide_stats(view, cols, quartiles="grouped", mask=False), cols)


def depth_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well, the deepest usable depth before any window."""
    return S.depth_high_water(samples(spark, data_dir))


def plain_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live view over all stored rows, without enrichment."""
    return V.live_view(samples(spark, data_dir), enrich=False)


def curve_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and curve of the live view: unbroken runs of readings in depth order."""
    return C.curve_segments(plain_view(spark, data_dir))


def curve_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well and curve of the live view: runs of missing readings between two readings."""
    return C.curve_gap_runs(plain_view(spark, data_dir))


def track_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot-ready depth-value series per well and catalog curve, with track and axis."""
    return C.track_series(plain_view(spark, data_dir), load(spark, data_dir, "curve_catalog"))


def label_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its curve's description and unit from the catalog."""
    long_df = C.unpivot_curves(samples(spark, data_dir), ["well_id", "seq", "depth"])
    return C.label_curves(long_df, load(spark, data_dir, "curve_catalog"))


def curve_resample(spark: SparkSession, data_dir: str, step: float = 0.5, max_gap: float = 2.0) -> DataFrame:
    """The curves of all wells on one depth grid, interpolated over gaps of up to ``max_gap`` feet."""
    return resample_curves(samples(spark, data_dir), step, max_gap)


def curve_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each well's header parameters with the value as text."""
    return C.curve_header(load(spark, data_dir, "well_headers"))
