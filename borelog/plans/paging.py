"""Dashboard paging jobs."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from borelog.operators import paging as P
from borelog.operators.views import mask_sentinel
from borelog.plans import EXAMPLE_DAY, load
from borelog.plans.samples import samples

EXAMPLE_CONDITIONS = [("depth", ">=", 8000), ("r15p", ">", 2), ("well_id", "contains", "-H")]


def first_page(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY, limit: int = 1000) -> DataFrame:
    """Per well, the first page (shallowest samples) of one day, with ranks."""
    return P.first_page(samples(spark, data_dir), day, limit)


def next_page(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """For each viewer's latest cursor, the next page of its well."""
    return P.next_page(samples(spark, data_dir), load(spark, data_dir, "page_cursors"), limit)


def append_page(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY) -> DataFrame:
    """Rows dated before ``day`` as the accumulated rows, plus the rows dated
    ``day`` as a page carrying only the paging columns."""
    rows = samples(spark, data_dir)
    d = F.lit(day).cast("date")
    stored = rows.where(F.col("log_date") < d)
    page = rows.where(F.col("log_date") == d).select(
        "well_id", "seq", "log_date", "depth", "r15p", "r09p", "r39p")
    return P.append_page(stored, page).select(*rows.columns)


def sort_table(spark: SparkSession, data_dir: str, by: str = "r15p", ascending: bool = False) -> DataFrame:
    """The masked samples ranked by one column (NULLs last, ties by seq)."""
    ranked = P.sort_table(mask_sentinel(samples(spark, data_dir)), by, ascending)
    return ranked.select("well_id", "seq", by, "rank")


def filter_table(spark: SparkSession, data_dir: str, conditions=None) -> DataFrame:
    """The samples meeting every user condition."""
    return P.filter_table(samples(spark, data_dir), conditions or EXAMPLE_CONDITIONS)


def paged_poll_replay(spark: SparkSession, data_dir: str, day=EXAMPLE_DAY, limit: int = 1000) -> DataFrame:
    """The live view the dashboard's polling of one day ends with, with the page of each row."""
    return P.paged_poll_replay(samples(spark, data_dir), day, limit)
