"""Laws of the stored tables: appends, backfills, merges and day scans."""

import os

import pytest
from pyspark.sql import functions as F
from borelog.operators.enrich import enrich_samples
from borelog.sources import tables
from tests.support import diff, spark_rows


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "well_logs.parquet"))


def files_under(path):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_appends_never_rewrite_earlier_files(spark, raw, scratch):
    target = scratch("raw")
    days = sorted(r[0] for r in raw.select("log_date").distinct().collect())
    tables.append_raw(raw.where(F.col("log_date") == days[0]), target)
    first = {f: os.path.getmtime(f) for f in files_under(target)}
    for d in days[1:]:
        tables.append_raw(raw.where(F.col("log_date") == d), target)
    assert all(os.path.getmtime(f) == t for f, t in first.items())
    assert diff(spark_rows(tables.read_table(spark, target).select(*raw.columns)), spark_rows(raw)) == ""


def test_scan_of_absent_day_is_empty_and_missing_table_fails(spark, raw, scratch):
    target = scratch("raw")
    tables.append_raw(raw, target)
    empty = tables.scan_daily(spark, target, "2027-01-01")
    assert empty.count() == 0 and empty.columns == raw.columns
    with pytest.raises(Exception):
        tables.scan_daily(spark, scratch("nothing"), "2026-03-20").count()


def test_appends_go_day_by_day(spark, scratch):
    import os

    from borelog.schema import SAMPLE_SCHEMA
    from borelog.sources import tables
    from tests.helpers import samples_df

    target = scratch("by-day")
    days = ["2026-03-04", "2026-03-02", "2026-03-03"]
    tables.append_raw(samples_df(spark, [{"seq": i, "log_date": d, "depth": 1.0} for i, d in enumerate(days * 2)]), target)
    written = {d: max(os.stat(os.path.join(target, f"log_date={d}", f)).st_mtime_ns for f in os.listdir(os.path.join(target, f"log_date={d}")))
               for d in days}
    assert sorted(days, key=written.get) == sorted(days)
    assert tables.read_table(spark, target, SAMPLE_SCHEMA).count() == 6


def test_step_audit_on_fine_steps(spark):
    from borelog.operators.audit import depth_step_audit
    from tests.helpers import samples_df

    df = samples_df(spark, [{"seq": i, "depth": 8000 + 0.004 * i} for i in range(5)])
    assert [(r.depths, r.step, r.missing) for r in depth_step_audit(df).collect()] == [(5, None, None)]


def test_streamed_tables_can_be_queried_by_name(spark, data_root):
    from borelog.plans.streams import topic_to_daily_tables
    from borelog.workspace import fresh_name

    namespace = fresh_name("named")
    rows = topic_to_daily_tables(spark, f"{data_root}/sf0.001", namespace=namespace).count()
    assert 0 < rows == spark.table(f"{namespace}.petrophysics").count() <= spark.table(f"{namespace}.well_logs").count()
