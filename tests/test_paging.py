"""The polling replay against a direct simulation of the dashboard's loop."""

import math
import os

from borelog.operators.paging import paged_poll_replay
from tests.helpers import samples_df

SENTINEL = -999.25


def simulate(rows, limit, lo=7500.0, hi=11000.0):
    """The dashboard loop on plain Python rows ``(well, seq, depth)``."""
    out = {}
    for well in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == well]

        def key(r):
            d = r[2]
            return (2, 0.0, r[1]) if d is None else ((1, 0.0, r[1]) if math.isnan(d) else (0, d, r[1]))

        mine.sort(key=key)
        cursor, page_no, view = None, 0, {}
        while True:
            if cursor is None:
                page = mine[:limit]
            else:
                page = [r for r in mine if r[2] is not None and not math.isnan(r[2]) and r[2] > cursor][:limit]
            if not page:
                break
            page_no += 1
            usable = [r[2] for r in page if r[2] is not None and not math.isnan(r[2]) and r[2] != SENTINEL]
            for r in page:
                d = r[2]
                if d is None or math.isnan(d) or d == SENTINEL or not (lo <= d <= hi):
                    continue
                if d not in view or r[1] > view[d][0]:
                    view[d] = (r[1], page_no)
            top = max(usable) if usable else None
            if top is None or (cursor is not None and top <= cursor):
                break
            cursor = top
        for d, (seq, p) in view.items():
            out[(well, d)] = (seq, p)
    return out


def run(spark, rows, limit):
    df = samples_df(spark, [{"well_id": w, "seq": s, "depth": d} for w, s, d in rows])
    got = paged_poll_replay(df, "2026-03-20", limit=limit).collect()
    return {(r["well_id"], r["depth"]): (r["seq"], r["page_no"]) for r in got}


def test_small_pages_with_split_depths(spark):
    rows = [("A", 1, 7600.0), ("A", 2, 7600.0), ("A", 3, 7600.5), ("A", 4, 7601.0), ("A", 5, 7601.0),
            ("A", 6, 7601.0), ("A", 7, SENTINEL), ("A", 8, None), ("A", 9, float("nan")), ("A", 10, 7602.0),
            ("A", 11, 7599.0), ("B", 12, 7700.0), ("B", 13, 12000.0)]
    for limit in (1, 2, 3, 4, 20):
        assert run(spark, rows, limit) == simulate(rows, limit), limit


def test_real_day_matches_simulation(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "well_logs.parquet"))
    day = df.where("log_date = DATE'2026-03-20'").select("well_id", "seq", "depth").collect()
    rows = [(r["well_id"], r["seq"], r["depth"]) for r in day]
    for limit in (1000, 37):
        got = paged_poll_replay(df, "2026-03-20", limit=limit).collect()
        got = {(r["well_id"], r["depth"]): (r["seq"], r["page_no"]) for r in got}
        assert got == simulate(rows, limit), limit


def test_next_page_matches_direct_selection(spark):
    import datetime

    from borelog.operators.paging import next_page

    rows = [("A", s, d) for s, d in enumerate(
        [7600.0, 7600.0, 7600.5, 7601.0, 7601.0, 7601.0, 7602.0, None, float("nan"), SENTINEL, 7603.5, 7603.5], 1)]
    rows += [("B", 100 + s, d) for s, d in enumerate([8000.0, 8000.5, 8001.0], 1)]
    cursors = [(1, "A", 7600.0), (2, "A", 7599.0), (3, "A", 7601.0), (4, "A", 7700.0), (5, "A", None),
               (6, "A", float("nan")), (7, "B", 8000.25), (8, "C", 7000.0), (9, "A", -999.25)]
    cdf = spark.createDataFrame([(s, w, c, datetime.datetime(2026, 3, 20)) for s, w, c in cursors],
                                "session_id long, well_id string, last_depth double, updated_at timestamp")
    df = samples_df(spark, [{"well_id": w, "seq": s, "depth": d} for w, s, d in rows])

    def key(r):
        d = r[2]
        return (2, 0.0, r[1]) if d is None else ((1, 0.0, r[1]) if math.isnan(d) else (0, d, r[1]))

    for limit in (1, 2, 3, 5, 50):
        want = set()
        for s, w, c in cursors:
            mine = sorted((r for r in rows if r[0] == w), key=key)
            if c is None or math.isnan(c):
                page = mine[:limit]
            else:
                page = [r for r in mine if r[2] is not None and not math.isnan(r[2]) and r[2] > c][:limit]
            want |= {(s, w, i + 1, r[1]) for i, r in enumerate(page)}
        got = {(r["session_id"], r["well_id"], r["rank"], r["seq"]) for r in next_page(df, cdf, limit).collect()}
        assert got == want, limit
