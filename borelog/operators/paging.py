"""Dashboard paging and table interactions as distributed jobs.

Pages are ordered by depth as stored (the sentinel sorts first, NaN after
every number, NULL last), ties by ``seq``. A page is a per-well top-k: the
``row_number() <= limit`` filter becomes a group limit that Spark also applies
before the shuffle, so no more than ``limit`` rows per well leave a map task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from borelog.operators.ranking import global_rank
from borelog.schema import DEPTH_WINDOW, PAGE_SIZE, SENTINEL


def page_order():
    return [F.asc_nulls_last("depth"), F.asc("seq")]


def first_page(df: DataFrame, day=None, limit: int = PAGE_SIZE) -> DataFrame:
    """Per well, the ``limit`` shallowest samples (of ``day`` when given):
    ``well_id, rank, seq, depth``. Identical replayed rows take separate slots."""
    rows = df if day is None else df.where(F.col("log_date") == F.lit(day).cast("date"))
    w = Window.partitionBy("well_id").orderBy(*page_order())
    return (
        rows.select("well_id", "seq", "depth")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("well_id", F.col("rank").cast("int"), "seq", "depth")
    )


def latest_cursors(cursors: DataFrame) -> DataFrame:
    """The cursor each (session, well) saved last; NaN means no cursor."""
    return (
        cursors.groupBy("session_id", "well_id")
        .agg(F.max_by("last_depth", "updated_at").alias("cursor"))
        .withColumn("cursor", F.when(~F.isnan("cursor"), F.col("cursor")))
    )


def next_page(df: DataFrame, cursors: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """For each viewer cursor, the next ``limit`` rows of its well strictly deeper
    than the cursor (NULL and NaN depths never); no cursor gives the first page.

    Samples are never copied once per session. Sessions without a cursor share
    their well's first page (a per-well top-k). For the others, a running
    count of rows over each well's distinct depths tells, by two as-of
    lookups, how many rows lie at or above the cursor and at which depth
    ``limit`` more have been reached; only rows between the cursor and that
    depth are joined to the session and ranked."""
    cur = latest_cursors(cursors)
    rows = df.select("well_id", "seq", "depth")
    d = F.col("depth")

    first = first_page(rows, None, limit).join(cur.where(F.col("cursor").isNull()), "well_id")
    first = first.select("session_id", "well_id", "rank", "seq", "depth")

    numeric = rows.where(d.isNotNull() & ~F.isnan(d))
    reach = page_ends(numeric, cur.where(F.col("cursor").isNotNull()), limit)
    w = Window.partitionBy("session_id", "well_id").orderBy(*page_order())
    later = (
        numeric.join(reach, "well_id")
        .where((d > F.col("cursor")) & (d <= F.col("_last")))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("session_id", "well_id", F.col("rank").cast("int"), "seq", "depth")
    )
    return first.unionByName(later)


def page_ends(rows: DataFrame, cursors: DataFrame, limit: int) -> DataFrame:
    """Per (session, well) with a cursor: ``cursor`` and ``_last``, the depth at
    which the page of ``limit`` rows deeper than the cursor is full (the
    deepest depth when fewer rows remain).

    ``_cum`` counts rows at or above each distinct depth of a well. The first
    lookup reads it at the cursor (rows not deeper than the cursor); the
    second finds the first depth where it reaches that plus ``limit``. Both
    are windows over one well's distinct depths interleaved with its
    sessions, so no depth is paired with every session."""
    counts = rows.groupBy("well_id", "depth").agg(F.count(F.lit(1)).alias("_cnt"))
    upto = Window.partitionBy("well_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("well_id", "depth", F.sum("_cnt").over(upto).alias("_cum"))

    none = F.lit(None)
    at_cursor = cum.select(
        "well_id", F.col("depth").alias("_key"), F.lit(0).alias("_kind"), "_cum",
        none.cast("long").alias("session_id"), none.cast("double").alias("cursor"),
    ).unionByName(cursors.select(
        "well_id", F.col("cursor").alias("_key"), F.lit(1).alias("_kind"), none.cast("long").alias("_cum"),
        "session_id", "cursor"))
    before = Window.partitionBy("well_id").orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    sessions = (at_cursor.withColumn("_base", F.coalesce(F.last("_cum", ignorenulls=True).over(before), F.lit(0)))
                .where(F.col("_kind") == 1)
                .select("well_id", "session_id", "cursor", (F.col("_base") + F.lit(limit)).alias("_target")))

    at_target = cum.select(
        "well_id", F.col("_cum").alias("_key"), F.lit(1).alias("_kind"), "depth",
        none.cast("long").alias("session_id"), none.cast("double").alias("cursor"),
    ).unionByName(sessions.select(
        "well_id", F.col("_target").alias("_key"), F.lit(0).alias("_kind"), none.cast("double").alias("depth"),
        "session_id", "cursor"))
    # The first depth at or after the target, read as the latest one seen in
    # descending order: a running frame Spark computes in one pass.
    after = Window.partitionBy("well_id").orderBy(F.desc("_key"), F.desc("_kind")).rowsBetween(
        Window.unboundedPreceding, 0)
    return (at_target.withColumn("_end", F.last("depth", ignorenulls=True).over(after))
            .where(F.col("_kind") == 0)
            .select("well_id", "session_id", "cursor",
                    F.coalesce(F.col("_end"), F.lit(float("inf"))).alias("_last")))


def append_page(stored: DataFrame, page: DataFrame) -> DataFrame:
    """The accumulated rows followed by a new page, matched by column name;
    columns the page lacks are NULL. Nothing is removed."""
    return stored.unionByName(page, allowMissingColumns=True)


def sort_table(df: DataFrame, by: str, ascending: bool = True, rank_col: str = "rank") -> DataFrame:
    """All rows ranked 1..n by ``by`` (NULLs last either way, ties by ``seq``)."""
    key = F.asc_nulls_last(by) if ascending else F.desc_nulls_last(by)
    return global_rank(df, [key, F.asc("seq")], rank_col)


_OPS = {
    "=": lambda c, v: c == v, "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def condition(df: DataFrame, column: str, op: str, literal):
    """One user condition as a filter predicate: NULL and NaN values fail it
    (a filter drops rows whose predicate is NULL). Plain comparisons on the
    stored column, so Spark pushes them into the Parquet scan."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if op == "contains":
        text = c if isinstance(dtype, T.StringType) else c.cast("string")
        number = ~F.isnan(c) if isinstance(dtype, (T.FloatType, T.DoubleType)) else F.lit(True)
        return c.isNotNull() & number & text.contains(str(literal))
    if op not in _OPS:
        raise ValueError(f"unknown operator {op!r}")
    if isinstance(dtype, T.NumericType):
        value = F.lit(float(literal)).cast(dtype) if isinstance(dtype, (T.FloatType, T.DoubleType)) \
            else F.lit(float(literal))
        x = c if isinstance(dtype, (T.FloatType, T.DoubleType)) else c.cast("double")
        return x.isNotNull() & ~F.isnan(x) & _OPS[op](x, value)
    return c.isNotNull() & _OPS[op](c, F.lit(literal))


def filter_table(df: DataFrame, conditions) -> DataFrame:
    """Rows meeting every ``(column, operator, literal)`` condition."""
    pred = F.lit(True)
    for column, op, literal in conditions:
        pred = pred & condition(df, column, op, literal)
    return df.where(pred)


_WALK_SCHEMA = "well_id string, depth double, page_no int, fetched long"


def _walk_pages(limit: int, sentinel: float):
    """Per well: which page fetches each depth group, and how many of its rows.

    Input rows are depth groups (``kind`` 0 number, 1 NaN, 2 NULL). Page one
    takes the first ``limit`` rows of the whole order; every later page takes
    the first ``limit`` rows deeper than the cursor, the largest unmasked depth
    fetched so far. A page that cannot move the cursor ends the replay."""
    def walk(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values(["kind", "depth"], kind="stable").reset_index(drop=True)
        depth = g["depth"].to_numpy()
        kind = g["kind"].to_numpy()
        cnt = g["cnt"].to_numpy()
        usable = (kind == 0) & (depth != sentinel)
        n_numbers = int((kind == 0).sum())
        out_idx, out_page, out_fetched = [], [], []
        cursor = None
        page = 0
        while True:
            if cursor is None:
                start, stop = 0, len(g)
            else:
                start = int(np.searchsorted(depth[:n_numbers], cursor, side="right"))
                stop = n_numbers
            take = limit
            top = None
            i = start
            while take > 0 and i < stop:
                f = int(min(cnt[i], take))
                out_idx.append(i)
                out_page.append(page + 1)
                out_fetched.append(f)
                take -= f
                if usable[i]:
                    top = depth[i] if top is None else max(top, depth[i])
                i += 1
            if take == limit:
                break
            page += 1
            if top is None or (cursor is not None and top <= cursor):
                break
            cursor = top
        sel = g.iloc[out_idx]
        return pd.DataFrame({
            "well_id": sel["well_id"].to_numpy(),
            "depth": sel["depth"].to_numpy(),
            "page_no": np.asarray(out_page, dtype="int32"),
            "fetched": np.asarray(out_fetched, dtype="int64"),
            "_usable": usable[out_idx] if out_idx else np.zeros(0, dtype=bool),
        }).loc[lambda x: x["_usable"]].drop(columns="_usable")
    return walk


def paged_poll_replay(df: DataFrame, day, limit: int = PAGE_SIZE,
                      lo: float = DEPTH_WINDOW[0], hi: float = DEPTH_WINDOW[1],
                      sentinel: float = SENTINEL) -> DataFrame:
    """Replay the dashboard's polling of one day until caught up, per well:
    page, advance the cursor, append, dedup by depth, window. Returns the final
    view ``well_id, depth, seq, page_no``.

    Paging only depends on how many rows each depth holds, so the sequential
    walk runs over one row per (well, depth) with its count; the rows
    themselves are never gathered. Rows of a depth split by a page boundary
    past the cursor are lost, as in the polling it replays."""
    rows = df.where(F.col("log_date") == F.lit(day).cast("date")).select("well_id", "seq", "depth")
    d = F.col("depth")
    kind = F.when(d.isNull(), 2).when(F.isnan(d), 1).otherwise(0)
    groups = rows.groupBy("well_id", kind.alias("kind"), "depth").agg(F.count(F.lit(1)).alias("cnt"))
    walked = groups.groupBy("well_id").applyInPandas(_walk_pages(limit, sentinel), _WALK_SCHEMA)
    walked = walked.where((F.col("depth") >= lo) & (F.col("depth") <= hi))
    in_window = rows.where((d >= lo) & (d <= hi) & ~F.isnan(d))
    w = Window.partitionBy("well_id", "depth").orderBy("seq")
    return (
        in_window.join(walked, ["well_id", "depth"])
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == F.col("fetched"))
        .select("well_id", "depth", "seq", "page_no")
    )
