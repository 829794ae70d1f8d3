"""Small DataFrame builders for tests."""

from borelog.schema import CURVES, LAS_LINE_SCHEMA, SAMPLE_SCHEMA


def lines_df(spark, files: dict):
    """``{file_name: text}`` to a lines table, split at line feeds."""
    rows = []
    for name, text in files.items():
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        if text == "":
            parts = []
        rows += [(name, i + 1, line) for i, line in enumerate(parts)]
    return spark.createDataFrame(rows, LAS_LINE_SCHEMA)


def samples_df(spark, rows, defaults=None):
    """Sample rows from dicts; missing curves are NULL, ``log_date`` a date string."""
    import datetime

    out = []
    for r in rows:
        d = dict(defaults or {})
        d.update(r)
        day = d.get("log_date", "2026-03-20")
        out.append(tuple(
            [d.get("well_id", "W-1"), int(d["seq"]), datetime.date.fromisoformat(day)]
            + [None if d.get(c) is None else float(d[c]) for c in CURVES]
        ))
    return spark.createDataFrame(out, SAMPLE_SCHEMA)


def narrowed(x):
    """A double as the topic path stores it: through 32-bit float."""
    import numpy as np

    return None if x is None else float(np.float32(x))


def col_values(df, column, order="seq"):
    return [r[0] for r in df.orderBy(order).select(column).collect()]


