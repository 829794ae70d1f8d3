"""JSON codec: the decoding rules, and a brute-force check against Python's
own JSON parser over every message of the sample topic."""

import json
import math
import os
import re

import numpy as np
import pytest
from borelog.operators.audit import message_counts, message_quarantine
from borelog.operators.messages import decode_messages, repaired_messages
from borelog.schema import CURVES

CASES = [
    ('{"depth":8300,"r15p":2.3}', 8300.0, 2.299999952316284),
    ('{"depth":8300,"r15p":"2.5"}', 8300.0, None),
    ('{"DEPTH":8300,"r15p":2,"extra":1}', None, 2.0),
    ('{"depth":8300,"r15p":NaN}', 8300.0, "nan"),
    ('{"depth":8300,"r15p":-999.25001}', 8300.0, -999.25),
    ('{"depth":8300,"r15p":1e-50}', 8300.0, 0.0),
    ('{"depth":8300,"r15p":', None, None),
    ("junk", None, None),
    ('{"depth":"NaN","r15p":"Infinity"}', None, None),
    ('{"depth":true,"r15p":-Infinity}', None, float("-inf")),
    ('{"depth":1} trailing', None, None),
    ("[1, 2]", None, None),
    ("", None, None),
]


def python_decode(raw: bytes):
    """The decoding rules with Python's JSON parser, which accepts NaN and Infinity."""
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None, [None] * len(CURVES)
    if not isinstance(obj, dict):
        return None, [None] * len(CURVES)
    out = []
    for c in CURVES:
        v = obj.get(c)
        ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        out.append(float(np.float32(v)) if ok else None)
    return obj, out


def norm(v):
    if v is None:
        return None
    return "nan" if math.isnan(v) else v


def test_decode_matches_python_json(spark, data_root):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.01", "log_messages.parquet"))
    got = decode_messages(msgs).select("partition", "offset", "well_id", *CURVES).collect()
    raw = {(r["partition"], r["offset"]): r for r in msgs.collect()}
    for row in got:
        src = raw[(row["partition"], row["offset"])]
        _, want = python_decode(bytes(src["value"]))
        assert [norm(row[c]) for c in CURVES] == [norm(x) for x in want], bytes(src["value"])[:200]
        assert row["well_id"] == (None if src["key"] is None else bytes(src["key"]).decode())


def test_quarantine_and_counts_match_python_json(spark, data_root):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.01", "log_messages.parquet"))
    rows = {(r["partition"], r["offset"]): r for r in msgs.collect()}
    want_q = {}
    counts = {}
    for pos, r in rows.items():
        obj, _ = python_decode(bytes(r["value"]))
        key = None if r["key"] is None else bytes(r["key"]).decode()
        if r["key"] is None:
            want_q[pos] = "no_key"
        elif obj is None:
            want_q[pos] = "not_json"
        c = counts.setdefault(key, [0, 0, 0])
        c[0] += 1
        c[1] += obj is not None
        d = obj.get("depth") if obj is not None else None
        c[2] += isinstance(d, (int, float)) and not isinstance(d, bool) and d != -999.25
    got_q = {(r["partition"], r["offset"]): r["reason"] for r in message_quarantine(msgs).collect()}
    assert got_q == want_q
    got_c = {r["well_id"]: [r["messages"], r["decoded"], r["with_depth"]]
             for r in message_counts(msgs.dropDuplicates(["partition", "offset"])).collect()}
    assert got_c == counts


def test_quarantine_split_covers_every_message_once(spark, data_root, scratch):
    from borelog.plans.audits import message_quarantine as job

    folder = os.path.join(data_root, "odd")
    clean = scratch("clean")
    bad = job(spark, folder, passed=clean)
    good = spark.read.parquet(clean)
    msgs = spark.read.parquet(os.path.join(folder, "log_messages.parquet")).dropDuplicates(["partition", "offset"])
    def pos(df):
        return {(r["partition"], r["offset"]) for r in df.select("partition", "offset").collect()}

    assert pos(bad) | pos(good) == pos(msgs) and not (pos(bad) & pos(good))
    assert good.columns == msgs.columns


NUMBER_TEXT = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", re.I | re.A)


def python_repair(raw: bytes):
    """The strict readings of a message, completed from its fields in text order."""
    _, curves = python_decode(raw)
    repaired = 0
    for i, c in enumerate(CURVES):
        if curves[i] is None:
            for name, v in json.loads(raw, object_pairs_hook=list):
                text = v.strip() if isinstance(v, str) else None
                ok = bool(NUMBER_TEXT.fullmatch(text)) if text is not None else isinstance(v, (int, float)) and not isinstance(v, bool)
                if ok and len(name) == len(c) and name.isascii() and name.lower() == c:
                    curves[i], repaired = float(np.float32(float(v))), repaired + 1
                    break
    return curves, repaired


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_repair(spark, data_root, folder):
    # made-up messages with repeated, oddly cased and oddly typed fields
    made = ['{"Depth":"x","DEPTH":" 8,1 ","dePTH":"\t81.5 ","depth":"9"}', '{"depth":"NaN","DEPTH":NaN}', '{"depth":null,"R15P":true,"r15P":".5e1"}',
            '{"\u212aey":1,"depth":1}', '{"depth":"7","depth":8}', "{}", '[{"DEPTH":1}]', '{"DEPTH":{"depth":2},"Depth":[3]}', '{"DEPTH":1e400}']
    given = spark.read.parquet(os.path.join(data_root, folder, "log_messages.parquet")).select("partition", "offset", "key", "value")
    msgs = given.union(spark.createDataFrame([(-1, i, None, t.encode()) for i, t in enumerate(made)], given.schema))
    want = {}
    for r in msgs.collect():
        if python_decode(bytes(r["value"]))[0] is not None:
            curves, repaired = python_repair(bytes(r["value"]))
            if repaired:
                want[r["partition"], r["offset"]] = (None if r["key"] is None else bytes(r["key"]).decode(), *map(norm, curves), repaired)
    got = {(r["partition"], r["offset"]): (r["well_id"], *[norm(r[c]) for c in CURVES], r["repaired"]) for r in repaired_messages(msgs).collect()}
    assert got == want and len(want) > 4
