"""Small made-up corpora for the tests, and plain Python versions of the operators."""

import hashlib
import os
import random
import re
from collections import defaultdict

from pyspark.sql import types as T

WORD = re.compile(r"[^\x20\x09-\x0D]+")

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # names that the operators use inside, to show that they don't clash
    T.StructField("id", T.StringType()), T.StructField("row", T.StringType()), T.StructField("kept", T.StringType())])


def frame(spark, rows):
    """``documents`` rows from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else "web", 0, "x", "y", "z") for r in rows], SCHEMA)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_corpus(seed=3):
    """Copies, near copies, shared passages, odd white space, NULL, empty and long texts."""
    rng = random.Random(seed)
    base = [prose(rng, rng.randrange(5, 300)) for _ in range(30)]
    passage, rows = prose(rng, 70), []
    for i, text in enumerate(base):
        words = text.split(" ")
        rows.append((2 * i + 1, text))
        if i % 3 == 0:
            rows.append((200 + i, text))
        if i % 4 == 0:
            at = rng.randrange(len(words))
            rows.append((300 - i, " ".join(words[:at] + ["changed"] + words[at + 1:])))
        if i % 5 == 0:
            rows.append((400 + i, " ".join(words[:20]) + "\n" + passage + "\t \x0b" + " ".join(words[20:])))
    rows += [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "One"), (905, "a b"), (906, "A  b"),
             (907, "é\x1cü ünï code \U0001f642 " + passage), (908, prose(rng, 9000, 10**6)), (909, "x " * 200)]
    return rows


def read_documents(spark, data_root, size="sf0.001"):
    return spark.read.parquet(f"{data_root}/{size}/documents.parquet")


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def without_passages(rows, window):
    """``{doc_id: (n_words, n_removed, hash of what stays)}``."""
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    out = {}
    for i, text in rows:
        w = words(text)
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(k, k + window)}
        out[i] = (len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def shingles(text, n):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def groups(links, ids):
    """The smallest id reachable from each of ``ids``."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for i in sorted(ids):
        todo = [i] if i not in out else []
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = i
                todo += near[j]
    return out


def similar_groups(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    ids = sorted(sets)
    by = defaultdict(list)
    for i in ids:
        for s in sets[i]:
            by[s].append(i)
    pairs = {(a, b) for same in by.values() for a in same for b in same if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return groups(links, ids), {i: len(s) for i, s in sets.items()}
