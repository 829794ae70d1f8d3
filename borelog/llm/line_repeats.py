"""Removing line passages that occurred before, anywhere in the corpus.

Three consecutive lines form a window, and windows overlap. A window that already
occurred, in an earlier document or further up in the same one, marks its lines;
the marked positions of overlapping windows merge, and those lines go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from borelog.llm.tables import NO_ID, keyed, stored

LINES = 3


def _places(docs: DataFrame, width: int) -> DataFrame:
    """A row per window of ``width`` lines that aren't blank: its hashes and the positions
    of its lines. Each array is a column of its own, so that it is built once per text."""
    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")
    text = F.col("text").cast("string")
    lines = docs.where(F.col("text").isNotNull()).select(id_, F.xxhash64(text).alias("row"), F.split(text, "\n", -1).alias("lines"))
    used = lines.select("id", "row", F.filter(
        F.transform("lines", lambda x, i: F.struct(F.trim(x, F.lit(" \t\r")).alias("line"), i.alias("at"))),
        lambda x: x["line"] != "").alias("used"))
    hashed = used.where(F.size("used") >= width).select(
        "id", "row", F.col("used.at").alias("at"),
        F.transform("used", lambda x: F.struct(F.xxhash64(x["line"]), F.xxhash64(F.lit(1), x["line"]))).alias("hashes"))
    return (hashed.select("id", "row", F.explode(F.transform(F.sequence(F.lit(1), F.size("at") - width + 1), lambda i: F.struct(
        F.slice("hashes", i, width).alias("window"), F.slice("at", i, width).alias("at")))).alias("w"))
        .select("id", "row", F.xxhash64("w.window").alias("hash1"), F.xxhash64(F.lit(1), "w.window").alias("hash2"), "w.at"))


def remove_repeated_lines(docs: DataFrame, width: int = LINES) -> DataFrame:
    """The rows and columns of ``docs``, with ``text`` reduced and ``n_lines_removed`` added.

    Of each window of ``width`` non-blank lines, compared without surrounding spaces,
    only the first occurrence (by ``doc_id``, then position) stays. Blank lines are
    never removed. Texts with fewer lines, empty and NULL texts stay as they are.
    Rows that share a ``doc_id`` and text keep or lose the same lines. A column that
    is already called ``n_lines_removed`` is replaced."""
    places = _places(docs, width)
    here = F.struct("id", "row", F.col("at")[0].alias("top"))
    # written first: Spark can then split the rows of a very common window in the join
    first = stored(places.groupBy("hash1", "hash2").agg(F.min(here).alias("first"), F.max(here).alias("last"))
                   .where("first != last").select("hash1", "hash2", "first"), "first-lines")
    again = (places.join(first, ["hash1", "hash2"]).where(here != F.col("first")).groupBy("id", "row")
             .agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("removed")))
    columns = [c for c in docs.columns if c != "n_lines_removed"]
    found = keyed(docs).join(again, ["id", "row"], "left").select("doc", "removed", F.when(
        F.col("removed").isNotNull(), F.split(F.col("doc.text").cast("string"), "\n", -1)).alias("lines"))
    found = found.select("doc", "removed", "lines", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed").alias("left"))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n"))
    return found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns],
                        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_lines_removed"))
