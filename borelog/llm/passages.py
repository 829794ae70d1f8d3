"""Removing passages that earlier documents already hold.

Every window of a fixed number of words is hashed (Rabin-Karp), and a window whose
words also start in a document with a smaller id goes. Repeated windows that
overlap merge into one removed passage.

Counting all windows would shuffle more than the corpus itself. Each window is
therefore first named by an anchor, the smallest hash among the shorter windows
inside it: equal windows have equal anchors, and neighbouring windows mostly share
theirs. Spark counts the few anchors first; only windows whose anchor occurs in
several documents can repeat, and only these are counted by their own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from borelog.llm.tables import real_id, stored, texts
from borelog.llm.words import TextBlock, blocks, mix, window_hashes

EMPTY = hashlib.sha256(b"").hexdigest()


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    return np.minimum(x[:len(x) - (width - done)], x[width - done:]) if done < width else x


def starts(block: TextBlock, window: int) -> np.ndarray:
    """Word positions at which ``window`` words of one text begin."""
    at = np.arange(max(0, len(block.start) - window + 1))
    return at[at + window <= block.first[1:][block.text_of(at)]] if len(at) else at


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window, by its start."""
    inner = (window + 1) // 2
    if len(words) < window:
        return np.zeros(0, np.uint64)
    return sliding_min(mix(window_hashes(words, inner), 3), window - inner + 1)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _sketches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch["text"])
            words, at = block.word_hashes(), starts(block, window)
            names, doc = anchors(words, window)[at], block.text_of(at)
            new = np.ones(len(at), bool)
            new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
            whole = block.span_hashes(block.offsets[:-1], block.offsets[:-1])
            if len(words):
                # a text's sequence hash: sums of its word hashes weighted by their place
                place = np.arange(len(words)) - np.repeat(block.first[:-1], block.n_words)
                parts = [np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64), s), s), dtype=np.uint64)])
                         for s in (4, 5)]
                whole, second = (p[block.first[1:]] - p[block.first[:-1]] for p in parts)
            else:
                second = whole
            sha = [hashlib.sha256(b" ".join(block.words(i))).hexdigest() for i in range(len(block))]
            yield pa.record_batch(
                [batch["id"], batch["row"], pa.array(block.n_words, pa.int64()), pa.array(whole.view(np.int64)),
                 pa.array(second.view(np.int64)), pa.array(sha), _lists(names[new], np.bincount(doc[new], minlength=len(block)))],
                ["id", "row", "n_words", "hash1", "hash2", "sha256", "anchors"])

    return run


def _windows(window: int):
    """The windows whose anchor is in the row's ``shared`` list, with two hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch["text"])
            words, at = block.word_hashes(), starts(block, window)
            doc, names = block.text_of(at), anchors(words, window)[at]
            shared = batch["shared"]
            of = np.repeat(np.arange(len(block)), np.diff(shared.offsets.to_numpy()))
            known = mix(shared.flatten().to_numpy().view(np.uint64) + mix(of.astype(np.uint64), 6), 6)
            hit = np.isin(mix(names + mix(doc.astype(np.uint64), 6), 6), known)
            at, doc = at[hit], doc[hit]
            one = window_hashes(words, window)[at]
            two = window_hashes(mix(words, 7), window)[at]
            take = pa.array(doc)
            yield pa.record_batch(
                [batch["id"].take(take), batch["row"].take(take), pa.array((at - block.first[doc]).astype(np.int32)),
                 pa.array(one.view(np.int64)), pa.array(two.view(np.int64))], ["id", "row", "start", "hash1", "hash2"])

    return run


def _removal(window: int):
    """Texts without the words that their repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            removed, sha, kept_texts = [], [], []
            for text, at in zip(batch["text"].to_pylist(), batch["starts"]):
                words = text.encode().split()
                edges = np.zeros(len(words) + 1, np.int32)
                at = np.unique(at.values.to_numpy())
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                keep = np.cumsum(edges[:-1]) == 0
                kept = b" ".join([w for w, k in zip(words, keep.tolist()) if k])
                removed.append(len(words) - int(keep.sum()))
                sha.append(hashlib.sha256(kept).hexdigest())
                kept_texts.append(kept.decode())
            yield pa.record_batch([batch["id"], batch["row"], pa.array(removed, pa.int64()), pa.array(sha), pa.array(kept_texts)],
                                  ["id", "row", "n_removed", "kept_sha256", "kept_text"])

    return run


def repeated_windows(docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What removal needs: a sketch of every text, the texts that repeat an earlier one
    word for word, and for the other texts concerned their ``text`` and the ``starts``
    of windows that a smaller id holds too."""
    sketch = stored(texts(docs).mapInArrow(
        _sketches(window), "id long, row long, n_words long, hash1 long, hash2 long, sha256 string, anchors array<long>"), "sketches")
    same = ["hash1", "hash2", "n_words"]
    copied = (sketch.where(F.col("n_words") >= window).groupBy(*same)
              .agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).where("earliest < latest"))
    copies = stored(sketch.join(copied, same).where("id > earliest").select("id", "row").distinct(), "copies")
    named = (sketch.join(copies, ["id", "row"], "left_anti").select("id", "row", F.explode("anchors").alias("anchor")))
    shared = stored(named.groupBy("anchor").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
                    .select("anchor"), "shared-anchors")
    watched = named.join(shared, "anchor").groupBy("id", "row").agg(F.collect_set("anchor").alias("shared"))
    suspects = stored(texts(docs).join(watched, ["id", "row"]), "suspects")
    windows = stored(suspects.mapInArrow(_windows(window), "id long, row long, start int, hash1 long, hash2 long"), "windows")
    # written first: Spark can then split the rows of a very common window in the join
    first = stored(windows.groupBy("hash1", "hash2").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
                   .select("hash1", "hash2", "lo"), "first-windows")
    later = (windows.join(first, ["hash1", "hash2"]).where("id > lo").groupBy("id", "row")
             .agg(F.collect_list("start").alias("starts")))
    return sketch, copies, suspects.select("id", "row", "text").join(later, ["id", "row"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, kept_sha256, kept_text``.

    Removed are the words covered by any ``window`` consecutive words that also start
    in a document with a smaller id; windows are judged on the texts as given.
    ``kept_text`` joins the other words by single spaces and is NULL where nothing was
    removed; ``kept_sha256`` is the hash of the kept words in every case. NULL and
    empty texts have no words. Rows sharing an id remove nothing from each other; a
    NULL id comes before all others. Other columns are not used."""
    sketch, copies, concerned = repeated_windows(docs, window)
    edited = concerned.mapInArrow(
        _removal(window), "id long, row long, n_removed long, kept_sha256 string, kept_text string").dropDuplicates(["id", "row"])
    whole = F.col("copied").isNotNull()
    return (sketch.select("id", "row", "n_words", "sha256")
            .join(copies.withColumn("copied", F.lit(True)), ["id", "row"], "left").join(edited, ["id", "row"], "left")
            .select(real_id("id").alias("doc_id"), "n_words",
                    F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(whole, F.lit(EMPTY)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
                    F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text")))
