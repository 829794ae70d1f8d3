"""Near copies among embeddings: an exact range join under a metric.

On the unit sphere a cosine bound is a bound on distance. Pivots, taken from the
vectors, divide them into cells by the nearest pivot. By the triangle inequality a
vector can only have partners in a cell whose pivot is at most that cell's radius
plus the bound away, and no farther than twice the bound beyond its own pivot; it is
copied into those cells only. Cells are then joined independently. A large cell is cut
into parts of bounded size, and each part of the vectors at home meets each part of all
that are there. No link is missed, whatever the pivots; they only decide how much is
copied. Equal vectors take part as one that counts for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from borelog.llm.tables import NO_ID, components, real_id, stored

#: Vectors in a part of a cell, and rows of it that are multiplied at a time.
PART, BLOCK = 8192, 512
#: Room for rounding where only an upper bound on distances matters.
SLACK = 1e-6
#: More than single precision can be off in a cosine.
SLACK_32 = 1e-4


def _units(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index and unit vector of every usable row: same length as most, all finite, not zero."""
    lists = lists.cast(pa.list_(pa.float64()))
    n = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero((n > 0) & np.asarray(lists.is_valid()))
    if not len(rows):
        return rows, np.zeros((0, 0))
    matrix = values.reshape(-1, n[rows[0]])
    size = np.abs(matrix).max(axis=1)
    fine = np.isfinite(matrix).all(axis=1) & (size > 0)
    matrix = matrix[fine] / size[fine, None]
    return rows[fine], matrix / np.linalg.norm(matrix, axis=1)[:, None]


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * x @ pivots.T))


def _homes(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = _units(batch["embedding"])
            if len(rows):
                d = _distances(x, pivots)
                home = d.argmin(axis=1)
                yield pa.record_batch([*(batch[c].take(pa.array(rows)) for c in ("id", "copies")), pa.array(home.astype(np.int32)),
                                       pa.array(d[np.arange(len(d)), home]), pa.array([v.tobytes() for v in x], pa.binary())],
                                      ["id", "copies", "home", "distance", "unit"])

    return run


def _visits(pivots: np.ndarray, radius: np.ndarray, reach: float):
    """The cells in which each vector may have partners, its own included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch["unit"].to_pylist())).reshape(len(batch), -1)
            home, d = batch["home"].to_numpy(), _distances(x, pivots)
            own = np.arange(len(d)), home
            near = (d <= radius + reach) & (d <= d[own][:, None] + 2 * reach)
            near[own] = True
            row, cell = np.nonzero(near)
            yield pa.record_batch([*(batch[c].take(pa.array(row)) for c in ("id", "copies", "unit")), pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                                  ["id", "copies", "unit", "cell", "own"])

    return run


def _links(cosine: float):
    """For two parts of a cell, how many partners in the second each vector of the first has,
    and links enough to connect what is connected."""

    def run(group: pa.Table) -> pa.Table:
        sides = [group.filter(pc.equal(group["first"], first)) for first in (True, False)]
        one, two = (side["id"].to_numpy() for side in sides)
        x, y = (np.frombuffer(b"".join(side["unit"].to_pylist())).reshape(len(side), -1) if len(side) else np.zeros((0, 1)) for side in sides)
        copies, found, edges = sides[1]["copies"].to_numpy().astype(float), np.zeros(len(one), np.int64), []
        narrow = y.astype(np.float32).T
        for at in range(0, len(one) if len(two) else 0, BLOCK):
            close = x[at:at + BLOCK].astype(np.float32) @ narrow
            a, b = np.nonzero(close >= cosine - SLACK_32)
            doubtful = np.flatnonzero(close[a, b] < cosine + SLACK_32)  # only these need double precision
            keep = one[at + a] != two[b]
            for k in range(0, len(doubtful), 50_000):
                some = doubtful[k:k + 50_000]
                keep[some] &= np.einsum("ij,ij->i", x[at + a[some]], y[b[some]]) >= cosine
            a, b = at + a[keep], b[keep]
            found += np.bincount(a, copies[b], len(one)).astype(np.int64)
            edges.append(_thinned(one[a], two[b]))
        a, b = (np.concatenate([e[k] for e in edges] or [np.zeros(0, np.int64)]) for k in (0, 1))
        linked = np.flatnonzero(found)
        return pa.table({"id": np.concatenate([one[linked], a]), "n": np.concatenate([found[linked], np.zeros(len(a), np.int64)]),
                         "link": np.concatenate([one[linked], b])})

    return run


def _thinned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from one end to the least it reaches: fewer, connecting the same."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v, label = where[:len(a)], where[len(a):], np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, u, label[v])
        np.minimum.at(new, v, label[u])
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Vectors with a cosine of at least ``cosine``, in double precision, are linked, and
    ``component_id`` is the smallest id that links reach. A vector that is NULL, zero, or
    holds a NULL or non-finite component is linked with nothing, nor is one of another
    length than the rest. Different vectors may share an id or have none: each has its own
    links, and ``kept`` marks one vector of each group, even where groups have the same
    ``component_id``. Rows with equal id and vector count as one and are marked alike.
    Columns other than ``vec_id`` and ``embedding`` are not used.

    The driver holds the pivots, about a sixteenth of the square root of the number of
    vectors."""
    given = vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("id"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
    given = given.withColumn("key", F.xxhash64("id", "embedding")).withColumn("vector", F.xxhash64("embedding"))
    usable = given.where(F.size("embedding") > 0).where(~F.exists("embedding", lambda v: v.isNull()))
    size = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    own = F.struct("id", "key")
    named = given.select("id", "key", F.lit(0).cast("long").alias("n_links"), own.alias("first"))
    if size is not None:
        rows = usable.where(F.size("embedding") == size["n"]).dropDuplicates(["key"])
        one = stored(rows.groupBy(F.col("vector").alias("id")).agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies")), "vectors")
        n = one.count()
        chosen = one.orderBy(F.xxhash64("id")).limit(max(1, min(math.isqrt(n) // 16, n // PART))).toArrow()
        _, pivots = _units(chosen["embedding"].combine_chunks())
        if not len(pivots):
            pivots = np.eye(1, size["n"])
        reach = math.sqrt(2 - 2 * cosine) + SLACK
        homes = stored(one.mapInArrow(_homes(pivots), "id long, copies long, home int, distance double, unit binary"), "homes")
        radius = np.full(len(pivots), -np.inf)
        for cell, far in homes.groupBy("home").agg(F.max("distance")).collect():  # a row for each pivot
            radius[cell] = far + SLACK
        there = homes.select("id", "copies", "home", "unit").mapInArrow(_visits(pivots, radius, reach), "id long, copies long, unit binary, cell int, own boolean")
        parts = lambda rows: F.ceil(rows / PART).cast("int")
        cells = stored(there.groupBy("cell").agg(parts(F.count_if("own")).alias("firsts"), parts(F.count(F.lit(1))).alias("seconds")), "cells")
        deal = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), F.col(n)).cast("int")
        every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
        meets = F.concat(
            F.when(F.col("own"), F.transform(every("seconds"), lambda k: F.struct(F.lit(True).alias("first"), deal("firsts").alias("a"), k.alias("b"))))
            .otherwise(F.array().cast("array<struct<first:boolean,a:int,b:int>>")),
            F.transform(every("firsts"), lambda k: F.struct(F.lit(False).alias("first"), k.alias("a"), deal("seconds").alias("b"))))
        found = stored(there.join(F.broadcast(cells.where("firsts > 0")), "cell").select("cell", "id", "copies", "unit", F.inline(meets))
                       .groupBy("cell", "a", "b").applyInArrow(_links(cosine), "id long, n long, link long"), "vector-links")
        partners = found.groupBy(F.col("id").alias("vector")).agg(F.sum("n").alias("n"))
        linked = (homes.select(F.col("id").alias("vector"), "copies").join(partners, "vector", "left")
                  .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
        reached = components(found.select(F.col("id").alias("a"), F.col("link").alias("b"))).withColumnRenamed("id", "vector")
        rows = stored(given.select("id", "key", "vector").join(linked, "vector", "left").join(reached, "vector", "left")
                      .select("id", "key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vector").alias("component")), "linked")
        firsts = rows.where("n_links > 0").groupBy("component").agg(F.min(own).alias("least"))
        named = (rows.join(firsts, "component", "left")
                 .select("id", "key", "n_links", F.when(F.col("n_links") > 0, F.col("least")).otherwise(own).alias("first")))
    return named.select(real_id("id").alias("vec_id"), "n_links", real_id("first.id").alias("component_id"),
                        (F.col("first") == own).alias("kept"))
