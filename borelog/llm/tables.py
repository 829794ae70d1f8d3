"""Intermediate tables and connected components that the operators share."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from borelog.workspace import fresh_dir

#: Stands for a NULL id in joins, and sorts before every other id as NULL does.
NO_ID = -(1 << 63)
#: Links that a task thins out at a time.
BLOCK_LINKS = 1 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that survive a lost executor. The files go
    when the session's JVM ends."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(p)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame) -> DataFrame:
    """``id``, ``row`` and ``text`` of ``documents`` rows, other columns left out.

    ``row`` is a hash of the text: with ``id`` it tells apart rows that share an id."""
    text = F.col("text").cast("string")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("row"), text.alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """``id`` and ``row`` as ``texts`` gives them, and all of the row as ``doc``."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    return whole.select(F.coalesce(F.col("doc.doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.xxhash64(F.col("doc.text").cast("string")).alias("row"), "doc")


def real_id(column: str | Column) -> Column:
    """The id as it was given: ``NO_ID`` becomes NULL again."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c != NO_ID, c)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a task, replaced in blocks of bounded size by fewer that connect the same:
    one from every id to the smallest that the block's links reach."""
    held, n = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            n += batch.num_rows
        if n and (batch is None or n >= BLOCK_LINKS):
            ends = np.concatenate([x[c].to_numpy() for c in ("a", "b") for x in held])
            nodes, where = np.unique(ends, return_inverse=True)
            a, b, root = where[:n], where[n:], np.arange(len(nodes))
            while (root[a] != root[b]).any():
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, np.concatenate([root[a], root[b]]), np.concatenate([low, low]))
                while (root[root] != root).any():
                    root = root[root]
            leaf = root != np.arange(len(nodes))
            yield pa.record_batch([pa.array(nodes[root[leaf]]), pa.array(nodes[leaf])], ["a", "b"])
            held, n = [], 0


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (columns ``a``, ``b``): the smallest
    id that its links reach.

    Tasks first thin out the links they hold. Each pass then renames every id to the one
    that comes first among itself and its neighbours, and carries the links over. Every
    other pass goes by the ids themselves, which ends what is gathered around its smallest
    id at once. The passes between go by an order drawn anew by hashing: they merge a
    constant part of what is left, whatever the shape of a component, so the passes follow
    the logarithm of its size. No component is ever held in one task."""
    thinned = lambda links: stored(links.where("a != b").select("a", "b").mapInArrow(_stars, "a long, b long"), "links")
    edges, passes = thinned(edges), []
    while not edges.isEmpty():
        draw = lambda c: F.xxhash64(c, F.lit(len(passes))) if len(passes) % 2 else F.lit(0)
        drawn = lambda c: F.struct(draw(c).alias("draw"), F.col(c).alias("id"))
        names = stored(edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(drawn("b")).alias("near"))
                       .select(F.col("a").alias("old"), F.least("near", drawn("a"))["id"].alias("new")), "names")
        edges = thinned(edges.join(names.select(F.col("old").alias("a"), F.col("new").alias("new_a")), "a")
                        .join(names.select(F.col("old").alias("b"), F.col("new").alias("new_b")), "b")
                        .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
        passes.append(names)
    if not passes:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = passes[0].select(F.col("old").alias("id"), F.col("new").alias("name"))
    for names in passes[1:]:
        labels = (labels.join(names, F.col("name") == F.col("old"), "left")
                  .select("id", F.coalesce("new", "name").alias("name")))
    if len(passes) > 1:
        labels = stored(labels, "labels")
    smallest = labels.groupBy("name").agg(F.min("id").alias("component"))
    return labels.join(smallest, "name").select("id", "component")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
