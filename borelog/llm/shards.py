"""Documents dealt to shards by a hierarchical weighted hash tree.

A tree of regions, racks and shards is descended from the top. At each level every
child draws an exponential number from a hash of the document's id and the child's
name, at a rate given by the weight below that child, and the smallest draw wins. A
draw depends on its own child alone, so when weights change, documents move only into
or out of the subtrees whose weights changed. A shard that is added as a region of its
own takes documents into itself, and no other document moves. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from borelog.llm.tables import NO_ID, real_id, stored

#: Weights of shards, by rack and region.
Tree = list[list[list[float]]]
#: Rows of one stored file that are numbered together.
BLOCK = 1 << 16


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Equal shards: ``regions`` of ``racks`` of ``shards`` each."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, the last, in a region of its own: documents move only into it."""
    return [*tree, [[weight]]]


def _weight(node) -> float:
    return float(sum(map(_weight, node))) if isinstance(node, list) else float(node)


def _children(tree: Tree) -> tuple[list[list[tuple[str, float, int]]], int]:
    """For each node its children as (name, weight, node), and the root. The shards are the
    first nodes, numbered in the order of ``tree``; each has only itself below it."""
    shards = [(r, k, s) for r, racks in enumerate(tree) for k, rack in enumerate(racks) for s in range(len(rack))]
    below = [[(f"{r}/{k}/{s}", 1.0, i)] for i, (r, k, s) in enumerate(shards)]
    number = {place: i for i, place in enumerate(shards)}

    def add(children) -> int:
        below.append([c for c in children if c[1] > 0])
        return len(below) - 1

    regions = [(f"{r}", _weight(racks), add([(f"{r}/{k}", _weight(rack), add([(f"{r}/{k}/{s}", w, number[r, k, s]) for s, w in enumerate(rack)]))
                                             for k, rack in enumerate(racks)])) for r, racks in enumerate(tree)]
    return below, add(regions)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard (numbered from 0 in the order of ``tree``) that ``key`` falls to.
    A shard, rack or region of weight 0 gets nothing."""
    below, root = _children(tree)
    if not below[root]:
        raise ValueError("no shard has a weight above 0")
    table = F.array(*[F.array(*[F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight"), F.lit(node).alias("node"))
                                for name, weight, node in children or [("", 1.0, -1)]]) for children in below])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit(root)
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.get(table, node), draw))["node"]
    return node


def numbered(rows: DataFrame, group: str, number: str) -> DataFrame:
    """``rows``, written once, with gapless numbers from 0 within each ``group``, in file order.

    Rows are counted by group in blocks of the stored files, and numbered within a block:
    no task holds a whole group."""
    place = {"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    at = stored(rows, "placed").select("*", *[c.alias(n) for n, c in place.items()]).withColumn("_block", F.floor(F.col("_row") / BLOCK))
    counts = at.groupBy(group, "_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_file", "_block").orderBy("_row"))
    return (at.join(offsets, [group, "_file", "_block"]).withColumn(number, F.col("_before") + inside - 1)
            .select(*rows.columns, number))


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    The id alone decides the shard under ``tree``, and under ``grown`` (``law`` is ``key``).
    ``slot`` numbers the rows of a shard from 0 without gaps. ``size`` is the text's UTF-8
    bytes plus 1. A NULL text counts as an empty one; rows that share an id, or have none,
    share a shard and have slots of their own. Other columns of ``docs`` are not used."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    placed = docs.select(key.alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = placed.select("*", shard_of(F.col("id"), tree).alias("shard"), shard_of(F.col("id"), grown).alias("grown_shard"))
    return numbered(placed, "shard", "slot").select(
        real_id("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
