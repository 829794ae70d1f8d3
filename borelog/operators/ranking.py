"""Order-dependent building blocks that stay distributed.

``global_rank`` numbers rows 1..n over a total order without a window over one
partition: the range-partitioned sort already places rows in order across
partitions, ``monotonically_increasing_id`` gives each row its position inside
its partition, and a table of per-partition counts (one row per partition,
so its broadcast size is bounded by the partition count) turns that into a
global position. The sorted rows are checkpointed once, so the counts and the
rows see the very same partitions (a recomputed shuffle may be split or
coalesced differently by adaptive execution).

``prior_max`` is a segmented prefix maximum: for each row, the maximum of a
value over earlier rows of its group. Groups are cut into blocks of the order
key; a small per-block table carries each block's predecessors' maximum, and a
window runs only inside one block, so a group holding a third of all rows is
still spread over many tasks.
"""

from pyspark.sql import DataFrame, Window, functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id: partition index << 33 | row index


def global_rank(df: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """All rows plus a consecutive 1-based ``rank_col`` following ``order``.

    Rows that tie on the whole order get distinct ranks in an arbitrary order."""
    s = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    pid = F.shiftrightunsigned(F.col("_mid"), _PARTITION_SHIFT)
    counts = s.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    return (
        s.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(rank_col, F.col("_off") + local + F.lit(1))
        .drop("_mid", "_pid", "_off")
    )


def prior_max(df: DataFrame, by, order: str, value: str, out: str = "prior_max",
              block_size: int = 1 << 20, distinct: bool = False) -> DataFrame:
    """All rows plus ``out``: the maximum of ``value`` over rows of the same
    ``by`` group with a smaller ``order`` (NULL when there are none).

    ``order`` must be integral and, within a group, unique — or rows sharing
    it must be identical copies and ``distinct`` set, which keeps one of them.
    Rows are partitioned once by (group, block); the copy removal and the
    in-block window both reuse that partitioning. Block maxima come from the
    rows as given, since copies never change a maximum."""
    by = list(by)
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    blocks = d.groupBy(*by, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*by, "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    rows = d.repartition(*by, "_blk")
    if distinct:
        rows = rows.dropDuplicates([*by, "_blk", order])
    inside = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(carry, [*by, "_blk"], "left")
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(inside)))
        .drop("_blk", "_carry")
    )


def group_quantiles(df: DataFrame, keys, value: str, probs) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` group by linear interpolation at
    position ``(n-1)p``, as ``keys..., q0, q1, ...`` (NULL values skipped; a
    group without values gets no row).

    No group is ever gathered in one task: the values are range-sorted (a
    large group spreads over many partitions, ties split by a row id),
    checkpointed, and each value's rank in its group is its partition-local
    position plus the counts of its group in earlier partitions (a table of
    one row per partition and group). Only the rows at the two ranks around
    each target position are kept and combined."""
    keys = list(keys)
    rows = (df.where(F.col(value).isNotNull())
            .select(*keys, F.col(value).alias("_v"), F.monotonically_increasing_id().alias("_tie")))
    s = (rows.orderBy(*keys, "_v", "_tie")
         .withColumn("_mid", F.monotonically_increasing_id())
         .drop("_tie").checkpoint())
    pid = F.shiftrightunsigned(F.col("_mid"), _PARTITION_SHIFT)
    blocks = s.groupBy(pid.alias("_pid"), *keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_pid", *keys, "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
    )
    ranked = s.withColumn("_pid", pid).join(blocks, ["_pid", *keys]).withColumn(
        "_rank", F.col("_off") + F.col("_mid") - F.col("_first"))
    pos = [(F.col("_n") - 1) * F.lit(float(p)) for p in probs]
    wanted = F.lit(False)
    for x in pos:
        wanted = wanted | (F.col("_rank") == F.floor(x)) | (F.col("_rank") == F.ceil(x))
    picked = ranked.where(wanted)
    aggs = []
    for i, x in enumerate(pos):
        lo = F.max(F.when(F.col("_rank") == F.floor(x), F.col("_v")))
        hi = F.max(F.when(F.col("_rank") == F.ceil(x), F.col("_v")))
        frac = F.max(x - F.floor(x))
        aggs.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac).alias(f"q{i}"))
    return picked.groupBy(*keys).agg(*aggs)


def with_next(df: DataFrame, by, value: str, out: str, width: float) -> DataFrame:
    """Distinct ``by, value`` rows plus ``out``, the next larger value of the group (NULL for
    the largest).

    Groups are cut into blocks of ``width``; a table of each block's smallest value carries
    the order over to the next block, so no window spans a whole group."""
    by = list(by)
    rows = df.select(*by, value, F.floor(F.col(value) / F.lit(width)).alias("_blk")).distinct()
    later = F.lead("_min").over(Window.partitionBy(*by).orderBy("_blk"))
    blocks = rows.groupBy(*by, "_blk").agg(F.min(value).alias("_min")).select(*by, "_blk", later.alias("_later"))
    inside = F.lead(value).over(Window.partitionBy(*by, "_blk").orderBy(value))
    return rows.join(blocks, [*by, "_blk"]).select(*by, value, F.coalesce(inside, "_later").alias(out))
