"""Mixing sources of documents to target weights, by entropy balancing.

Each document gets a rate between 0 and ``MOST`` copies. Among all rates under which
every source yields its target of words, entropy balancing takes those that stay
closest to one copy each; they are exponentially tilted by the document's size,
``MOST / (1 + exp(-tilt * size))``, with one tilt per source. Newton's method finds
the tilts on the convex dual: each step is one aggregation over all documents.
Rates then become whole copies, with the rounding error handed from each document
to the next smaller one. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from borelog.llm.tables import NO_ID, keyed, real_id, stored
from borelog.operators.ranking import global_rank

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
BLOCK = 200
STEPS = 40
CLOSE = 1e-6


def n_words(text: str) -> Column:
    """Number of runs of characters other than space, tab and line ends; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit("[^ \\t-\\r]+")), F.lit(0))


def source_targets(sizes: DataFrame, share: float = SHARE) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows: repeating weights by
    source name, NULL last, with targets held at ``MOST`` times the source's size and
    the excess shared anew by weight."""
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    ranked = global_rank(per, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("rank") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    per = stored(ranked.withColumn("weight", weight.cast("double")).drop("rank"), "sources")
    most, level = MOST * F.col("source_size"), 0.0
    total = per.agg(F.sum("source_size")).first()[0] or 0
    while True:  # the level rises as sources reach their limit, until no more do
        full = most <= F.col("weight") * level
        held, weights = per.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(~full, F.col("weight")).otherwise(0.0))).first()
        new = (share * total - (held or 0)) / weights if weights else level
        if new <= level:
            break
        level = new
    return per.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))


def tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` plus ``tilt``, from ``source, size, n`` counts of documents.

    A Newton step that leaves the interval known to hold the solution is replaced by
    its middle, so every source converges. A source whose target is all it may give
    has no finite tilt (NULL)."""
    open_ = (F.col("target") > 0) & (F.col("target") < MOST * F.col("source_size") * (1 - CLOSE))
    state = targets.withColumn("mean", F.greatest(F.col("source_size") / F.col("n"), F.lit(1.0))).select(
        "*", F.when(open_, F.lit(0.0)).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"))
    counts = counts.withColumnRenamed("n", "docs").where("size > 0")
    for _ in range(STEPS):
        x = F.col("size") / F.col("mean")
        rate = MOST / (1 + F.exp(-F.col("tilt") * x))
        sums = (state.where("tilt is not null").select(F.col("source").alias("s"), "tilt", "mean")
                .join(counts, F.col("s").eqNullSafe(F.col("source"))).groupBy("s")
                .agg(F.sum(F.col("docs") * F.col("size") * rate).alias("got"),
                     F.sum(F.col("docs") * F.col("size") * x * rate * (1 - rate / MOST)).alias("slope")))
        missing = F.col("target") - F.col("got")
        low, high = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low")), F.when(missing > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.when(F.col("slope") > 0, missing / F.col("slope"))
        done = F.abs(missing) <= CLOSE * F.col("target")
        step = F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = stored(state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").select(
            *targets.columns, "mean", F.when(F.col("tilt").isNotNull(), step).alias("tilt"), low.alias("low"), high.alias("high"),
            F.coalesce(done, F.lit(True)).alias("done")), "tilts")
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    return state


def copies(docs: Column) -> Column:
    """Copies for a block of (size, id, row, rate) structs, largest first: of the two whole
    numbers around a rate, the one that brings the words taken closer to the words due."""
    zero = F.struct(F.lit(0.0).alias("due"), F.expr("cast(array() as array<int>)").alias("taken"))

    def take(state: Column, doc: Column) -> Column:
        due = state["due"] + doc["rate"] * doc["size"]
        n = F.least(F.greatest(F.round(F.when(doc["size"] > 0, due / doc["size"]).otherwise(doc["rate"])), F.floor(doc["rate"])),
                    F.ceil(doc["rate"])).cast("int")
        return F.struct((due - n * doc["size"]).alias("due"), F.concat(state["taken"], F.array(n)).alias("taken"))

    return F.aggregate(docs, zero, take, lambda state: state["taken"])


def mix_sources(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, source_size, target, taken, copies, row``.

    Sizes are numbers of words. All sources together give ``share`` times the words of
    ``docs``, by ``WEIGHTS`` in the order of their names (NULL is a source, and the last
    one); none gives more than ``MOST`` times its words. ``taken`` is ``copies`` times
    ``size``. Empty and NULL texts have size 0 and change nothing. Reruns agree:
    ties are broken by id and by ``row``, a hash of the text. Other columns are not used."""
    sizes = stored(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(F.col("text").cast("string")).alias("row"),
                               F.col("source").cast("string").alias("source"), n_words("text").cast("long").alias("size")), "sizes")
    counts = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    solved = tilts(counts, source_targets(sizes, share)).select(
        F.col("source").alias("s"), "source_size", "target", "mean", "tilt", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    rate = F.coalesce(MOST / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))),
                      F.when(F.col("target") > 0, F.lit(float(MOST))).otherwise(F.lit(0.0)))
    blocks = (sizes.join(solved, F.col("source").eqNullSafe(F.col("s")))
              .groupBy("source", "source_size", "target", F.pmod(F.xxhash64("id", "row"), "blocks").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("size", "id", "row", rate.alias("rate"))), asc=False).alias("docs")))
    return (blocks.select("source_size", "target", F.explode(F.arrays_zip("docs", copies(F.col("docs")).alias("copies"))).alias("d"))
            .select(real_id("d.docs.id").alias("doc_id"), F.col("d.docs.size").alias("size"), "source_size", "target",
                    (F.col("d.copies") * F.col("d.docs.size")).cast("long").alias("taken"), F.col("d.copies").alias("copies"),
                    F.col("d.docs.row").alias("row")))


def mixed_documents(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """The rows and columns of ``docs``, each as often as ``mix_sources`` takes it."""
    taken = (mix_sources(docs, share).groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "row").agg(F.sum("copies").alias("copies"))
             .where("copies > 0"))
    return (keyed(docs).dropDuplicates(["id", "row"]).join(taken, ["id", "row"])
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("doc.*"))
