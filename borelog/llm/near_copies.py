"""Near copies among documents, by MinHash with tensored tables.

A text is the set of its word shingles. Two texts that share most shingles agree on
many minhashes, and meet in a table whose key combines several of them. Instead of
fresh minhashes for every table, a few small collections of minhashes are computed
and every pair of collections keys a table: 12 collections give 66 tables, so
36 minhashes do the work of 396. With three minhashes each, two texts at a
similarity of 0.85 meet in no table once in 4,500 cases, at 0.8 once in 400, and at
0.9 once in 100,000. Candidates are confirmed on their full shingle sets, in 64-bit
hashes. A first pass over the single collections finds the texts that can meet another at
all, usually few; only these enter the tables, and only their sets are stored.

Rows are told apart by id and text, and a hash of both names them in all steps, so texts
that share an id, or have none, are linked only if they are similar.

Texts with equal sets stand for one another throughout. Tables are first read in sorted
order by neighbours, and each text is compared with the one it meets most often, which joins
most copies to their group. Only keys that still hold texts of several groups are then read
in full: small ones pair by pair, and in crowded ones the texts outside the first group are
compared with all others of the key, in blocks that give links alone. There short outlines of
the sets are compared first, and full sets are sent only for texts whose outlines are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from borelog.llm.passages import _lists, starts
from borelog.llm.tables import components, keyed, real_id, stored, texts
from borelog.llm.words import TextBlock, blocks, mix, window_hashes

COLLECTIONS = 12
PER_COLLECTION = 3
#: Rows before it in a table's order that each row is compared with, besides the key's first.
NEIGHBOURS = 5
#: Texts of a crowded key that are compared in one step.
BLOCK_TEXTS = 128
#: Shingles that such a step holds on each side, about.
BLOCK_SHINGLES = 1 << 18
#: Keys with at most so many texts are compared pair by pair.
SMALL_KEY = 7
#: Bytes of a set's outline.
OUTLINE = 256
#: Standard deviations by which outlines may be less alike than the sets must be.
MARGIN = 4.5
#: Bits for each id in the map that keeps other texts from being shuffled, and the most in all: 8 MB.
ID_BITS = 32
MAP_BITS = 1 << 26

_rng = np.random.default_rng(20)
MULTIPLIERS = _rng.integers(0, 1 << 63, COLLECTIONS * PER_COLLECTION, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes, text after text, and where each text's begin."""
    hashes, at = block.word_hashes(), starts(block, words)
    doc, values = block.text_of(at), mix(window_hashes(hashes, words)[at], 8)
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < words))
    if len(short):
        whole = [mix(window_hashes(hashes[block.first[i]:block.first[i + 1]], int(block.n_words[i])), 9)[0] for i in short]
        doc, values = np.concatenate([doc, short]), np.concatenate([values, np.array(whole, np.uint64)])
    order = np.lexsort((values, doc))
    doc, values = doc[order], values[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    doc, values = doc[new], values[new]
    return values, np.searchsorted(doc, np.arange(len(block) + 1))


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            values, first = shingle_sets(TextBlock(batch["text"], lower=True), words)
            n = np.diff(first)
            some = np.flatnonzero(n)
            sums = [np.zeros(len(n), np.uint64) for _ in range(2)]
            keys = np.zeros((len(n), COLLECTIONS), np.uint64)
            if len(some):
                at = first[:-1][some]
                for salt, s in enumerate(sums):
                    s[some] = np.add.reduceat(mix(values, 10 + salt), at)
                for i, m in enumerate(MULTIPLIERS):
                    keys[some, i // PER_COLLECTION] = mix(
                        keys[some, i // PER_COLLECTION] + np.minimum.reduceat(values * m, at), i)
            yield pa.record_batch(
                [batch["id"], batch["row"], pa.array(n, pa.int64()), *[pa.array(s.view(np.int64)) for s in sums],
                 _lists(keys.ravel(), np.full(len(n), COLLECTIONS))], ["id", "row", "n_shingles", "hash1", "hash2", "keys"])

    return run


def outlines(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``OUTLINE`` bytes for each set: the hashes are dealt out by their leading bits,
    and each byte tells the smallest hash of its share, or is 0 where there is none. Two sets
    agree in about as many bytes, of those that either fills, as they share of their union."""
    out = np.zeros((len(first) - 1, OUTLINE), np.uint8)
    doc = np.repeat(np.arange(len(out)), np.diff(first))[::-1]
    share = (values >> np.uint64(32)) * np.uint64(OUTLINE) >> np.uint64(32)
    out[doc, share[::-1].astype(np.int64)] = (values % np.uint64(255) + np.uint64(1))[::-1]  # the smallest comes last
    return out


def _sets(words: int):
    """``text`` becomes ``outline`` and ``shingles``, its shingle set; other columns stay. Of rows
    with equal ``id``, which were delivered more than once, a task gives one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in blocks(batches):
            new = [not (i in seen or seen.add(i)) for i in batch["id"].to_pylist()]
            if not all(new):
                batch = batch.filter(pa.array(new, pa.bool_()))
            values, first = shingle_sets(TextBlock(batch["text"], lower=True), words)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))
            outline = pa.array([o.tobytes() for o in outlines(values, first)], pa.binary())
            rest = batch.drop_columns(["text"])
            yield pa.record_batch([*rest.columns, outline, sets], [*rest.schema.names, "outline", "shingles"])

    return run


def _neighbours(percent: int):
    """Pairs of nearby rows under one key, from rows in the tables' order, whose set sizes
    allow the similarity. Keeps only the last few rows of a key between batches."""
    columns = ("key", "id", "n_shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = [np.zeros(0, np.int64)] * len(columns)
        top = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([np.concatenate([t, batch[c].to_numpy()]) for t, c in zip(tail, columns)])
            key, old = rows[0], len(tail[0])
            run_start = np.ones(len(key), bool)
            run_start[1:] = key[1:] != key[:-1]
            hubs = rows[:, np.maximum.accumulate(np.where(run_start, np.arange(len(key)), 0))]
            if top is not None and key[0] == top[0]:  # this key began in an earlier batch
                hubs[:, key == key[0]] = top[:, None]
            pairs = [(hubs[:, old:], rows[:, old:])]
            for back in range(1, NEIGHBOURS + 1):
                at = np.arange(max(old, back), len(key))
                at = at[key[at] == key[at - back]]
                pairs.append((rows[:, at - back], rows[:, at]))
            (_, a, na), (_, b, nb) = (np.concatenate(x, axis=1) for x in zip(*pairs))
            fits = (a != b) & (100 * np.minimum(na, nb) >= percent * np.maximum(na, nb))
            a, b = a[fits], b[fits]
            top, tail = hubs[:, -1], list(rows[:, -NEIGHBOURS:])
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return run


def table_entries(sketches: DataFrame, *columns: str) -> DataFrame:
    """``key, next, place`` and ``columns``: each text in each table where it can meet another,
    ``next`` ordering a key's texts and ``place`` numbering the table."""
    entries = F.array(*[
        F.struct(F.xxhash64(F.lit(COLLECTIONS * i + j), F.col("keys")[i], F.col("keys")[j]).alias("key"),
                 F.col("keys")[(j + 1) % COLLECTIONS if (j + 1) % COLLECTIONS != i else (j + 2) % COLLECTIONS].alias("next"),
                 F.lit(COLLECTIONS * i + j).alias("place"))
        for i, j in combinations(range(COLLECTIONS), 2)])
    bit = lambda place: F.expr(f"shiftright(shared, {place})")
    return (sketches.select(*columns, "shared", F.explode(entries).alias("e")).select("e.*", "shared", *columns)
            .where(bit(f"place div {COLLECTIONS}").bitwiseAND(bit(f"place % {COLLECTIONS}")).bitwiseAND(F.lit(1)) == 1)
            .drop("shared"))


def meeting(groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` that can meet another in a table, and ``shared``, whose bits say
    which of their keys other rows have too. The tables need these alone."""
    single = groups.select("id", F.posexplode("keys").alias("place", "key"))
    common = single.groupBy("place", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("place", "key")
    bits = (single.join(common, ["place", "key"], "left_semi").groupBy("id")
            .agg(F.sum(F.expr("shiftleft(1, place)")).cast("int").alias("shared")).where(F.bit_count("shared") > 1))
    return groups.join(bits, "id")


def candidate_pairs(known: DataFrame, percent: int) -> DataFrame:
    """``a, b, tables``: pairs that are near each other in a table, and in how many."""
    order = ["key", "next", "id"]
    return (table_entries(known, "id", "n_shingles").drop("place")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("key", "id", "n_shingles").mapInArrow(_neighbours(percent), "a long, b long")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("tables")))


def _alike(percent: int):
    """``key, place, id`` of texts that may be similar to one of another component, by their
    outlines, in the first table that both share; from pairs of blocks of one key. A task
    gets the pairs of a key one after another, and names each of its texts once."""
    p = percent / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, named = None, np.zeros(0, np.int64)
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                key, place = batch["key"][i].as_py(), batch["place"][i].as_py()
                (a, part, keys, lines), (b, other, other_keys, other_lines) = (
                    (t.field("id").to_numpy(), t.field("component").to_numpy(),
                     t.field("keys").flatten().to_numpy().reshape(len(t), COLLECTIONS),
                     np.frombuffer(b"".join(t.field("outline").to_pylist()), np.uint8).reshape(len(t), OUTLINE))
                    for t in (batch[side][i].values for side in ("outside", "members")))
                same = keys[:, None] == other_keys
                one, two = divmod(place, COLLECTIONS)
                due = (part[:, None] != other) & same[:, :, one] & same[:, :, two] & (same[:, :, :two].sum(axis=2) == 1)
                x, y = np.nonzero(due)
                u, v = lines[x], other_lines[y]
                filled = np.count_nonzero(u | v, axis=1)
                agree = np.count_nonzero((u == v) & (u > 0), axis=1)
                near = agree >= p * filled - MARGIN * np.sqrt(p * (1 - p) * filled)
                if of != (key, place):
                    of, named = (key, place), named[:0]
                ids = np.setdiff1d(np.concatenate([a[x[near]], b[y[near]]]), named)
                if len(ids):
                    named = np.concatenate([named, ids])
                    found.append((np.full(len(ids), key), np.full(len(ids), place, np.int32), ids))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "place", "id"])

    return run


def _crowded(percent: int):
    """Links between components, from pairs of blocks of one key. A pair of texts is compared
    only in the first table that both share, and only while the links that the task has found
    leave their components apart. So a task gives fewer links than it meets components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}  # components that became part of a smaller one

        def smallest(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        for batch in batches:
            for i in range(batch.num_rows):
                place = batch["place"][i].as_py()
                one, two = batch["outside"][i].values, batch["members"][i].values
                (part, keys, sets), (other, other_keys, other_sets) = (
                    (b.field("component").to_pylist(), np.stack(b.field("keys").to_numpy(zero_copy_only=False)),
                     b.field("shingles").to_numpy(zero_copy_only=False)) for b in (one, two))
                size, other = np.array([len(v) for v in other_sets]), np.array([smallest(c) for c in other])
                links = []
                for c, k, v in zip(part, keys, sets):
                    c = smallest(c)
                    due = (other != c) & (100 * np.minimum(size, len(v)) >= percent * np.maximum(size, len(v)))
                    if not due.any():
                        continue
                    same = other_keys == k
                    first = same.argmax(axis=1)
                    same[np.arange(len(same)), first] = False
                    at = np.flatnonzero(due & same.any(axis=1) & (COLLECTIONS * first + same.argmax(axis=1) == place))
                    if len(at):
                        begin = np.concatenate([[0], np.cumsum(size[at])[:-1]])
                        common = np.add.reduceat(np.isin(np.concatenate(other_sets[at]), v), begin, dtype=np.int64)
                        near = {c, *other[at[100 * common >= percent * (size[at] + len(v) - common)]].tolist()}
                        least = min(near)
                        for o in near - {least}:
                            joined[o] = least
                            other[other == o] = least
                            links.append((least, o))
                if links:
                    yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    return run


def likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``ids``, and few others, without a shuffle of ``docs``.

    ``ids`` are hashes. Each sets a bit of a map of bounded size, which all tasks get. Beyond
    that size more of the others stay, but none of the rows asked for is ever lost."""
    bits = min(MAP_BITS, ID_BITS * max(1, ids.count()))
    bit = F.pmod("id", F.lit(bits)) + 1
    part, place = F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("place")
    parts = ids.select(part, place).repartition("part").groupBy("part").agg(F.bitmap_construct_agg("place").alias("map"))
    is_set = F.expr("getbit(cast(conv(hex(substring(map, cast(place div 8 as int) + 1, 1)), 16, 10) as int), cast(place % 8 as int)) = 1")
    return docs.select("*", part, place).join(F.broadcast(parts), "part").where(is_set).select(*docs.columns)


def full_sets(docs: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """``rows``, one for each ``id``, and ``shingles``, the shingle set of the text it names."""
    named = rows.join(likely(texts(docs).select(F.xxhash64("id", "row").alias("id"), "text"), rows.select("id")), "id")
    kept = T.StructType([f for f in named.schema if f.name != "text"])
    return named.mapInArrow(_sets(words), kept.add("outline", T.BinaryType()).add("shingles", T.ArrayType(T.LongType())))


def mixed_keys(known: DataFrame) -> DataFrame:
    """``key, place, n, volume, main``: table keys with texts of several components, how many
    texts and shingles they have, and their first component."""
    return stored(table_entries(known, "component", "n_shingles").groupBy("key", "place")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("volume"),
                       F.min("component").alias("main"), F.max("component").alias("last"))
                  .where("main != last").drop("last"), "mixed")


def small_key_pairs(known: DataFrame, mixed: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all pairs between components in keys of at most ``SMALL_KEY`` texts."""
    few = mixed.where(F.col("n") <= SMALL_KEY).select("key", "place")
    rows = (table_entries(known, "id", "n_shingles", "component").join(few, ["key", "place"])
            .groupBy("key", "place").agg(F.collect_list(F.struct("id", "n_shingles", "component")).alias("texts")))
    fits = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    return (rows.select("texts", F.explode("texts").alias("x")).select("x", F.explode("texts").alias("y"))
            .where((F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & fits)
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def crowded_links(known: DataFrame, mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: components of ``known`` with similar texts that met only in keys of more than
    ``SMALL_KEY`` texts."""
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("volume") / BLOCK_SHINGLES))
    crowded = mixed.where(F.col("n") > SMALL_KEY).select("key", "place", "main", parts.alias("parts"))

    def block_pairs(entries: DataFrame, column: str) -> DataFrame:
        """The texts of each key outside its first component and all of them, block by block."""
        members = (entries.join(crowded, ["key", "place"])
                   .select("key", "place", "id", "main", F.pmod(F.xxhash64("id"), "parts").alias("block"))
                   .join(known.select("id", "component", "keys").join(sets.select("id", column), "id"), "id"))
        texts_of = lambda rows, name: rows.groupBy("key", "place", "block").agg(
            F.collect_list(F.struct("id", "component", "keys", column)).alias(name)).drop("block")
        return texts_of(members.where("component != main"), "outside").join(texts_of(members, "members"), ["key", "place"])

    alike = stored(block_pairs(table_entries(known, "id").drop("next"), "outline")
                   .mapInArrow(_alike(percent), "key long, place int, id long").distinct(), "alike")
    return (block_pairs(alike, "shingles").select("place", "outside", "members")
            .mapInArrow(_crowded(percent), "a long, b long").distinct())


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``b``, ``set_a`` and more columns) whose full sets are similar enough,
    without ``set_a``."""
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(two, "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common")))
            .select(*[c for c in pairs.columns if c != "set_a"]))


def joined_up(known: DataFrame, links: DataFrame) -> DataFrame:
    """``known`` with each ``component`` renamed to the smallest that ``links`` between
    components reach."""
    further = components(links).select(F.col("id").alias("component"), F.col("component").alias("further"))
    return stored(known.join(further, "component", "left").withColumn("component", F.coalesce("further", "component"))
                  .select(*known.columns), "labelled")


def linked(known: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``known`` after joining the components of those ``pairs`` that are similar."""
    part = lambda c: known.select(F.col("id").alias(c), F.col("component").alias(f"in_{c}"))
    near = confirmed(pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a"), sets, percent)
    return joined_up(known, near.join(part("a"), "a").join(part("b"), "b").select(F.col("in_a").alias("a"), F.col("in_b").alias("b")))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, row, n_shingles, first`` for each row of ``docs``: ``first`` is the ``id`` and
    ``row`` that come first among its near copies."""
    sketches = stored(texts(docs).mapInArrow(
        _sketches(words), "id long, row long, n_shingles long, hash1 long, hash2 long, keys array<long>"), "minhashes")
    same = ["hash1", "hash2", "n_shingles"]
    groups = stored(sketches.where("n_shingles > 0").groupBy(*same)
                    .agg(F.min(F.struct("id", "row")).alias("first"), F.first("keys").alias("keys"))
                    .select(*same, "first", "keys", F.xxhash64("first.id", "first.row").alias("id")), "distinct")
    known = stored(meeting(groups).withColumn("component", F.col("id")), "meeting")

    sets = stored(full_sets(docs, known.select("id"), words), "sets")

    # First each text with the one it meets most often, then what is left, key by key.
    ends = candidate_pairs(known, percent).select(
        "tables", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    best = ends.groupBy(F.col("p.a").alias("a")).agg(F.max_by("p.b", F.struct("tables", -F.col("p.b"))).alias("b"))
    known = linked(known, best, sets, percent)
    mixed = mixed_keys(known)
    known = linked(known, small_key_pairs(known, mixed, percent), sets, percent)
    known = joined_up(known, crowded_links(known, mixed, sets, percent))
    labels = (groups.join(known.select("id", "component"), "id", "left")
              .select(*same, "first", F.coalesce("component", "id").alias("component")))

    # Every row takes the first row of its shingle set's component; one without words stands alone.
    firsts = labels.groupBy("component").agg(F.min("first").alias("ahead"))
    ahead = labels.join(firsts, "component").select(*same, "ahead")
    return (sketches.select("id", "row", *same).join(ahead, same, "left")
            .select("id", "row", "n_shingles", F.coalesce("ahead", F.struct("id", "row")).alias("first")))


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Texts whose sets of ``words``-word shingles (A-Z lower-cased) have at least
    ``percent`` per cent of their union in common are linked, and ``component_id`` is
    the smallest id that links reach. A text with fewer words is one shingle as a
    whole. NULL texts and texts without words are linked with nothing. A NULL id comes
    before all others, and its ``component_id`` is NULL. Different texts may share an id
    or have none: they are linked only if they are similar, and ``kept`` marks one text of
    each group, even where groups have the same ``component_id``. Rows with equal id and
    text are marked alike. Other columns are not used."""
    return _grouped(docs, words, percent).select(
        real_id("id").alias("doc_id"), "n_shingles", real_id("first.id").alias("component_id"),
        (F.col("first") == F.struct("id", "row")).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows and columns of ``docs`` with one document left of each group of near copies,
    the one with the smallest id. Rows with equal id and text count as one."""
    kept = _grouped(docs, words, percent).where(F.col("first") == F.struct("id", "row")).select("id", "row").distinct()
    return keyed(docs).join(kept, ["id", "row"]).dropDuplicates(["id", "row"]).select("doc.*")
