"""Packing documents into training sequences of a fixed number of tokens.

Documents become pieces of at most one sequence; pieces are dealt at random into
shards of bounded size, and each shard is packed by a grouping genetic algorithm.
An individual is a whole packing. Crossover injects well-filled sequences of one
parent into the other, takes out the sequences that now hold a piece twice, and
puts the displaced pieces back by best fit. Every shard evolves on several
islands, which are separate Spark groups; between epochs each island's best
packing migrates to the next one.
"""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse, islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from borelog.llm.tables import real_id, stored, texts
from borelog.llm.token_counts import SPACE, byte_alphabet
from borelog.llm.words import blocks

WORD = re.compile(f"[^{SPACE}]+")
#: ``str.split`` cuts at these control characters, the tokenizer doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: Pre-tokens of words joined by blanks, and these blanks.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+| ")
#: The same for lower-case ASCII text, which takes half the time.
ASCII_PRE_TOKEN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9 ]+| ")

#: Stands for the end of a word; words that hold it are left to the tokenizer.
END = "\0"
#: Stands between the ids of words; no id has such bytes.
GAP = b"\xff" * 4

SHARD_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
#: Words whose ids a task keeps at hand, and how many stay when they become more. The first
#: ones stay, as frequent words are met early.
REMEMBERED = 250_000
FREQUENT = 100_000


def word_merges(path: str) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The merges of a BPE file that marks the ends of words, as an encoder of pre-tokens
    that are each followed by ``END``, and for each rank that it gives the token id and
    whether it ends a pre-token.

    ``END`` first joins the byte before it, as the mark does; then merges go by their order."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    alphabet, mark = byte_alphabet(), model["end_of_word_suffix"]
    spell = lambda entry: bytes(alphabet[c] for c in entry.removesuffix(mark)) + END.encode() * entry.endswith(mark)
    entries = [*(c + mark for c in alphabet), *("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]), *alphabet]
    ranks: dict[bytes, int] = {}
    ids = []
    for entry in entries:
        if ranks.setdefault(spell(entry), len(ids)) == len(ids):
            ids.append(model["vocab"][entry])
    encoding = tiktoken.Encoding("words", pat_str=f"[^{END}]*{END}", mergeable_ranks=ranks, special_tokens={})
    return encoding, np.array(ids, "<u4"), np.array([entry.endswith(END.encode()) for entry in ranks])


class WordIds:
    """Token ids, as little-endian 32-bit bytes, by a tokenizer that drops white space
    and marks the last token of every word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        encoding, self.ids, self.last = word_merges(path)
        self.merge = encoding.encode_ordinary
        self.known: dict[str, bytes] = {}
        self.tokens: dict[str, bytes] = {" ": GAP}

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` not met before."""
        if len(self.tokens) > REMEMBERED:
            self.tokens = dict(islice(self.tokens.items(), FREQUENT))
        joined = " ".join(words)
        if any(s in joined for s in (END, *self.special)):
            for w in words:
                if any(s in w for s in (END, *self.special)):
                    self.known[w] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
            words = [w for w in words if w not in self.known]
        plain, others = list(filter(str.isascii, words)), list(filterfalse(str.isascii, words))
        if plain:  # these are only lower-cased
            self.remember(plain, ASCII_PRE_TOKEN.findall(" ".join(plain).lower()))
        if others:
            self.remember(others, PRE_TOKEN.findall(self.tokenizer.normalizer.normalize_str(" ".join(others))))

    def remember(self, words: list[str], cut: list[str]) -> None:
        """Keep the ids of ``words``, whose pre-tokens ``cut`` holds with a blank between words.
        New pre-tokens are encoded once, all in one call."""
        new = list(set(cut) - self.tokens.keys())
        if new:
            ranks = np.array(self.merge(END.join(new) + END))
            data, ends = self.ids[ranks].tobytes(), (4 * np.flatnonzero(self.last[ranks]) + 4).tolist()
            self.tokens.update(zip(new, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        self.known.update(zip(words, b"".join(map(self.tokens.__getitem__, cut)).split(GAP), strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        cut = [(t or "").split() if t is None or not any(c in t for c in NOT_SPACE) else WORD.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), FREQUENT))
        new: set[str] = set()
        for words in cut:
            new.update(filterfalse(self.known.__contains__, words))
        if new:
            self.learn(list(new))
        for words in cut:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``id, piece, start, length, ids_crc32``: each text's ids and ``end_id``, cut into
    pieces of ``capacity`` ids where they are more. A NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, last = _word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in blocks(batches):
            rows = []
            for doc, data in zip(batch["id"].to_pylist(), ids.encode(batch["text"].to_pylist())):
                data += last
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                  ["id", "piece", "start", "length", "ids_crc32"])

    return texts(docs).mapInArrow(run, "id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """``bins`` with ``items`` added, longest first, each where it leaves the least room."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for b, members in enumerate(bins):
        left = capacity - sum(lengths[i] for i in members)
        room[left].append(b)
        mask |= 1 << left
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        fits = mask >> lengths[i]
        if fits:
            left = lengths[i] + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        left -= lengths[i]
        room[left].append(b)
        mask |= 1 << left
    return bins


def fitness(lengths: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer sequences first, then room gathered in few of them; smaller is better."""
    return len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def cross(lengths: list[int], one: list[list[int]], other: list[list[int]], capacity: int,
          rng: random.Random) -> list[list[int]]:
    """``one`` with the best-filled sequences of ``other`` injected whole."""
    filled = sorted(other, key=lambda b: (-sum(lengths[i] for i in b), rng.random()))
    injected = [b for b in filled[:len(filled) // 2 + 1] if rng.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept = [b for b in one if taken.isdisjoint(b)]
    worst = sorted(range(len(kept)), key=lambda b: sum(lengths[i] for i in kept[b]))[:1 + len(kept) // 50]
    for b in sorted(worst, reverse=True):
        kept.pop(b)
    placed = taken.union(*kept)
    rest = [i for i in range(len(lengths)) if i not in placed]
    return best_fit(lengths, rest, [list(b) for b in injected + kept], capacity)


def evolve(lengths: list[int], parents: list[list[list[int]]], capacity: int, generations: int,
           seed: int) -> list[list[int]]:
    """The best packing found from ``parents``; ends early at the fewest sequences possible."""
    rng, least = random.Random(seed), -(-sum(lengths) // capacity)
    people = [(fitness(lengths, p), p) for p in parents]
    people.append((lambda p: (fitness(lengths, p), p))(best_fit(lengths, list(range(len(lengths))), [], capacity)))
    while min(people, key=lambda x: x[0])[0][0] > least and len(people) < POPULATION:
        large = [i for i in range(len(lengths)) if rng.random() < 0.5]
        start = best_fit(lengths, large, [], capacity)
        chosen = set(large)
        p = best_fit(lengths, [i for i in range(len(lengths)) if i not in chosen], start, capacity)
        people.append((fitness(lengths, p), p))
    for _ in range(generations):
        people.sort(key=lambda x: x[0])
        if people[0][0][0] <= least:
            break
        one, other = rng.sample(people, 2)
        child = cross(lengths, one[1], other[1], capacity, rng)
        people[-1] = min(people[-1], (fitness(lengths, child), child), key=lambda x: x[0])
    return min(people, key=lambda x: x[0])[1]


def _packed(capacity: int, generations: int):
    """Evolves the pieces of one shard on one island, from the packings they carry."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("item") if table["item"].null_count == 0 else table.sort_by(
            [(c, "ascending") for c in ("id", "piece", "length", "ids_crc32")])
        lengths = table["length"].to_pylist()
        parents = []
        for name in ("bin", "guest"):
            if table[name].null_count == 0:
                bins: dict[int, list[int]] = {}
                for i, b in enumerate(table[name].to_pylist()):
                    bins.setdefault(b, []).append(i)
                parents.append(list(bins.values()))
        shard, island = table["shard"][0].as_py(), table["island"][0].as_py()
        best = evolve(lengths, parents, capacity, generations, seed=shard * 1009 + island)
        where, offset = [0] * len(lengths), [0] * len(lengths)
        for b, members in enumerate(best):
            at = 0
            for i in members:
                where[i], offset[i] = b, at
                at += lengths[i]
        new = {"item": pa.array(range(len(lengths)), pa.int64()), "bin": pa.array(where, pa.int64()),
               "offset": pa.array(offset, pa.int64()), "bins": pa.array([len(best)] * len(lengths), pa.int64())}
        return pa.table({c: new.get(c, table[c]) for c in table.column_names if c != "guest"})

    return run


def pack(pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES, islands: int = ISLANDS,
         epochs: int = EPOCHS, generations: int = GENERATIONS) -> DataFrame:
    """``pieces`` (as ``token_pieces`` gives them) plus ``sequence_id`` and ``offset``.

    Every piece lies in exactly one sequence, sequences hold at most ``capacity``
    tokens without gaps. A shard leaves at most one sequence partly empty beyond
    what its lengths force, so larger shards waste less and take longer."""
    pieces = stored(pieces, "pieces")
    shards = max(1, -(-pieces.count() // shard_pieces))
    none = F.lit(None).cast("long")
    state = pieces.select(
        "*", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(islands - 1).cast("long"))).alias("island"),
        none.alias("item"), none.alias("bin"), none.alias("offset"), none.alias("bins"))
    schema = state.schema
    state = state.withColumn("guest", none)
    for epoch in range(epochs):
        if epoch:
            elite = state.select("shard", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "item",
                                 F.col("bin").alias("guest"))
            state = state.join(elite, ["shard", "island", "item"]).select(*schema.names, "guest")
        state = stored(state.groupBy("shard", "island").applyInArrow(_packed(capacity, generations), schema), "packed")
    best = state.groupBy("shard").agg(F.min(F.struct("bins", "island"))["island"].alias("island"))
    return state.join(best, ["shard", "island"]).select(
        "id", "piece", "start", "length", "ids_crc32",
        (F.col("shard") * F.lit(1 << 32) + F.col("bin")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """One row per piece of every document: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.

    A NULL or empty text is one piece holding the end id alone. Repeated rows are
    packed as often as they occur. Columns other than ``doc_id`` and ``text`` are
    not used; an empty table gives no rows."""
    packed = pack(token_pieces(docs, tokenizer, capacity), capacity)
    return packed.select(real_id("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
