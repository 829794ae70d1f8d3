"""Alignment of two tokenizers over the same texts, by byte offsets.

Both tokenizers cut a text into tokens that cover all its bytes. The ends of their
tokens are intersected by galloping: every end of the shorter list looks for its place
in the longer one, first in steps that double, then by binary search between the last
two. Ends that both lists hold cut the tokens into groups, and the places of successive
ends give the range of tokens that each one overlaps.

How often two ids are linked is counted over all documents. Tasks number the id pairs
of a block of documents and count each pair once per block, so only those counts travel;
the totals come back to the block, whose documents kept their links as pair numbers.

Texts are cut before blanks that follow a word, where neither tokenizer ever joins
(``TokenTable`` checks the vocabulary), and each distinct piece is encoded once per task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from borelog.llm.tables import real_id, stored, texts
from borelog.llm.token_counts import PRE_TOKEN, byte_alphabet
from borelog.llm.words import blocks

#: Distinct pieces whose tokens a task keeps at hand.
REMEMBERED = 200_000
#: Links of a document are kept as numbers of this width.
LINK = np.dtype("<u4")

PLACED = "id long, block long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, number int, pair long, docs long"
ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def gallop(targets: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``targets``, how many of ``ends`` are smaller, searching from ``start``.
    ``ends`` rises strictly and reaches as far as ``targets``."""
    low, high = np.full(len(targets), -1), np.full(len(targets), len(ends) - 1)  # ends[low] < target <= ends[high]
    behind = ends[start] < targets
    for side, step in ((np.flatnonzero(behind), 1), (np.flatnonzero(~behind), -1)):
        at = start[side]
        while len(side):
            below = ends[at] < targets[side]
            low[side[below]], high[side[~below]] = at[below], at[~below]
            more = (below if step > 0 else ~below) & (at != (len(ends) - 1 if step > 0 else 0))
            side, at = side[more], np.clip(at[more] + step, 0, len(ends) - 1)
            step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < targets[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def slices(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indices ``start[i] .. start[i] + length[i] - 1``, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def overlaps(a_end: np.ndarray, b_end: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens ending at ``a_end`` and ``b_end`` that share bytes, as two arrays of token
    numbers, and the ends that both have. ``n_a`` and ``n_b`` are the tokens of each text."""
    swapped = len(a_end) > len(b_end)
    short, long = (b_end, a_end) if swapped else (a_end, b_end)
    n_short, n_long = (n_b, n_a) if swapped else (n_a, n_b)
    # an end's search starts at the same share of its text's other list
    before_short, before_long = np.cumsum(n_short) - n_short, np.cumsum(n_long) - n_long
    own = np.arange(len(short)) - np.repeat(before_short, n_short)
    start = np.repeat(before_long, n_short) + (own * np.repeat(n_long / np.maximum(n_short, 1), n_short)).astype(np.int64)
    last = gallop(short, long, start)
    common = long[last] == short
    first = np.append(0, (last + common)[:-1])
    n = last - first + 1
    pair = np.repeat(np.arange(len(short)), n), slices(first, n)
    return *(pair[::-1] if swapped else pair), short[common]


class Encoded:
    """The tokens of numbered pieces under one tokenizer, one after the other."""

    def __init__(self, table: list[bytes]):
        self.table, self.size = table, np.array([len(x) for x in table])
        self.clear()

    def clear(self) -> None:
        self.ids, self.start, self.n = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, tokens: list[list[int]], units: list[bytes]) -> np.ndarray:
        """Number the pieces ``units``; returns which of them their ``tokens`` give back."""
        flat, n = list(chain.from_iterable(tokens)), np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(n) - n)
        self.ids, self.n = np.append(self.ids, np.array(flat, np.int32)), np.append(self.n, n)
        text, end = b"".join([self.table[i] for i in flat]), np.append(0, np.cumsum(self.size[flat]))[np.append(0, np.cumsum(n))].tolist()
        return np.array([text[i:j] == unit for i, j, unit in zip(end, end[1:], units)], bool)

    def tokens(self, pieces: np.ndarray) -> np.ndarray:
        return self.ids[slices(self.start[pieces], self.n[pieces])].astype(np.int64)


class TokenTable:
    """Tokens of text pieces under two tokenizers.

    ``byte_level`` is the path of a byte-level BPE file whose ids rise in the order of its
    merges, ``pieces`` that of a BPE model that marks blanks, adds one in front and falls
    back to bytes."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as f:
            file = json.load(f)
        alphabet, special = byte_alphabet(), {t["content"] for t in file["added_tokens"]}
        vocabulary = {e: i for e, i in file["model"]["vocab"].items() if e not in special}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{byte_level} numbers its tokens in another order than it merges them")
        ranks = {bytes(alphabet[c] for c in entry): i for entry, i in vocabulary.items()}
        self.encode_a = tiktoken.Encoding("byte_level", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{pieces} has pieces that reach over a blank")
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            a_bytes[i] = entry
        self.a = Encoded(a_bytes)
        self.b = Encoded([bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)])
        self.known: dict[str, int] = {}
        self.exact = np.zeros(0, bool)
        self.digits = Digits(max(len(a_bytes), len(names)))

    def numbers(self, units: list[str]) -> np.ndarray:
        """The number of every unit, all of which start with a blank. ``exact`` says for a
        number whether both tokenizers give back the unit's bytes."""
        if len(self.known) > REMEMBERED:
            self.known, self.exact = {}, np.zeros(0, bool)
            self.a.clear()
            self.b.clear()
        if new := [u for u in units if u not in self.known]:
            raw, n = [u.encode() for u in new], len(self.known)
            self.known.update(zip(new, range(n, n + len(new))))
            self.exact = np.append(self.exact, self.a.add([self.encode_a(u) for u in new], raw)
                                   & self.b.add(self.model.encode([u[1:] for u in new], num_threads=1), raw))
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))


@lru_cache(maxsize=1)
def _table(byte_level: str, pieces: str) -> TokenTable:
    return TokenTable(byte_level, pieces)


def units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Every text with a blank in front, cut before each blank that follows a word, and the
    first unit of each text (one entry more than there are texts).

    Next to white space or characters that end like it in UTF-8 no cut is made, nor before
    a blank that ends a text."""
    wide = lambda x: pa.scalar(x, pa.large_string())
    spaced = pc.binary_join_element_wise(wide(""), pc.fill_null(texts, "").cast(pa.large_string()), wide(" "))
    _, offsets, data = spaced.buffers()
    offsets = np.frombuffer(offsets, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    raw = np.frombuffer(data, np.uint8)
    blank = np.flatnonzero(raw[offsets[0]:offsets[-1]] == 0x20) + offsets[0]
    last, before = raw[np.maximum(blank - 1, 0)], raw[np.maximum(blank - 2, 0)]
    plain = (last > 0x20) & (last < 0x7F)
    other = (last >= 0x80) & ~np.isin(before, (0x80, 0x81, 0x9A)) & ~((before == 0xC2) & ((last == 0x85) | (last == 0xA0)))
    opens = np.zeros(offsets[-1] + 1, bool)
    opens[blank[plain | other]] = True
    opens[offsets[1:] - 1] = False  # the piece model has no tokens for a blank alone
    opens[offsets] = True
    cuts = np.flatnonzero(opens)
    array = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), data])
    return array, np.searchsorted(cuts, offsets)


class Digits:
    """Decimal text of numbers below ``limit``."""

    def __init__(self, limit: int):
        most = len(str(limit - 1))
        self.text = np.array([list(str(i).rjust(most).encode()) + [0] for i in range(limit)], np.uint8)
        self.used = self.text != 0x20

    def join(self, numbers: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of all ``numbers``, each followed by its byte in ``after``, and where each ends."""
        text, used = self.text[numbers], self.used[numbers]
        text[:, -1] = after
        return text[used], np.cumsum(used.sum(axis=1))


NAMES, KINDS = zip(*(x.split() for x in PLACED.split(", ")))
TYPES = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[x] for x in KINDS]


def _rows(n: int, **columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in zip(NAMES, TYPES)], NAMES)


def _hashes(table: TokenTable, ids: list[np.ndarray], ends: list[np.ndarray], common: np.ndarray, upto: np.ndarray) -> list[str]:
    """Per document the hash of its groups' text; ``upto`` counts the tokens of both
    tokenizers up to each document."""
    # tokens in the order of groups, first those of one tokenizer, then of the other
    group_a, group_b = (np.searchsorted(common, e) for e in ends)
    in_a, in_b = (np.append(0, np.cumsum(np.bincount(g, minlength=len(common)))) for g in (group_a, group_b))
    order, after = np.empty(upto[-1], np.int32), np.full(upto[-1], ord(","), np.uint8)
    order[np.arange(len(group_a)) + in_b[group_a]], order[np.arange(len(group_b)) + in_a[group_b + 1]] = ids
    after[in_a[1:] + in_b[:-1] - 1], after[in_a[1:] + in_b[1:] - 1] = ord("|"), ord(";")
    text, end = table.digits.join(order, after)
    end = np.append(0, end)[upto]
    return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(end, end[1:])]


def _placed(table: TokenTable, batch: pa.RecordBatch, block: int) -> list[pa.RecordBatch]:
    """The documents of ``batch`` with their counts and links, then the id pairs of the block."""
    cut, first = units(batch["text"])
    coded = cut.dictionary_encode()
    unit = table.numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    wrong, rows = np.append(0, np.cumsum(~table.exact[unit])), batch.num_rows
    whole = (wrong[first[1:]] == wrong[first[:-1]]) & (pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False) > 0)
    unit, doc = unit[np.repeat(whole, np.diff(first))], np.repeat(np.arange(rows), np.diff(first) * whole)
    ids = [side.tokens(unit) for side in (table.a, table.b)]
    ends = [np.cumsum(side.size[own]) for side, own in zip((table.a, table.b), ids)]
    n_a, n_b = (np.bincount(doc, side.n[unit], rows).astype(np.int64) for side in (table.a, table.b))
    own = {"id": batch["id"], "block": np.full(rows, block), "n_a": n_a, "n_b": n_b}
    if not len(unit):
        return [_rows(rows, **own, n_groups=n_a, groups_sha256=[""] * rows)]
    a, b, common = overlaps(*ends, n_a, n_b)
    linked = pa.array(ids[0][a] << 32 | ids[1][b]).dictionary_encode()
    number, pairs, doc = linked.indices.to_numpy(), len(linked.dictionary), np.repeat(np.arange(rows), n_a)[a]
    # a document counts once for each of its pairs
    seen = np.bincount(pc.unique(pa.array(doc * pairs + number)).to_numpy() % pairs, minlength=pairs)
    by_use = np.argsort(-seen, kind="stable")  # common pairs get small numbers, which pack well
    rank = np.empty(pairs, LINK)
    rank[by_use] = np.arange(pairs)
    links, upto = rank[number], np.append(0, np.cumsum(np.bincount(doc, minlength=rows)))
    groups = np.diff(np.searchsorted(common, np.append(0, np.append(0, ends[0])[np.cumsum(n_a)]), side="right"))
    return [_rows(rows, **own, n_groups=groups, groups_sha256=_hashes(table, ids, ends, common, np.append(0, np.cumsum(n_a + n_b))),
                  links=[packed(links[i:j]) for i, j in zip(upto, upto[1:])]),
            _rows(pairs, block=np.full(pairs, block), number=np.arange(pairs, dtype=np.int32), pair=linked.dictionary.take(pa.array(by_use)), docs=seen[by_use])]


def _align(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(byte_level, pieces)
        for k, batch in enumerate(blocks(batches)):
            yield from _placed(table, batch, (TaskContext.get().partitionId() << 32) + k)

    return run


def packed(links: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the last ones are mostly 0."""
    return links.view(np.uint8).reshape(-1, LINK.itemsize).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(LINK.itemsize, -1).T).view(LINK).ravel()


def _total(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one block with the totals of their links."""
    count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    count[pairs["number"].to_numpy()] = pairs["total"].to_numpy()
    best[pairs["number"].to_numpy()] = pairs["best"].to_numpy()
    own = [unpacked(x or b"") for x in docs["links"].to_pylist()]
    sums = {"n_links": [len(x) for x in own], "n_best": [int(best[x].sum()) for x in own], "count_sum": [int(count[x].sum()) for x in own]}
    names = [x.split()[0] for x in ALIGNED.split(", ")]
    return pa.table({c: pa.array(sums[c], pa.int64()) if c in sums else docs[c] for c in names})


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A is the tokenizer ``byte_level`` on the text with a blank in front, B is ``pieces``,
    which puts one there itself; special strings in a text are plain text. ``n_links`` counts
    the pairs of an A and a B token that share bytes. The count of an id pair is the number of
    rows of ``docs`` that hold it linked; ``count_sum`` adds it up over links, and ``n_best``
    counts links whose count no other pair of their A id exceeds. ``groups_sha256`` hashes the
    groups as ``a1,a2|b1;a3|b2,b3``.

    A text that is NULL or empty, or that a tokenizer doesn't give back byte for byte, has no
    tokens: all counts are 0 and the hash is empty. Repeated rows count as often as they
    occur. Other columns are not used. The paths are the same on every executor."""
    placed = stored(texts(docs).select("id", "text").mapInArrow(_align(byte_level, pieces), PLACED), "aligned")
    pairs = placed.where("pair is not null").select("block", "number", "pair", "docs")
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn("a", F.shiftright("pair", 32))
    counts = stored(counts, "pair-counts")
    top = counts.groupBy("a").agg(F.max("total").alias("top"))  # a row for each id of the vocabulary at most
    counts = counts.join(F.broadcast(top), "a").select("pair", "total", (F.col("total") == F.col("top")).cast("long").alias("best"))
    found = pairs.join(counts, "pair").select("block", "number", "total", "best")
    own = placed.where("pair is null").select("id", F.col("block").alias("home"), "n_a", "n_b", "n_groups", "groups_sha256", "links")
    out = own.groupBy("home").cogroup(found.groupBy("block")).applyInArrow(_total, ALIGNED)
    return out.select(real_id("id").alias("doc_id"), *[x.split()[0] for x in ALIGNED.split(", ")[1:]])
