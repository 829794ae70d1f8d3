"""Token counts of whole texts, without tokenizing most words.

The tokenizer's own vocabulary is tried once: which of its strings does the
tokenizer encode, standing alone, as exactly one token? A pre-token found in that
set counts as one; only the others go through the merges. Counts of recent words
are remembered, so the merges see each rare word about once per task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from borelog.llm.tables import real_id, texts
from borelog.llm.words import blocks

#: Byte-level tokenizers split text by this pattern before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Unicode white space; splitting after a word, before white space, never cuts a pre-token.
SPACE = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Words whose counts a task keeps at hand.
REMEMBERED = 700_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes:
    printable Latin-1 bytes stand for themselves, the rest follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def single_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer at ``path`` encodes alone as one token."""
    tokenizer = Tokenizer.from_file(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    alphabet, candidates = byte_alphabet(), []
    for entry in tokenizer.get_vocab():
        if entry not in special:
            try:
                candidates.append(bytes(alphabet[c] for c in entry).decode())
            except UnicodeDecodeError:  # part of a character: no text consists of it alone
                continue
    encoded = tokenizer.encode_batch(candidates, add_special_tokens=False)
    return frozenset(s for s, e in zip(candidates, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens as ``Tokenizer.from_file(path).encode(text)`` gives them."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer = Tokenizer.from_file(path)
        self.whole = whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.known: dict[str, int] = {}
        self.merged: dict[str, int] = {}

    def learn(self, units: set[str]) -> None:
        """Count the tokens of white-space separated ``units`` not met before."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        rest: dict[str, list[str]] = {}
        for unit in units:
            tokens = PRE_TOKEN.findall(unit)
            others = [t for t in tokens if t not in self.whole]
            self.known[unit] = len(tokens) - len(others)
            if others:
                rest[unit] = others
        new = list({t for others in rest.values() for t in others} - self.merged.keys())
        for token, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.merged[token] = len(e)
        for unit, others in rest.items():
            self.known[unit] += sum(map(self.merged.__getitem__, others))

    def count(self, texts: Iterable[str | None]) -> list[int]:
        cut, extra = [], []
        for text in texts:
            parts = [text or ""]
            if any(s in parts[0] for s in self.special):
                parts = self.at_special.split(parts[0])
            cut.append([unit for part in parts for unit in UNIT.findall(part)] if len(parts) > 1 else UNIT.findall(parts[0]))
            extra.append(len(parts) - 1)
        wanted = set().union(*cut)
        if new := wanted - self.known.keys():
            before = len(self.known)
            self.learn(new)
            if before > REMEMBERED:  # the old counts were let go
                self.learn(wanted - self.known.keys())
        get = self.known.__getitem__
        return [n + sum(map(get, units)) for units, n in zip(cut, extra)]


@lru_cache(maxsize=1)
def _counter(path: str, whole) -> TokenCounter:
    return TokenCounter(path, whole.value)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file, the same on every executor.
    Whole texts are counted, special strings in them as the tokenizer takes them by
    default. A NULL or empty text has 0 bytes and 0 tokens; other columns of
    ``docs`` are not used."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # bounded by the vocabulary
    whole = docs.sparkSession.sparkContext.broadcast(single_tokens(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(tokenizer, whole)
        for batch in blocks(batches):
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            n = pa.array(counter.count(batch["text"].to_pylist()), pa.int64())
            yield pa.record_batch([batch["id"], size, n], ["id", "n_bytes", "n_tokens"])

    out = texts(docs).mapInArrow(run, "id long, n_bytes long, n_tokens long")
    return out.select(real_id("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
