"""Quality rules, line by line first.

Each line is judged for its punctuation, for being navigation and for boilerplate;
failing lines are taken out, and a document that loses too much of its text this
way is rejected. Sentences may run over several lines, so whether lines are prose is
judged on all lines that run on into one another. Two measures of the whole text reject as well: too few words, or
too many words in repeated five-word passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from borelog.llm.tables import keyed, real_id, texts
from borelog.llm.words import TextBlock, blocks, segment_any, window_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A document is rejected when failing lines hold more than this part of its words.
MAX_LOST = 0.5

#: Lines with fewer words, such as headings, need no end mark.
SENTENCE_WORDS = 5
#: A line of prose ends like a sentence, a quotation or an introduction, or holds the end of a
#: sentence: a mark after four words with no separator between them.
ENDS_WELL = re.compile(r"""[.!?…:;,。．｡！？।॥۔؟։።။។៕།"'”’»)\]]\s*$""")
SENTENCE_END = re.compile(r"""(?<!\S)(?:[^\s|»›·•>]+\s+){3}[^\s|»›·•>]*\w\w["'”’»)\]]*[.!?…।॥۔؟։።။៕]+["'”’»)\]]*\s|[。．｡！？།]""")
#: Thai and Lao end sentences with a space.
UNMARKED = re.compile(r"[\u0e00-\u0eff]+")
#: Runs of symbols that prose doesn't hold, and shouting marks.
NOISE = re.compile(r"[#*$%&<>~^=]{2,}|!{2,}|\?{3,}")
#: Menus and breadcrumbs: short labels between separators.
SEPARATOR = re.compile(r"\s[|»›·•>]\s|\s[|»›>]$|^[|»›>]\s")
#: Phrases of page furniture. Words such as cookie or JavaScript alone may be what a text is about.
BOILERPLATE = re.compile(
    r"lorem ipsum|\b(?:accept|uses?|allow|enable|manage) (?:all |our )?cookies\b|\bcookie (?:policy|settings|preferences|notice|consent)\b|"
    r"\b(?:enable|requires?|turn on|without) javascript\b|\bjavascript (?:is |must be )?(?:disabled|required|enabled)\b|privacy policy|terms of (?:use|service)|all rights reserved|click here|"
    r"sign (?:in|up)\b|log ?in\b|subscribe|newsletter|share (?:this|on)\b|read more\b|page not found", re.IGNORECASE)


def line_fault(line: str, n_words: int) -> str | None:
    """The rule that a line with ``n_words`` words fails, or None."""
    noise = len(NOISE.findall(line))
    if noise > 1 and 5 * noise > n_words:
        return "punctuation"
    if len(SEPARATOR.findall(line)) >= 2 and n_words < 40:
        return "navigation"
    if n_words < 30 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def is_prose(line: str) -> bool:
    """Whether a sentence ends in the line, or its script has no mark for that."""
    return bool(ENDS_WELL.search(line) or SENTENCE_END.search(line)
                or 2 * sum(map(len, UNMARKED.findall(line))) > len("".join(line.split())))


def runs_on(line: str, following: str, width: int) -> bool:
    """Whether a line goes on in the one below: that starts in lower case, or its first
    word had no room left in lines of ``width`` characters. Rows of labels never do."""
    if any(len(SEPARATOR.findall(x)) >= 2 for x in (line, following)):
        return False
    word = following.split(None, 1)[0]
    return word[0].islower() or len(line.rstrip()) + 1 + len(word) > width


def line_faults(lines: list[str], n_words: list[int], follows: list[bool]) -> list[str | None]:
    """For each line the rule that it fails, or None. ``follows`` tells which lines stand
    right below the one before them, in the same text."""
    faults = [line_fault(line, n) for line, n in zip(lines, n_words)]
    prose = [fault is None and is_prose(line) for line, fault in zip(lines, faults)]
    start = 0
    while start < len(lines):
        end = start + 1
        while end < len(lines) and follows[end] and faults[end - 1] is None and faults[end] is None:
            end += 1
        if faults[start] is None and not all(prose[start:end]):
            width = max(len(line.rstrip()) for line in lines[start:end])
            first = start
            for at in range(start + 1, end + 1):
                if at == end or not runs_on(lines[at - 1], lines[at], width):
                    if not any(prose[first:at]):
                        for i in range(first, at):
                            faults[i] = "punctuation" if n_words[i] >= SENTENCE_WORDS else None
                    first = at
        start = end
    return faults


def _repeats(keys: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal keys in the same group: which entries have an equal one, and which have
    an equal one before them."""
    order = np.lexsort((np.arange(len(keys)), keys, group))
    same = (keys[order][1:] == keys[order][:-1]) & (group[order][1:] == group[order][:-1])
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def _measures(block: TextBlock) -> dict[str, np.ndarray]:
    data, first = block.data, block.first
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=total[1:])
    chars = np.concatenate([[0], np.cumsum(total[block.end] - total[block.start])])
    words = block.word_hashes()
    at = np.arange(max(0, len(words) - REPEAT_WINDOW + 1))
    doc = block.text_of(at)
    at = at[at + REPEAT_WINDOW <= first[1:][doc]] if len(at) else at
    found, _ = _repeats(window_hashes(words, REPEAT_WINDOW)[at], block.text_of(at))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at[found], 1)
    np.add.at(edges, at[found] + REPEAT_WINDOW, -1)
    return {"n_words": block.n_words, "word_chars": chars[first[1:]] - chars[first[:-1]],
            "n_symbols": segment_any(SYMBOLS[data], block.offsets),
            "n_repeat_words": segment_any(np.cumsum(edges[:-1]) > 0, first)}


def _lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text index and number of words of every line that has a word."""
    feeds = np.flatnonzero(block.data == 10)
    start = np.unique(np.concatenate([block.offsets[:-1], feeds + 1]))
    start = start[start < len(block.data)]
    doc = np.searchsorted(block.offsets, start, side="right") - 1
    end = np.minimum(np.append(feeds, len(block.data))[np.searchsorted(feeds, start)], block.offsets[doc + 1])
    n = np.searchsorted(block.start, end) - np.searchsorted(block.start, start)
    some = n > 0
    return start[some], end[some], doc[some], n[some]


def _judge(max_lost: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = TextBlock(batch["text"])
            m = _measures(block)
            start, end, doc, n = _lines(block)
            _, later = _repeats(block.span_hashes(start, end), doc)
            m["n_dup_lines"] = np.bincount(doc[later], minlength=len(block))
            data = block.data.tobytes()
            lines = [data[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
            follows = np.zeros(len(lines), bool)
            follows[1:] = (doc[1:] == doc[:-1]) & (start[1:] == end[:-1] + 1)
            faults = line_faults(lines, n.tolist(), follows.tolist())
            clean: dict[int, list[str]] = {}
            for i, line, fault in zip(doc.tolist(), lines, faults):
                if fault is None:
                    clean.setdefault(i, []).append(line)
            failed = np.array([f is not None for f in faults], bool)
            lost = np.bincount(doc[failed], weights=n[failed], minlength=len(block)).astype(np.int64)
            base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
            out = {"id": batch["id"]} | {c: pa.array(m[c], pa.int64()) for c in (
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} | {
                "base_failed": pa.array(base), "kept": pa.array(~base & (lost <= max_lost * m["n_words"])),
                "n_words_lost": pa.array(lost), "clean_text": pa.array(["\n".join(clean.get(i, [])) for i in range(len(block))], pa.string())}
            yield pa.record_batch(list(out.values()), list(out))

    return run


def _clean(max_lost: float):
    judge = _judge(max_lost)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            for judged in judge([batch]):
                both = pa.record_batch([batch["doc"], judged["clean_text"]], ["doc", "text"])
                yield both.filter(judged["kept"])

    return run


def judge_quality(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measures, ``base_failed``, ``kept``,
    ``n_words_lost`` and ``clean_text``, which holds the lines that passed.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text,
    ``n_repeat_words`` the words in five-word windows that occur twice or more in it.
    NULL and empty texts have no words and are rejected. Columns other than ``doc_id``
    and ``text`` are not used."""
    out = texts(docs).mapInArrow(_judge(max_lost), (
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, n_words_lost long, clean_text string"))
    return out.select(real_id("id").alias("doc_id"), *out.columns[1:])


def clean_documents(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """The rows and columns of ``docs`` that are kept, with ``text`` reduced to the lines
    that passed."""
    out = keyed(docs).select("id", "row", F.col("doc.text").cast("string").alias("text"), F.col("doc").dropFields("text").alias("doc"))
    out = out.mapInArrow(_clean(max_lost), T.StructType([out.schema["doc"], T.StructField("text", T.StringType())]))
    return out.select(*["text" if c == "text" else f"doc.{c}" for c in docs.columns])
