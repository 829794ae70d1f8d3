"""Per-document operators and deduplication against plain Python versions."""

import os
import random
import re
import textwrap

import pytest
from tokenizers import Tokenizer

from borelog.llm.line_repeats import remove_repeated_lines
from borelog.llm.near_copies import drop_near_copies, find_near_copies
from borelog.llm.packing import pack_documents
from borelog.llm.passages import remove_repeated_passages
from borelog.llm.quality import judge_quality, line_fault
from borelog.llm.secrets import find_secrets, trigram_query
from borelog.llm.token_counts import count_tokens
from tests.llm import corpus


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["made", "table"])
def docs(request, spark, data_root):
    if request.param == "made":
        rows = corpus.odd_corpus()
        return rows, corpus.frame(spark, rows)
    df = corpus.read_documents(spark, data_root)
    return [(r.doc_id, r.text) for r in df.collect()], df


def test_passages(docs):
    rows, df = docs
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(df, 50).collect()}
    assert got == corpus.without_passages(rows, 50)


def test_near_copies(docs):
    rows, df = docs
    for n, percent in ((3, 85), (5, 80)):
        component, sizes = corpus.similar_groups(rows, n, percent)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_copies(df, n, percent).collect()}
        assert got == {i: (sizes[i], c, i == c) for i, c in component.items()}


def test_near_copies_in_crowded_keys(spark):
    """Many versions of one text, some too far from all others, some near few of them."""
    rng, base = random.Random(4), [f"w{i}" for i in range(400)]
    rows = []
    for i in range(150):
        changed = list(base)
        for at in rng.sample(range(400), rng.randrange(4, 22)):
            changed[at] = f"x{i}"
        rows.append((i, " ".join(changed)))
    component, _ = corpus.similar_groups(rows, 3, 85)
    assert len(set(component.values())) > 1
    got = {r.doc_id: r.component_id for r in find_near_copies(corpus.frame(spark, rows), 3, 85).collect()}
    assert got == component


def test_near_copies_of_texts_that_share_an_id(spark):
    """Different texts under one id, or under none, are not copies of each other."""
    rng = random.Random(6)
    a, b, c, d, e = (corpus.prose(rng, 80, 10**6) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (8, a + " more"), (9, b + " more"), (10, d + " more"), (11, e), (7, c + " more")]
    out = [r.text for r in drop_near_copies(corpus.frame(spark, rows)).collect()]
    assert len(out) == 5 and {a, b, d, e} < set(out) and set(out) & {c, c + " more"}
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in find_near_copies(corpus.frame(spark, rows)).collect())
    assert got == [(0, 0, True)] * 3 + [(7, 7, False)] + [(7, 7, True)] * 2 + [(8, 0, False), (9, 0, False), (10, 7, False), (11, 11, True)]


def test_token_counts(docs):
    rows, df = docs
    tok = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(df, tokenizer("byte_bpe_50k.json"), 1024).collect()}
    assert got == {i: (len((t or "").encode()), n := len(tok.encode(t or "").ids), n > 1024) for i, t in rows}


def test_quality_measures(docs):
    rows, df = docs
    got = {r.doc_id: r for r in judge_quality(df).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        w, r = corpus.words(text), got[i]
        seen, again = {}, set()
        for k in range(len(w) - 4):
            seen.setdefault(tuple(w[k:k + 5]), []).append(k)
        for at in seen.values():
            again |= {j for k in at for j in range(k, k + 5)} if len(at) > 1 else set()
        lines = [x for x in (text or "").split("\n") if corpus.words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)), i
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert not (r.base_failed and r.kept)


def test_quality_keeps_prose_however_it_is_broken_into_lines(spark):
    """Made-up texts. Sentences over several lines, or cut off at the end, are prose; labels without an end are not."""
    rng = random.Random(8)
    sentences = " ".join(corpus.prose(rng, 17, 10**6).capitalize() + "." for _ in range(12))
    wrapped = textwrap.fill(sentences, 70)
    thai = "\n".join(" ".join("".join(rng.choices("กขคงจชซญดตถทธนบปผพภมยรลวสหอ", k=12)) for _ in range(8)) for _ in range(4))
    labels = "\n".join(" ".join(x.title() for x in corpus.prose(rng, 6, 10**6).split())[:40 - 3 * (i % 4)] + "x" * (i % 3) for i in range(9))
    menu = " | ".join(f"w{i}." if i % 5 == 0 else f"w{i}" for i in range(60)) + " | end"
    rows = [(1, wrapped), (2, sentences + " " + corpus.prose(rng, 9)), (3, thai), (4, wrapped[:-40]), (5, wrapped.replace("\n", "\r\n")),
            (6, labels), (7, menu)]
    got = {r.doc_id: r for r in judge_quality(corpus.frame(spark, rows)).collect()}
    for i, text in rows[:5]:
        assert got[i].kept and got[i].clean_text == text, i
    assert not got[6].kept and not got[7].kept


def test_packing(docs):
    import zlib

    import numpy as np

    rows, df = docs
    tok = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = {}
    for i, text in rows:
        ids = np.array([*tok.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, k): (at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())) for k, at in enumerate(range(0, len(ids), 2048))}
    got = pack_documents(df, tokenizer("word_bpe_49k.json"), 2048).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want and len(got) == len(want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-sum(x[1] for x in want.values()) // 2048) + 1


ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""".replace(
    "(?:", "(?ai:"))


def base_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets(docs, spark):
    rows, df = docs
    if len(rows) < 100:
        # credentials made up for this test
        rows = rows + [(k, t) for k, t in enumerate([
            "\U0001f642 Password: hunter22 and token='abc' or secret: token: abcdefg", "api_key==" + "x" * 9 + ' API-KEY="123456"',
            "AKIA" + "Z" * 15 + " AKIAAKIA" + "A" * 16, "f" * 23 + " " + "0f" * 12 + "g" + "ab" * 30, "ſecret=abcdefgh toKen=abcdefgh",
            "token token = = abcdef", "ghp_" + "a1" * 18 + "\n-----BEGIN RSA PRIVATE KEY-----"], start=1000)]
        df = corpus.frame(spark, rows)
    got = {r.doc_id: r for r in find_secrets(df).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        want, r = base_spans(text or ""), got[i]
        written = [f"{kind}:{a}:{b}" for a, _, b, kind in want]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(x[1] == k for x in want) for k in range(3)), (i, text)
        assert r.base_sha256 == corpus.sha(",".join(written))
        assert set(written) <= set(filter(None, r.spans.split(",")))
    if 1006 in got:
        assert "code_host:0:40" in got[1006].spans and "private_key:41:72" in got[1006].spans


def test_trigram_queries():
    sets = lambda *x: set(map(frozenset, x))
    assert set(trigram_query("(?i:passwd|api_?keys)=x")) == sets({"pas", "ass", "ssw", "swd"}, {"api", "key", "eys"})
    assert trigram_query("[0-9a-f]{24,}") == [frozenset()] == trigram_query("(abcd)?x")
    assert set(trigram_query("(abc)+[0-9]def")) == sets({"abc", "def"})


def plain_line_dedup(rows, width=3):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[i] = (None, 0)
            continue
        lines, gone = text.split("\n"), set()
        used = [(k, x.strip(" \t\r")) for k, x in enumerate(lines) if x.strip(" \t\r")]
        for k in range(len(used) - width + 1):
            w = tuple(x for _, x in used[k:k + width])
            if w in seen:
                gone |= {at for at, _ in used[k:k + width]}
            seen.add(w)
        out[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    return out


def test_repeated_lines(docs, spark):
    rows, df = docs
    if len(rows) < 100:
        rows = rows + [(2000, "a\nb\nc\nd\na\nb\nc\n"), (2001, "x\n\n a\nb \n\r\nc\ny"), (2002, "b\nc\nd"), (2003, "a\nb"), (2004, "\n\n\n\n"), (2005, "q\nq\nq\nq")]
        df = corpus.frame(spark, rows)
    out = remove_repeated_lines(df)
    assert out.columns == [*df.columns, "n_lines_removed"]
    assert {r.doc_id: (r.text, r.n_lines_removed) for r in out.collect()} == plain_line_dedup(rows)


OPERATORS = {
    "passages": remove_repeated_passages, "near_copies": find_near_copies, "quality": judge_quality, "secrets": find_secrets, "lines": remove_repeated_lines,
    "tokens": lambda d: count_tokens(d, tokenizer("byte_bpe_50k.json"), 1024), "packing": lambda d: pack_documents(d, tokenizer("word_bpe_49k.json"), 2048)}


@pytest.mark.parametrize("name", OPERATORS)
def test_repeated_rows_null_ids_and_no_rows(spark, name):
    text = " ".join(f"word{i}" for i in range(60)) + ".\nb.\nc.\nd."
    rows = [(None, text), (5, text), (5, text), (5, "other"), (None, None), (7, text)]
    got = OPERATORS[name](corpus.frame(spark, rows)).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, 5, 5, 5, 7]
    assert OPERATORS[name](corpus.frame(spark, [])).collect() == []


def test_texts_about_cookies_and_javascript_stay():
    recipe = ["These cookies bake for twelve minutes.", "Let every cookie cool on a rack before you stack them.", "A cookie without sugar tastes of flour."]
    code = ["JavaScript runs in every browser.", "Most JavaScript engines compile hot functions."]
    furniture = ["This site uses cookies.", "Please enable JavaScript to continue.", "Cookie settings", "Accept all cookies"]
    assert [line_fault(x, len(x.split())) for x in recipe + code] == [None] * 5
    assert [line_fault(x, len(x.split())) for x in furniture] == ["boilerplate"] * 4


def test_crowded_keys_give_few_links():
    """Forty alike texts and one other, each a component of its own, under one key."""
    import numpy as np
    import pyarrow as pa

    from borelog.llm.near_copies import COLLECTIONS, _crowded

    texts = [{"component": i, "keys": [7] * COLLECTIONS, "shingles": [*range(100), 1000 + i]} for i in range(40)]
    texts.append({"component": 40, "keys": [7] * COLLECTIONS, "shingles": [*range(2000, 2101)]})
    one = pa.struct([("component", pa.int64()), ("keys", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))])
    blocks = pa.record_batch([pa.array([1], pa.int32()), *[pa.array([texts[::-1]], pa.list_(one))] * 2], ["place", "outside", "members"])
    links = [(a, b) for out in _crowded(85)([blocks, blocks]) for a, b in zip(*(c.to_pylist() for c in out.columns))]
    assert len(links) == 39
    root = np.arange(41)
    for a, b in links:
        root[root == root[b]] = root[a]
    assert len(set(root[:40])) == 1 and root[40] == 40


def test_outlines_pick_texts_that_may_be_similar():
    """Under one key: five texts close to each other, and sixty that share half of their shingles."""
    import numpy as np
    import pyarrow as pa

    from borelog.llm.near_copies import COLLECTIONS, _alike, outlines

    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(0, 1 << 64, n, dtype=np.uint64)
    base = draw(400)
    sets = [np.sort(np.concatenate([base[:380 if i < 5 else 267], draw(20 if i < 5 else 133)])) for i in range(65)]
    lines = outlines(np.concatenate(sets), 400 * np.arange(66))
    texts = [{"id": i, "component": i, "keys": [7] * COLLECTIONS, "outline": o.tobytes()} for i, o in enumerate(lines)]
    one = pa.struct([("id", pa.int64()), ("component", pa.int64()), ("keys", pa.list_(pa.int64())), ("outline", pa.binary())])

    def picked(place):
        blocks = pa.record_batch([pa.array([3]), pa.array([place], pa.int32()), *[pa.array([texts], pa.list_(one))] * 2],
                                 ["key", "place", "outside", "members"])
        return [i for out in _alike(85)([blocks]) for i in out["id"].to_pylist()]

    assert picked(1) == [0, 1, 2, 3, 4]
    assert picked(2) == []  # all of them met in the first table already


def test_crowded_keys_name_each_text_once():
    """Sixty alike texts under each of two keys, in six blocks that all meet each other."""
    import numpy as np
    import pyarrow as pa

    from borelog.llm.near_copies import COLLECTIONS, OUTLINE, _alike

    one = pa.struct([("id", pa.int64()), ("component", pa.int64()), ("keys", pa.list_(pa.int64())), ("outline", pa.binary())])
    texts = [{"id": i, "component": i, "keys": [7] * COLLECTIONS, "outline": bytes([9]) * OUTLINE} for i in range(60)]
    pairs = [(key, texts[a:a + 10], texts[b:b + 10]) for key in (3, 4) for a in range(0, 60, 10) for b in range(0, 60, 10)]
    keys, outside, members = zip(*pairs)
    rows = pa.record_batch([pa.array(keys), pa.array(np.ones(len(keys), np.int32)), *[pa.array(x, pa.list_(one)) for x in (outside, members)]],
                           ["key", "place", "outside", "members"])
    got = [x for out in _alike(85)([rows.slice(0, 20), rows.slice(20)]) for x in zip(out["key"].to_pylist(), out["id"].to_pylist())]
    assert sorted(got) == [(key, i) for key in (3, 4) for i in range(60)]


def test_few_texts_are_read_that_no_other_can_meet(spark):
    from pyspark.sql import functions as F

    from borelog.llm.near_copies import likely

    docs = spark.range(20_000).select(F.xxhash64("id").alias("id"), F.col("id").alias("n"))
    asked = docs.where("n % 10 = 3").select("id")
    got = {r.n for r in likely(docs, asked).collect()}
    assert got >= set(range(3, 20_000, 10)) and len(got) < 3000
    assert likely(docs, asked.limit(0)).collect() == []
