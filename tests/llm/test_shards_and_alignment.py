"""Sharding, embedding whitening and tokenizer alignment."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from borelog.llm.alignment import align_tokenizers, gallop
from borelog.llm.packing import WordIds
from borelog.llm.shards import even_tree, shard_documents, with_shard
from borelog.llm.token_counts import byte_alphabet
from borelog.llm.whitening import leading_components, whiten_vectors
from tests.llm import corpus


def test_shards(spark):
    rows = corpus.odd_corpus() + [(1000 + i, "same") for i in range(4000)] + [(None, "x"), (None, None), (7, "again"), (7, "again")]
    tree = even_tree(2, 2, 4)
    got = shard_documents(corpus.frame(spark, rows).repartition(5), tree, with_shard(tree)).collect()
    sizes = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == sizes
    shards, of = defaultdict(list), defaultdict(set)
    for r in got:
        shards[r.shard].append(r.slot)
        of[r.doc_id].add((r.shard, r.grown_shard))
        assert r.law == "key" and r.grown_shard in (r.shard, 16)
    assert sorted(shards) == list(range(16)) and all(len(s) == 1 for s in of.values())
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert all(170 < len(s) < 330 for s in shards.values())
    assert 170 < sum(r.grown_shard == 16 for r in got) < 330
    again = shard_documents(corpus.frame(spark, rows[::-1]), tree, with_shard(tree)).collect()
    assert {r.doc_id: r.shard for r in again} == {r.doc_id: r.shard for r in got}
    assert shard_documents(corpus.frame(spark, []), tree, tree).collect() == []


def test_weights_confine_movement(spark):
    """A changed weight moves documents only into or out of the subtrees that hold it."""
    docs = corpus.frame(spark, [(i, "t") for i in range(5000)])
    before, after = [[[1.0, 1.0], [2.0]], [[1.0], [1.0, 0.0]]], [[[1.0, 1.0], [2.0]], [[1.0], [1.0, 3.0]]]
    got = shard_documents(docs, before, after).collect()
    share = Counter(r.shard for r in got)
    assert 5 not in share and share[2] == pytest.approx(5000 * 2 / 6, rel=0.1)
    moved = {(r.shard, r.grown_shard) for r in got if r.shard != r.grown_shard}
    assert {b for _, b in moved} <= {3, 4, 5} and not any(a in (0, 1, 2) and b in (0, 1, 2) for a, b in moved)
    with pytest.raises(ValueError):
        shard_documents(docs, [[[0.0]]], before)


@pytest.mark.parametrize("size,count", [(1, 3), (5, 16), (64, 16), (150, 4)])
def test_leading_components(size, count):
    rng = np.random.default_rng(size)
    axes, _ = np.linalg.qr(rng.normal(size=(size, size)))
    values = np.sort(rng.random(size) ** 3)[::-1] * 100
    found, vectors = leading_components(lambda v: (axes * values) @ (axes.T @ v), size, count)
    k = min(size, count)
    assert found == pytest.approx(values[:k], rel=1e-11)
    assert np.abs((vectors * axes[:, :k]).sum(axis=0)) == pytest.approx(np.ones(k), rel=1e-9)


def test_whitening(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 24)) * np.linspace(0.2, 2, 24) + 50
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[0].tolist()) for i in range(300)] + [(None, x[1].tolist())]
    odd = [(2000, None), (2001, []), (2002, [1.0]), (2003, [None] * 24), (2004, [float("nan")] * 24), (2005, [float("inf")] * 24)]
    df = spark.createDataFrame([(i, v, "z") for i, v in rows + odd], "vec_id long, embedding array<double>, x string")
    got = defaultdict(dict)
    for r in whiten_vectors(df, 16).collect():
        got[r.vec_id][r.component] = r
    grid = np.floor(64 * x).astype(np.int64) + 1_000_000
    n, total = len(grid), grid.sum(axis=0)
    centred = (n * grid - total) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    want = centred @ axes / np.sqrt(values)
    mine = np.array([[got[i][k].whitened for k in range(1, 17)] for i in range(n)])
    assert mine * np.sign((mine * want).sum(axis=0)) == pytest.approx(want, abs=1e-8)
    assert set(got) == {i for i, _ in rows}
    for i in range(n):
        assert got[i][1].deviation == ((n * grid[i] - total) ** 2).sum() and got[i][1].n == n
    assert [got[0][k].explained for k in range(1, 17)] == pytest.approx(values / (centred ** 2).sum() * n, rel=1e-10)
    assert 0 <= got[0][1].identity_error < 1e-12
    assert whiten_vectors(df.limit(0)).collect() == whiten_vectors(df.where("vec_id = 1000")).collect() == []
    flat = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [1.0, 3.0, 4.0]), (3, [1e300, 0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten_vectors(flat.where("vec_id < 3")).collect()} == {1}
    assert {r.vec_id for r in whiten_vectors(flat).collect()} == {1, 2, 3}


def test_gallop():
    rng = np.random.default_rng(1)
    for _ in range(50):
        ends = np.unique(rng.integers(1, 500, rng.integers(1, 200)))
        targets = np.unique(rng.integers(0, ends[-1] + 1, 60))
        assert (gallop(targets, ends, rng.integers(0, len(ends), len(targets))) == np.searchsorted(ends, targets)).all()


def aligned(rows, byte_level, pieces):
    """The alignment of whole texts, token by token."""
    a, b = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    alphabet = byte_alphabet()
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    links, groups, sizes = {}, {}, {}
    for i, text in rows:
        links[i], groups[i], sizes[i] = [], [], (0, 0)
        sides = [[(t, bytes(alphabet[c] for c in a.id_to_token(t))) for t in a.encode(" " + text).ids], [(t, bytes_b(t)) for t in b.encode(text)]] if text else [[], []]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            continue
        sizes[i], at = tuple(map(len, sides)), [0, 0]
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in sides]
        group = ([sides[0][0][0]], [sides[1][0][0]])
        while True:
            links[i].append((sides[0][at[0]][0], sides[1][at[1]][0]))
            one, two = ends[0][at[0]], ends[1][at[1]]
            if one == two:
                groups[i].append("|".join(",".join(map(str, g)) for g in group))
                group = ([], [])
            step = [k for k, on in enumerate((one <= two, two <= one)) if on]
            for k in step:
                at[k] += 1
            if at[0] == len(sides[0]):
                break
            for k in step:
                group[k].append(sides[k][at[k]][0])
    counts = Counter(p for own in links.values() for p in set(own))
    top = defaultdict(int)
    for (t, _), n in counts.items():
        top[t] = max(top[t], n)
    return {i: (*sizes[i], len(groups[i]), len(own), sum(counts[p] == top[p[0]] for p in own), sum(counts[p] for p in own),
                hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if own else "") for i, own in links.items()}


def test_alignment(spark, data_root):
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    rng = random.Random(9)
    real = [tuple(r) for r in corpus.read_documents(spark, data_root).select("doc_id", "text").collect()]
    odd = [None, "", " ", "\n", "  a  b \n  c\t d\n\n e 　f\xa0 g  h \x85 i", "▁ x▁y", "<s> <|endoftext|> </s> <unk> <0x0A>",
           "\x00 ﬁ \U0001f642  \xe9 \xbd 日本語 の", "don't we've it's", " lead", "trail  ", "one blank at the end ", "é ", "a\x1c b \x1f c​ d", "end", "x" * 3000,
           " ".join(f"w{rng.randrange(10**6)}" for _ in range(60_000))]
    rows = real + [(-1 - i, t) for i, t in enumerate(odd)]
    got = {r[0]: tuple(r[1:]) for r in align_tokenizers(corpus.frame(spark, rows), byte_level, pieces).collect()}
    assert got == aligned(rows, byte_level, pieces)
    assert align_tokenizers(corpus.frame(spark, []), byte_level, pieces).collect() == []
    twice = align_tokenizers(corpus.frame(spark, [(None, "a b"), (None, "a b")]), byte_level, pieces).collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in twice] == [(None, 2, 4)] * 2


def test_word_ids():
    """Every vocabulary entry and odd text gets the ids that the tokenizer gives."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [" ".join(v.removesuffix("</w>") for v in tokenizer.get_vocab()), "a\0b \0 c\0", "É ñ \x1c x\x1fy ½ ﬁ 日本語 \U0001f642 don't I'LL 1234", "<|endoftext|>x", "　a\xa0b", ""]
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(WordIds(path).encode(texts)) == want


def test_new_words_are_merged_together():
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    calls, merge = [], ids.merge
    ids.merge = lambda text: calls.append(text) or merge(text)
    texts = [" ".join(f"{a}{b}r{c}, É{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "klmn"), "It's 3\x1cb \0 <unk>"]
    want = [np.array(ids.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(ids.encode(texts)) == want
    assert len(calls) <= 2  # one for ASCII words, one for the others


def test_word_ids_keep_frequent_words_in_bounded_memory():
    """Many words that occur once, among a few that every text has."""
    import tracemalloc

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = WordIds(path)
    tracemalloc.start()
    try:
        for i in range(0, 660_000, 20_000):
            list(ids.encode(["the depth of the well " + " ".join(f"w{'abcdefghij'[n % 10]}{n}" for n in range(i, i + 20_000))]))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 60e6 and {"the", "depth", "well"} <= ids.known.keys()
    tokenizer = Tokenizer.from_file(path)
    text = "the wd3 depth wj659999 well"
    assert list(ids.encode([text])) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
