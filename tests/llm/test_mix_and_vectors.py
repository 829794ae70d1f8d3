"""Source mixing, embedding links, licence notices and the pipeline."""

import random
import textwrap

import numpy as np
import pytest

import corpus_pipeline
from borelog.llm.licenses import NOTICES, find_licenses
from borelog.llm.mixing import mix_sources, mixed_documents
from borelog.llm.tables import components
from borelog.llm.vectors import link_vectors
from tests.llm import corpus


def plain_targets(sizes):
    """Targets by source, as the weights and limits define them."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        share = {s: 2 * sizes[s] if s in full else left * weight[s] / open_ for s in order}
        over = {s for s in order if s not in full and share[s] > 2 * sizes[s]}
        if not over:
            return share
        full |= over


def test_mix(spark):
    rng = random.Random(5)
    rows = [(i, corpus.prose(rng, int(rng.paretovariate(1.1) * 20) % 5000),
             "hot" if i % 3 == 0 else rng.choice(["a", "ä", "Z", "b", None, "c"])) for i in range(3000)]
    rows += [(9001, None, "a"), (9002, "", "nothing"), (9003, " ", None)]
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(corpus.words(text))
    want, source_of = plain_targets(sizes), {i: s for i, _, s in rows}
    got = mix_sources(corpus.frame(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == sorted(source_of)
    taken = dict.fromkeys(sizes, 0)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        source = source_of[r.doc_id]
        assert r.size == len(corpus.words(texts[r.doc_id])) and r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source], rel=1e-9)
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    for source, n in taken.items():
        assert n == pytest.approx(want[source], rel=0.005, abs=20), source
    again = mix_sources(corpus.frame(spark, rows[::-1]).repartition(5)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}


def test_mix_of_odd_tables(spark):
    assert mix_sources(corpus.frame(spark, [])).collect() == []
    assert [r.taken for r in mix_sources(corpus.frame(spark, [(1, None), (None, "")])).collect()] == [0, 0]
    rows = [(1, "a b c"), (1, "a b c"), (None, "d e f"), (None, "d e f")]
    out = mixed_documents(corpus.frame(spark, rows))
    assert out.columns == corpus.frame(spark, rows).columns
    assert 5 <= out.count() <= 7


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 120)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)] + [(500, 500)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert got == {i: c for i, c in corpus.groups(links, ids).items()}


def test_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    x = np.concatenate([centres[i % 40] + rng.normal(size=12) * rng.choice([0.05, 0.2, 1.0]) for i in range(1500)]).reshape(-1, 12)
    x[10] = x[11] * 3
    x[20:60] = x[20]
    rows = [(i + 1, v.tolist()) for i, v in enumerate(x)]
    rows += [(0, None), (2000, []), (2001, [0.0] * 12), (2002, [float("nan"), *x[0][1:].tolist()]), (2003, [None, *x[0][1:].tolist()]),
             (2004, [float("inf"), *x[0][1:].tolist()]), (None, x[0].tolist())]
    df = spark.createDataFrame([(i, v, "y") for i, v in rows], "vec_id long, embedding array<double>, home string")
    ids = np.array([*range(1, 1501), -1])
    u = np.concatenate([x, x[:1]])
    u /= np.linalg.norm(u, axis=1)[:, None]
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    links = [(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(near))]
    component = corpus.groups(links, [-1 if i is None else i for i, _ in rows])
    n = dict(zip(ids.tolist(), near.sum(axis=1).tolist()))
    for r in (got := link_vectors(df).collect()):
        i = -1 if r.vec_id is None else r.vec_id
        c = None if component[i] == -1 else component[i]
        assert (r.n_links, r.component_id, r.kept) == (n.get(i, 0), c, component[i] == i), i
    assert len(got) == len(rows)
    assert link_vectors(df.limit(0)).collect() == []


def test_vectors_that_share_an_id(spark):
    """Each vector under one id, or under none, has its own links."""
    rows = [(None, [1.0, 0, 0, 0]), (None, [0, 1.0, 0, 0]), (3, [0, 0, 1.0, 0]), (3, [0, 0, 0, 1.0]), (3, [0, 0, 0, 1.0]),
            (4, [1.0, 0.01, 0, 0]), (5, [0.01, 1.0, 0, 0]), (6, [0, 0, 1.0, 0.01]), (7, [0, 0, 0.01, 1.0]), (8, [1.0, 1, 1, 1])]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in link_vectors(df).collect())
    assert got == [(0, 1, 0, True)] * 2 + [(3, 1, 3, True)] * 3 + [
        (4, 1, 0, False), (5, 1, 0, False), (6, 1, 3, False), (7, 1, 3, False), (8, 0, 8, True)]


def test_licenses(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join(corpus.prose(rng, 30) for _ in range(4))) for i in range(200)]
    want = set()
    for k, (family, notices) in enumerate(NOTICES.items()):
        rows.append((500 + k, f"{corpus.prose(rng, 25)}\n\n{notices[0]}\n{corpus.prose(rng, 9)}"))
        want.add((500 + k, 2, family))
    rows += [(600, None), (601, ""), (602, "The license plate was reserved for all.")]
    got = find_licenses(corpus.frame(spark, rows)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == want
    assert find_licenses(corpus.frame(spark, [])).collect() == []


def test_wrapped_and_related_licenses(spark):
    """Notices over several comment lines, headings, and families whose notices are nearly alike."""
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = [
        ("gpl", gnu.format("")), ("lgpl", gnu.format("Lesser ")), ("agpl", gnu.format("Affero ")),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met:"),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction"),
        ("mit", "MIT License"), ("gpl", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
        ("cc_sharealike", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")]
    rng = random.Random(3)
    rows = [(i, "\n".join(corpus.prose(rng, 30) for _ in range(4))) for i in range(100)]
    rows += [(500 + k, f"{corpus.prose(rng, 25)}\n *\n" + textwrap.fill(t, 48, initial_indent=" * ", subsequent_indent=" * ") + "\n *\nend")
             for k, (_, t) in enumerate(texts)]
    got = {(r.doc_id, r.family) for r in find_licenses(corpus.frame(spark, rows)).collect()}
    assert got == {(500 + k, family) for k, (family, _) in enumerate(texts)}


def test_licenses_of_odd_rows(spark):
    """Repeated rows, missing ids and long texts; notices cut short as in no training example."""
    rng = random.Random(4)
    notice = "Licensed under the Apache License, Version 2.0."
    long = "\n".join(corpus.prose(rng, 40) for _ in range(5000))
    rows = [(i, corpus.prose(rng, 300)) for i in range(50)] + [(900, notice), (900, notice), (None, f"a b c\n{notice}"), (None, "nothing"), (901, f"{long}\n{notice}\n{long}"), (902, long.replace("\n", " "))]
    got = sorted((r.doc_id or 0, r.paragraph, r.family) for r in find_licenses(corpus.frame(spark, rows)).collect())
    assert got == [(0, 1, "apache"), (900, 0, "apache"), (900, 0, "apache"), (901, 5000, "apache")]


def test_pipeline(spark, data_root):
    docs = corpus.read_documents(spark, data_root)
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, data_root).cache()
        assert after.schema.names == docs.schema.names, name
        assert 0 < after.count() and after.select("doc_id").distinct().count() <= before.count()
        before = after
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert out.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
    odd = corpus.frame(spark, [(None, "x y z."), (1, None), (1, None), (2, "")])
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd, data_root).collect()
        stage(spark, odd.limit(0), data_root).collect()
