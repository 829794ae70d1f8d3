"""Finding licence notices, and naming the licence family.

Every paragraph, with its lines joined, and every single line is classified by logistic
regression on hashed words and word pairs.
The classifier is trained here: on pieces of the public notices below, and on
paragraphs of the corpus itself as the unknown class. A held-out part of both sets
the probability above which a family is named at all. A named family must then be
confirmed by comparison with its notices: enough of a notice's word pairs have to
stand in the paragraph.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, functions as F

from borelog.llm.tables import real_id, texts
from borelog.llm.words import blocks

#: Public notices by which works declare their licence.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The MIT License",
        "MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "GNU GENERAL PUBLIC LICENSE",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "GNU LESSER GENERAL PUBLIC LICENSE",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "GNU AFFERO GENERAL PUBLIC LICENSE",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
        "GNU Free Documentation License",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "Licensed under the BSD license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License.",
        "ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "eclipse": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Eclipse Public License - v 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "cddl": (
        "The contents of this file are subject to the terms of the Common Development and Distribution License",
        "Common Development and Distribution License",
        "SPDX-License-Identifier: CDDL-1.0",
    ),
    "eupl": ("Licensed under the European Union Public Licence", "Licensed under the EUPL", "SPDX-License-Identifier: EUPL-1.2"),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation",
        "Boost Software License - Version 1.0",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable",
        "zlib License",
        "SPDX-License-Identifier: Zlib",
    ),
    "artistic": ("Licensed under the Artistic License 2.0.", "The Artistic License 2.0", "SPDX-License-Identifier: Artistic-2.0"),
    "cc_noncommercial": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "cc_sharealike": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "cc_noderivatives": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc_attribution": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "public_domain": (
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0).",
        "This work is in the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "CC0 1.0 Universal",
    ),
    "all_rights_reserved": ("All rights reserved.", "Copyright. All rights reserved. No part of this may be reproduced without permission."),
}
FAMILIES = ("unknown", *NOTICES)

#: Words and word pairs of which a notice of the family holds at least one. They tell
#: apart families whose notices are otherwise alike.
MARKS = {
    "apache": ("apache license", "apache 2", "apache licence"),
    "mit": ("mit license", "mit licence", "identifier mit", "person obtaining"),
    "gpl": ("gnu general", "gpl"),
    "lgpl": ("lesser general", "library general", "lgpl"),
    "agpl": ("affero general", "agpl"),
    "gfdl": ("free documentation", "gfdl"),
    "bsd": ("bsd", "source and"),
    "isc": ("isc license", "isc licence", "identifier isc", "or without"),
    "mozilla": ("mozilla public", "mpl"),
    "eclipse": ("eclipse public", "epl"),
    "cddl": ("common development", "cddl"),
    "eupl": ("european union", "eupl"),
    "boost": ("boost software", "bsl", "or organization"),
    "zlib": ("zlib", "as is"),
    "artistic": ("artistic license", "artistic licence", "identifier artistic"),
    "cc_noncommercial": ("attribution noncommercial", "attribution non", "by nc"),
    "cc_sharealike": ("attribution sharealike", "attribution share", "by sa"),
    "cc_noderivatives": ("attribution noderivatives", "attribution noderivs", "attribution no", "by nd"),
    "cc_attribution": tuple(f"{a} {b}" for a in ("by", "attribution") for b in (1, 2, 3, 4)) + ("attribution license", "attribution international"),
    "public_domain": ("public domain", "cc0", "waived all", "unlicense"),
    "all_rights_reserved": ("rights reserved",),
}

FEATURES = 1 << 14
#: Documents whose paragraphs teach the unknown class.
SAMPLE_DOCUMENTS = 300
SAMPLE_PARAGRAPHS = 2000
VARIANTS = 24
CONFIRMED = 0.6
WORDS = re.compile(r"[^\W_]+")


def notice_grams(notice: str) -> set[str]:
    """The words of a notice, and its pairs of neighbouring words."""
    words = WORDS.findall(notice.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


#: Marks and notices of each family, as sets of grams, and all of them together.
GRAMS = [(set(MARKS[family]), [notice_grams(n) for n in notices]) for family, notices in NOTICES.items()]
KNOWN = set().union(*(g for marks, notices in GRAMS for g in (marks, *notices)))
#: Matches every text that holds a mark, and some others; for Arrow as well as Python.
MARKED = "(?i)(?:" + "|".join(sorted(m.replace(" ", "[^a-z0-9]+") for family in MARKS.values() for m in family)) + ")"
MARK = re.compile(MARKED)


def gram_features(text: str) -> tuple[list[int], set[str]]:
    """The hashed words and word pairs of ``text``, and those that some notice holds. Their
    number is bounded whatever the length of the text."""
    features, held, before = set(), set(), None
    for match in WORDS.finditer(text.lower()):
        word = match.group()
        for gram in (word, f"{before} {word}") if before else (word,):
            features.add(zlib.crc32(gram.encode()) % FEATURES)
            if gram in KNOWN:
                held.add(gram)
        before = word
    return sorted(features), held


def containment(held: set[str]) -> list[float]:
    """For each of ``FAMILIES``, the largest part of one notice's grams among ``held``; 0
    where that has none of the family's marks."""
    return [0.0] + [max(len(g & held) / len(g) for g in notices) if held & marks else 0.0 for marks, notices in GRAMS]


def paragraphs(text: str) -> Iterator[list[tuple[int, bool, str]]]:
    """The paragraphs of a text, each as its lines that hold a word and, if there are several,
    all of them ``joined``: (number of the first line from 0, joined, text). Lines without
    letters or digits, such as empty comment lines, part paragraphs."""
    block: list[tuple[int, bool, str]] = []
    for at, line in enumerate([*text.split("\n"), ""]):
        if WORDS.search(line):
            block.append((at, False, line))
        elif block:
            yield block if len(block) == 1 else [*block, (block[0][0], True, "\n".join(x for _, _, x in block))]
            block = []


def examples(seed: int = 11) -> list[tuple[str, float]]:
    """Notices as they occur: whole, cut short at either end, or among other words."""
    rng, out = random.Random(seed), []
    for label, notices in enumerate(NOTICES.values(), start=1):
        for notice in notices:
            words = notice.split()
            out.append((notice, float(label)))
            for _ in range(VARIANTS):
                cut = rng.randint(0, len(words) // 5)
                part = words[cut:len(words) - rng.randint(0, len(words) // 5)] if len(words) > 6 else words
                extra = [rng.choice(("Copyright", "2024", "the", "authors", "see", "file", "notice", "and")) for _ in range(rng.randint(0, 4))]
                out.append((" ".join(extra[:2] + part + extra[2:]), float(label)))
    return out


def _unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of paragraphs without a notice: no line of a paragraph that holds one is an
    example of other text."""
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            for block in paragraphs(text or ""):
                read = [gram_features(x) for _, _, x in block]
                if max(max(containment(held)) for _, held in read) < CONFIRMED:
                    rows += [features for features, _ in read]
        yield pa.record_batch([pa.array(rows, pa.list_(pa.int32()))], ["features"])


class Classifier:
    """Multinomial logistic regression over hashed grams."""

    def __init__(self, weights: np.ndarray, constants: np.ndarray):
        self.weights, self.constants, self.least = np.ascontiguousarray(weights.T), constants, 0.5

    def chances(self, features: list[int]) -> np.ndarray:
        """The probability of each of ``FAMILIES``."""
        score = self.weights[features].sum(axis=0) + self.constants
        chance = np.exp(score - score.max())
        return chance / chance.sum()


def train(docs: DataFrame) -> Classifier:
    """The classifier, with ``least``, the probability of any family at all from which a
    paragraph counts as a notice: of held-out unknown ones, fewer than one in a thousand
    reaches it."""
    sample = docs.orderBy(F.xxhash64("id", "row")).limit(SAMPLE_DOCUMENTS).select("text").mapInArrow(_unknown, "features array<int>")
    rows = [(r["features"], 0.0) for r in sample.limit(SAMPLE_PARAGRAPHS).collect()]  # both limits bound it
    held_out = [features for features, _ in rows if zlib.crc32(repr(features).encode()) % 4 == 0]
    rows = [r for r in rows if zlib.crc32(repr(r[0]).encode()) % 4] + [(gram_features(text)[0], label) for text, label in examples()]
    data = docs.sparkSession.createDataFrame([(Vectors.sparse(FEATURES, f, [1.0] * len(f)), label) for f, label in rows], ["features", "label"])
    model = LogisticRegression(regParam=1e-3, maxIter=40, family="multinomial").fit(data.coalesce(1))
    found = Classifier(model.coefficientMatrix.toArray(), model.interceptVector.toArray())
    if held_out:
        found.least = max(found.least, float(np.nextafter(np.quantile([1 - found.chances(f)[0] for f in held_out], 0.999, method="higher"), 1)))
    return found


def _notices(text: str, classifier: Classifier) -> Iterator[tuple[int, str, float, float, str]]:
    for block in paragraphs(text):
        lines = set()
        for at, joined, part in block:
            if not MARK.search(part):  # the comparison below would reject it
                continue
            features, held = gram_features(part)
            chances = classifier.chances(features)
            # Related families share the probability, so the likeliest of those that the words confirm is named.
            confirmed = [(float(p), s, k) for k, (p, s) in enumerate(zip(chances, containment(held))) if s >= CONFIRMED]
            if 1 - chances[0] >= classifier.least and confirmed:
                p, similarity, label = max(confirmed)
                if not joined or label not in lines:
                    yield at, FAMILIES[label], p, similarity, part
                lines.add(label)


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, family, probability, similarity, text``: a row for every
    line that is a licence notice, ``paragraph`` counting lines from 0, and for every
    paragraph that is one only with its lines joined, by its first line.

    ``similarity`` is the part of the closest notice's words and word pairs found in the
    paragraph. NULL and empty texts hold none; an empty table gives no rows. Repeated rows
    are searched each, as are rows that share an id or have none. Columns other than
    ``doc_id`` and ``text`` are not used."""
    docs = texts(docs)
    classifier = docs.sparkSession.sparkContext.broadcast(train(docs))  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            some = batch.filter(pc.fill_null(pc.match_substring_regex(batch["text"], MARKED), False))
            rows = [(doc, *found) for doc, text in zip(some["id"].to_pylist(), some["text"].to_pylist()) for found in _notices(text, classifier.value)]
            if rows:
                yield pa.record_batch([pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()))],
                                      ["id", "paragraph", "family", "probability", "similarity", "text"])

    found = docs.select("id", "text").mapInArrow(run, "id long, paragraph int, family string, probability double, similarity double, text string")
    return found.select(real_id("id").alias("doc_id"), "paragraph", "family", "probability", "similarity", "text")
