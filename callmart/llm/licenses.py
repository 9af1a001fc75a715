"""Licence notices in documents.

A logistic regression over the words and word pairs of a line, or of the lines of one
paragraph that a notice is wrapped over, tells
licence families from each other and from everything else. It learns from the notices
below, from damaged copies of them, and from ordinary lines of the corpus; its
confidence is calibrated on examples that it did not learn from, and what it is not
sure of is unknown. A prediction only counts if these lines also resemble a notice of
the predicted family.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.tables import sampled

#: Usual notices by licence family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Distributed under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "GNU Affero General Public License",
        "Distributed under the AGPL version 3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is distributed under the terms of the LGPL.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
        "Licensed under the zlib License.",
        "SPDX-License-Identifier: Zlib",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
        "SPDX-License-Identifier: Unlicense",
    ],
    "epl": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "proprietary": ["All rights reserved.", "Copyright 2020 Example Corp. All rights reserved. Unauthorized copying is prohibited."],
}
FAMILIES = ["none", *NOTICES]

#: Damaged copies of each notice, and ordinary lines, that a model learns from.
COPIES = 60
ORDINARY_LINES = 4000
STEPS = 300
#: Calibrated confidence from which a family counts as known.
SURE = 0.8
#: Share of a notice's words and word pairs that the paragraph must hold.
ALIKE = 0.6

#: A notice word in a smaller share of ordinary lines is telling. Lines without any
#: telling word hold no notice.
ORDINARY = 0.005

#: ASCII letters in lower case; bytes of other characters and line ends stay, the rest is
#: a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or b == 10 or 97 <= b <= 122 else 32 for b in range(256))


def folded(text: str) -> bytes:
    return text.encode().translate(FOLD)


def grams(words: list[bytes]) -> set[bytes]:
    return {*words, *map(b" ".join, zip(words, words[1:]))}


#: Words of the longest notice; one that starts in a line ends within so many words after it.
LONGEST = max(len(folded(n).split()) for notices in NOTICES.values() for n in notices)
NOTICE_GRAMS = {family: [grams(folded(n).split()) for n in notices] for family, notices in NOTICES.items()}


def likeness(found: set[bytes], families: Iterable[str]) -> float:
    """The largest share of a notice of these families that is among `found`."""
    return max(len(found & notice) / len(notice) for family in families for notice in NOTICE_GRAMS[family])


@dataclass
class Classifier:
    """A weight of each known word or word pair and family, offsets, a temperature, and
    the telling words."""

    places: dict[bytes, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1, len(FAMILIES))))
    temperature: float = 1.0
    telling: frozenset[bytes] = frozenset()

    def chances(self, found: set[bytes]) -> np.ndarray:
        at = [self.places[g] for g in found if g in self.places]
        margins = self.weights[-1] + self.weights[at].sum(0) / max(len(found), 1) ** 0.5
        return softmax(margins[None] / self.temperature)[0]

    def notices(self, text: str | None) -> list[dict]:
        """The confirmed and the unknown notices of a text, in order."""
        rows = []
        data = folded(text or "")
        if self.telling.isdisjoint(data.split()):
            return rows
        lines = [line.split() for line in data.split(b"\n")]
        alone = [self.judged(words) for words in lines]
        number = 0
        while number < len(lines):
            row, end = alone[number], number + 1
            if not known(row):
                row, end = self.wrapped(lines, alone, number) or (row, end)
            if row:
                rows.append({"line": number, **row})
            number = end
        return rows

    def judged(self, words: list[bytes]) -> dict | None:
        """Family, score and likeness of the notice in these words, if there is one."""
        if self.telling.isdisjoint(words):
            return None
        found = grams(words)
        chances = self.chances(found)
        best = int(np.argmax(chances))
        if not best:
            return None
        alike = likeness(found, [FAMILIES[best]])
        family = FAMILIES[best] if chances[best] >= SURE and alike >= ALIKE else "unknown"
        return {"family": family, "score": float(chances[best]), "likeness": alike}

    def wrapped(self, lines: list[list[bytes]], alone: list[dict | None], start: int) -> tuple[dict, int] | None:
        """The notice that starts in line `start` and goes on in the next ones, and the line
        after it. It ends before a blank line and before a line that is a notice by itself."""
        best, rest, end = None, [], start + 1
        while lines[start] and end < len(lines) and lines[end] and not known(alone[end]) and len(rest) < LONGEST:
            rest, end = rest + lines[end], end + 1
            row = self.judged(lines[start] + rest)
            # Each line has to add to the likeness, the first one too.
            if known(row) and row["likeness"] > max(likeness(grams(rest), [row["family"]]), best[0]["likeness"] if best else 0):
                best = row, end
        return best


def known(row: dict | None) -> bool:
    return row is not None and row["family"] != "unknown"


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def learn(ordinary: list[str]) -> Classifier:
    """Fit on the notices and on `ordinary` lines that resemble none of them."""
    dice = random.Random(0)
    plain = [o for o in ordinary if likeness(grams(folded(o).split()), NOTICES) < ALIKE] or ["nothing"]
    examples = [(line, 0) for line in plain]
    for family, notices in NOTICES.items():
        for notice in notices:
            for _ in range(COPIES):
                # A short notice without one of its words may be that of another family.
                words = notice.split()
                words = [w for w in words if len(words) < 12 or dice.random() > 0.1]
                around = dice.choice(plain).split()[: dice.randrange(12)]
                examples.append((" ".join(words + around if dice.random() < 0.5 else around + words), FAMILIES.index(family)))
                # The same words out of order, a few at a time, are no notice.
                examples.append((" ".join(dice.sample(words, len(words) // 3) + around), 0))
    dice.shuffle(examples)
    known = sorted({g for notices in NOTICE_GRAMS.values() for notice in notices for g in notice})
    places = {g: i for i, g in enumerate(known)}
    x = np.zeros((len(examples), len(known) + 1), np.float32)
    for i, (line, _) in enumerate(examples):
        found = grams(folded(line).split())
        x[i, [places[g] for g in found if g in places]] = 1 / max(len(found), 1) ** 0.5
        x[i, -1] = 1
    y = np.eye(len(FAMILIES))[[f for _, f in examples]]
    fitted = np.arange(len(examples)) % 5 > 0
    w, mean, square = (np.zeros((x.shape[1], len(FAMILIES)), np.float32) for _ in range(3))
    for step in range(1, STEPS + 1):
        slope = x[fitted].T @ (y - softmax(x @ w))[fitted].astype(np.float32) / fitted.sum() - 1e-5 * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w = w + 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    rest = x[~fitted] @ w
    temperatures = np.geomspace(0.25, 8, 31)
    loss = [-np.log((softmax(rest / t) * y[~fitted]).sum(1) + 1e-12).mean() for t in temperatures]
    seen = Counter(word for line in plain for word in set(folded(line).split()))
    telling = frozenset(g for g in known if b" " not in g and seen[g] < max(ORDINARY * len(plain), 1))
    return Classifier(places, w, float(temperatures[int(np.argmin(loss))]), telling)


def fit(docs: DataFrame) -> Classifier:
    """Learn with lines of at most `ORDINARY_LINES` documents."""
    last_line = F.element_at(F.split("text", "\n"), -1).substr(1, 500).alias("line")
    lines = docs.where(F.octet_length("text") > 0).select("doc_id", last_line)
    rows = sampled(lines, "doc_id", ORDINARY_LINES).collect()
    return learn([r.line for r in rows])


def scan_licenses(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """`docs` with `licenses`: number of the first line, family, score and likeness of every notice.

    Notices of no clear family are `unknown`. Null and empty texts have an empty list.
    Every row stays, repeated ones too; a column named `licenses` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as NOTICES

    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.notices(t) for t in texts], dtype=object)

    kind = "array<struct<line:int,family:string,score:double,likeness:double>>"
    return docs.withColumn("licenses", F.pandas_udf(scan, kind)(F.col(text_col)))
