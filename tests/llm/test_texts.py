"""Operators on documents, against brute force, round trips or held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from callmart.llm import byte_pairs, languages, licenses, mixing, quality, repeated_lines, similar_texts, token_counts
from callmart.llm.queries import WEIGHTS, ranks_path, source_levels
from rows import docs, odd_docs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks_path()), special_tokens={})


def random_texts(n, seed=1):
    """Texts full of the cases in which pre-tokens are hard to tell."""
    dice = random.Random(seed)
    letters = [*"aster vlmd'''  \n\t\r  1٣éß漢😀.,!\x1c\x85 ", "'re", "'ll", "'ve", "'s"]
    return ["".join(dice.choice(letters) for _ in range(dice.randrange(80))) for _ in range(n)] + ["a" * 5000, " " * 3000]


def test_encoding_equals_a_plain_encoder_and_decodes_to_the_text(spark, encoding):
    table = docs(spark, random_texts(800)).union(odd_docs(spark))
    got = byte_pairs.decode(byte_pairs.encode(table, ranks_path()), ranks_path()).collect()
    assert len(got) == table.count()
    for r in got:
        want = encoding.encode_ordinary(r.text or "")
        assert (np.frombuffer(r.token_ids, "<u4").tolist(), r.n_tokens, bytes(r.decoded)) == (want, len(want), (r.text or "").encode())


def test_digests(spark, encoding):
    encoded = byte_pairs.encode(docs(spark, ["it's ok"]), ranks_path())
    row = byte_pairs.digests(byte_pairs.decode(encoded, ranks_path())).first()
    ids = np.array(encoding.encode_ordinary("it's ok"), "<u4").tobytes()
    assert row[1:] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(b"it's ok").hexdigest())


def test_counts_after_edits_equal_a_fresh_count(spark, encoding):
    dice = random.Random(3)
    texts = random_texts(400, seed=4)
    edits = [[(dice.randrange(90), dice.choice([0, 1, 2, 40]), dice.choice(texts)[:20]) for _ in range(dice.randrange(4))] for _ in texts]
    kind = "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>"
    odd = [(-1, None, None), (-2, None, [None, (None, None, None), (5, 5, "new")]), (-3, "gone", [(0, 99, None)])]
    table = spark.createDataFrame([*zip(range(len(texts)), texts, edits), *odd], kind)
    got = {r.doc_id: r for r in token_counts.apply_edits(token_counts.with_trees(table, ranks_path()), ranks_path()).collect()}
    assert len(got) == table.count()
    for i, (text, own) in enumerate(zip(texts, edits)):
        for at, removed, inserted in own:
            at = min(at, len(text))
            text = text[:at] + inserted + text[at + removed :]
        assert (got[i].text, got[i].n_tokens) == (text, len(encoding.encode_ordinary(text)))
    assert [got[i].text for i in (-1, -2, -3)] == ["", "new", ""]


def test_an_edit_of_a_long_text_encodes_little_again(spark):
    table = spark.createDataFrame([(1, "some plain words. " * 5000, [(40_000, 3, "x")])], "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    row = token_counts.apply_edits(token_counts.with_trees(table, ranks_path()), ranks_path()).first()
    assert 0 < row.encoded_chars < 500


def test_edits_encode_little_whatever_came_before(spark, encoding):
    grown = [(0, 0, "some plain words. " * 5000), (40_000, 1, "x"), (3, 1, "")]
    added = [(10**6, 0, "one more plain sentence. ") for _ in range(90)]
    kind = "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>"
    table = spark.createDataFrame([(1, "", grown), (2, "", grown[:1]), (3, "", added)], kind)
    got = {r.doc_id: r for r in token_counts.apply_edits(token_counts.with_trees(table, ranks_path()), ranks_path()).collect()}
    assert 0 < got[1].encoded_chars - got[2].encoded_chars < 1000  # two edits
    assert got[3].encoded_chars < 90 * 500
    assert all(r.n_tokens == len(encoding.encode_ordinary(r.text)) for r in got.values())


def sentence(dice, n):
    return " ".join("".join(dice.choice("abcdefgh") for _ in range(dice.randrange(2, 8))) for _ in range(n))


def test_quality_on_held_out_rows(spark):
    dice = random.Random(5)
    good = ["\n".join(sentence(dice, 12) + "." for _ in range(4)) for _ in range(150)]
    bad = ["\n".join(" | ".join(sentence(dice, 6).split()) + "$$$" for _ in range(4)) for _ in range(150)]
    table = docs(spark, [t for pair in zip(good, bad) for t in pair])
    labels = table.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    chain = quality.fit(table, labels)
    got = quality.score(table, chain).withColumn("held_out", quality.held_out(F.col("doc_id"))).where("held_out").collect()
    assert len(got) > 50 and all(r.predicted == 1 - r.doc_id % 2 for r in got)
    odd = quality.score(odd_docs(spark), chain).collect()
    assert len(odd) == 11 and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if not r.text} == {chain.empty}
    nothing = quality.fit(table.limit(0), labels.limit(0))
    assert quality.score(table, nothing).first().score == 0.5 and quality.score(table.limit(0), nothing).count() == 0


def test_learning_from_long_texts_alone(spark):
    dice = random.Random(8)
    good = [sentence(dice, 12) + ".\n" for _ in range(40)]
    bad = [" | ".join(sentence(dice, 6).split()) + "$$$\n" for _ in range(40)]
    table = docs(spark, [t * 600 for pair in zip(good, bad) for t in pair])
    labels = table.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    assert all(r.predicted == 1 - r.doc_id % 2 for r in quality.score(table, quality.fit(table, labels)).collect())
    words = ["the and with house this that ", "der und mit haus nicht sich "]
    rows = [(i, words[i % 2] * (1000 + i), ("en", "de")[i % 2]) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == r.lang for r in languages.identify(table, languages.fit(table)).collect())


def test_forward_backward_equals_enumeration():
    dice = np.random.default_rng(0)
    chain = quality.Chain(np.zeros(1), dice.normal(size=(2, 2)), 0.5)
    odds, counts = dice.normal(size=9), np.array([4, 1, 4])
    forth, back = chain.messages(odds, counts)
    got, at = 1 / (1 + np.exp(-forth - back)), 0
    for n in counts:
        weight, good = 0.0, np.zeros(n)
        for code in range(2**n):
            y = np.array([code >> i & 1 for i in range(n)])
            w = np.exp(odds[at : at + n] @ y + sum(chain.ties[a, b] for a, b in zip(y, y[1:])))
            weight, good = weight + w, good + w * y
        assert np.allclose(got[at : at + n], good / weight)
        at += n


def test_languages_on_held_out_rows(spark):
    words = {"en": "the and with house this that", "de": "der und mit haus nicht sich", "fr": "le et avec maison pas une", "es": "el y con casa para los"}
    dice = random.Random(6)
    rows = [(i, " ".join(dice.choice(words[lang].split()) for _ in range(15)), lang) for i, lang in enumerate([*words] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(table)
    got = languages.identify(table, model).where(languages.held_out(F.col("doc_id"))).collect()
    assert len(got) > 30 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    odd = languages.identify(odd_docs(spark), model).collect()
    assert len(odd) == 11 and all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in odd)
    assert {r.lang_pred for r in languages.identify(table, languages.fit(table.limit(0))).collect()} == {"und"}


def test_repeated_passages_go_and_the_first_stays(spark):
    dice = random.Random(7)
    passage = "\n".join(sentence(dice, 20) for _ in range(3))
    own = [sentence(dice, 30) for _ in range(12)]
    short = sentence(dice, 8)
    texts = [f"{own[0]}\n{passage}\n{short}", f"{passage}\n{own[1]}", f"{own[2]}\n{short}\n{own[3]}", passage, f"{own[4]}\n{passage}\n{own[5]}\n{passage}", None, ""]
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: texts[0], 1: own[1], 2: texts[2], 3: "", 4: f"{own[4]}\n{own[5]}", 5: None, 6: ""}
    odd = odd_docs(spark)
    assert repeated_lines.remove_repeated_lines(odd).count() == odd.count()
    assert repeated_lines.remove_repeated_lines(odd.limit(0)).count() == 0


def test_repeated_passages_go_from_within_lines(spark):
    dice = random.Random(8)
    passage, *own = (sentence(dice, n).rstrip(".") for n in (55, 40, 40, 40, 40))
    wrapped = passage.replace(" ", "\n", 20)
    texts = [f"{own[0]} A1 {passage} A2 {own[1]}", f"{own[2]} B1 {passage} B2 {own[3]}", f"C1 {wrapped} C2"]
    got = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.remove_repeated_lines(docs(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{own[2]} B1 B2 {own[3]}", 1), 2: ("C1\nC2", 21)}


def test_copies_of_changed_copies_become_empty(spark):
    dice = random.Random(10)
    texts = []
    for i in range(0, 120, 3):
        lines = [sentence(dice, 12) for _ in range(12)]
        changed = list(lines)
        changed[i // 3 % 12] = sentence(dice, 12)
        texts += ["\n".join(lines), "\n".join(changed), "\n".join(changed)]
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs(spark, texts)).collect()}
    assert all(got[i] == texts[i] and got[i + 1] and got[i + 2] == "" for i in range(0, 120, 3))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_texts_equal_brute_force(spark, words, percent):
    dice = random.Random(8)
    texts = []
    for size in [1, 2, 3, 7, 10, 11, 12, 30, 30, 60, 200]:
        base = sentence(dice, size).split()
        for _ in range(9):  # copies with few changes, so that some links are close
            copy = base[: len(base) - dice.randrange(3)]
            for _ in range(dice.randrange(3)):
                copy[dice.randrange(len(copy)) if copy else 0 : 0] = [dice.choice("xyz")]
            texts.append(" ".join(copy))
    texts += [None, "", " \n", texts[-1].upper(), texts[-1]]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in similar_texts.near_duplicates(docs(spark, texts), words, percent).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_similar_texts_with_odd_rows(spark):
    odd = odd_docs(spark)
    assert similar_texts.near_duplicates(odd).count() == odd.count()
    assert similar_texts.near_duplicates(odd.limit(0)).count() == 0


def test_documents_stay_in_place_when_few_copies_go(spark):
    words = [f"w{i}" for i in range(60)]
    rows = spark.createDataFrame(
        [(1, " ".join(words)), (2, " ".join(words[:-1])), (3, "alone"), (4, None), (None, " ".join(words))], "doc_id long, text string"
    )
    left = similar_texts.one_of_each(rows)
    assert sorted(left.collect(), key=str) == sorted((r for r in rows.collect() if r.doc_id != 2), key=str)
    plan = left._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_mixing_follows_the_tree(spark):
    sizes = {("a", "x"): 100, ("a", "y"): 10, ("b", "x"): 400}
    rows = [(1000 * i + j, domain, lang, "w" * 4) for i, ((domain, lang), n) in enumerate(sizes.items()) for j in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, domain string, lang string, text string")
    levels = {"domain": F.col("domain"), "lang": F.col("lang")}

    def mixed(weights, share, **more):
        got = mixing.mix(table, levels, weights, share, **more).groupBy("domain", "lang").count().collect()
        return {(r.domain, r.lang): r["count"] for r in got}

    # y lacks 40 of its half of a's 100 tokens: x gives them, and b gives no more.
    assert mixed({}, 200 / 510) == {("a", "x"): 90, ("a", "y"): 10, ("b", "x"): 100}
    # All of a is used up, so b gives the rest; then every epoch is.
    assert mixed({("a",): 3.0}, 300 / 510) == {("a", "x"): 100, ("a", "y"): 10, ("b", "x"): 190}
    assert mixed({}, 9.0, max_epochs=2) == {k: 2 * n for k, n in sizes.items()}
    assert mixed({("b",): 0.0}, 1.0) == {("a", "x"): 100, ("a", "y"): 10}


def test_english_counts_double_in_every_domain(spark):
    for source in ("src1", "src27", "web"):
        table = docs(spark, [(i, "a" * 40) for i in range(90)], "en", source)
        table = table.union(docs(spark, [(i, "a" * 40) for i in range(90, 180)], "de", source))
        got = mixing.mix(table, source_levels(), WEIGHTS, 0.5).groupBy("lang").count().collect()
        assert dict(map(tuple, got)) == {"en": 60, "de": 30}


def test_mixing_is_seeded_and_takes_odd_rows(spark):
    table = docs(spark, ["some words"] * 300)
    levels = {"source": F.col("source")}
    pick = lambda seed: {r.doc_id for r in mixing.mix(table, levels, {}, 0.5, seed=seed).collect()}
    assert pick(1) == pick(1) != pick(2) and len(pick(1)) == 150
    odd = odd_docs(spark)
    assert mixing.mix(odd, levels, {}, 1.0).where("text is not null and text != ''").count() == 8
    assert mixing.mix(odd.limit(0), levels, {}, 1.0).count() == 0


def test_license_notices(spark):
    dice = random.Random(9)
    plain = [sentence(dice, 12) for _ in range(300)]
    model = licenses.fit(docs(spark, plain))
    texts = {
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 2.": "gpl",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "the apache landed in a field": None,
        plain[0]: None,
    }
    got = licenses.scan_licenses(docs(spark, [f"{plain[1]}\n{t}" for t in texts]), model).orderBy("doc_id").collect()
    found = [[(n.line, n.family) for n in r.licenses if n.family != "unknown"] for r in got]
    assert found == [[(1, family)] if family else [] for family in texts.values()]
    odd = odd_docs(spark)
    assert licenses.scan_licenses(odd, model).where("size(licenses) = 0").count() == odd.count()


def test_license_families_that_share_words():
    plain = [sentence(random.Random(i), 12) for i in range(400)]
    model = licenses.learn(plain)
    notices = {
        "GNU Affero General Public License": "agpl",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl",
        "SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
        "SPDX-License-Identifier: GPL-3.0-only": "gpl",
        "This text is licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "This text is licensed under CC BY 4.0.": "cc-by",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "All content is available under the Eclipse Public License 2.0": "epl",
    }
    got = {text: [n["family"] for n in model.notices(text)] for text in notices}
    assert got == {text: [family] for text, family in notices.items()}


def test_license_notices_over_several_lines():
    dice = random.Random(11)
    plain = [sentence(dice, 12) for _ in range(300)]
    header = [
        "# This program is free software: you can redistribute it and/or modify",
        "# it under the terms of the GNU General Public License as published by",
        "# the Free Software Foundation, either version 3 of the License, or",
        "# (at your option) any later version.",
    ]
    text = "\n".join([plain[0], *header, "", plain[1], "Released under the MIT License.", plain[2]])
    found = [(n["line"], n["family"]) for n in licenses.learn(plain).notices(text) if n["family"] != "unknown"]
    assert found == [(1, "gpl"), (7, "mit")]
