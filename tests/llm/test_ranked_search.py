from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from llm.rows import docs, odd_docs

from callmart.llm import ranked_search


def by_hand(rows, items):
    """The best documents of each item, by scoring every pair."""
    lower = {c: c + 32 for c in range(65, 91)}
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [(i, Counter(terms(t))) for i, t in rows]
    sizes = [c.total() for _, c in counts]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    found = []
    for item, text in items:
        scores = defaultdict(int)
        for place, ((i, tf), n) in enumerate(zip(counts, sizes)):
            for t in terms(text):
                if tf[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                    scores[i, place] += weight * (10**9 * tf[t] // (1000 * tf[t] + 12 * (75 + 25 * n * n_docs // total)))
        best = sorted((-s, i) for (i, _), s in scores.items() if s and i is not None)[:20]
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("table_size", [ranked_search.TABLE_SIZE, 8])
def test_equals_scoring_every_pair(spark, monkeypatch, table_size):
    monkeypatch.setattr(ranked_search, "TABLE_SIZE", table_size)  # 8: one item at a time, few rows at once
    # Made-up texts: 50 equal ones and 30 that differ outside the search texts only.
    texts = ["Red fish, blue fish"] * 50 + [f"red cat {'x' * (i + 1)}" for i in range(30)] + ["élan vital 7", "blue-green blue", "zzz"]
    items = [(1, "RED fish fish"), (2, "blue Élan élan 7"), (3, None), (4, ""), (5, "unknown words")]
    got = ranked_search.search(docs(spark, texts), spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == by_hand(list(enumerate(texts)), items)


def test_odd_rows(spark):
    rows = odd_docs(spark)
    items = [(1, "a seven words"), (2, "漢字é no id")]
    got = ranked_search.search(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == by_hand([(r.doc_id, r.text) for r in rows.collect()], items)
    assert ranked_search.search(rows.limit(0), spark.createDataFrame(items, "item_id long, text string")).collect() == []
    assert ranked_search.search(rows, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE", 5)
    pieces = list(ranked_search.terms_of("one two threefour, FIVE".encode()))
    assert len(pieces) > 1 and sum(pieces, []) == [b"one", b"two", b"threefour", b"five"]
