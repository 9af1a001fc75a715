"""All stages from documents to tokens, on a small table with odd rows."""

from __future__ import annotations

import random
from collections import Counter

from rows import docs, odd_docs

import corpus_pipeline


def prose(dice):
    """Lines of made-up words that no other text has."""
    word = lambda: "".join(dice.choice("abcdefghijklmnop") for _ in range(dice.randrange(3, 9)))
    return "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(8))


def test_odd_rows_copies_and_junk(spark, tmp_path):
    dice = random.Random(9)
    good = [prose(dice) for _ in range(60)]
    junk = ["\n".join("$$ | " * 12 + str(dice.random()) for _ in range(8)) for _ in range(60)]
    copies = [(1000 + i, text) for i, text in enumerate(good[:10])]
    near = [(2000 + i, text.replace(text.split()[40], "changed", 1)) for i, text in enumerate(good[10:20])]
    texts = [*enumerate(good), *[(100 + i, text) for i, text in enumerate(junk)], *copies, *near]
    table = docs(spark, texts).unionByName(odd_docs(spark).selectExpr("-doc_id doc_id", "text", "lang", "source", "n_chars", "score", "epoch", "_id"))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100)) for i, _ in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = corpus_pipeline.good_documents(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path))
    assert kept.columns == table.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(60)) <= ids and not ids & set(range(100, 200)) and not ids & {-2, -3, -4, -6}

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = Counter(r.doc_id for r in rows)
    assert found and all(r.n_tokens > 0 for r in rows)
    assert all(n == 1 for doc_id, n in found.items() if doc_id != -1)  # the id that odd rows repeat
    assert not found.keys() & {*range(100, 200), *range(1000, 1010)}


def test_empty_tables(spark, tmp_path):
    docs(spark, ["x"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
