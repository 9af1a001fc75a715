"""Small tables that the tests of the training-data operators build."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, epoch string, _id string"


def docs(spark, texts, lang="en", source="src1"):
    """A row for each text, or (id, text), with columns that operators use themselves."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, source, None, "mine", "mine", "mine") for i, t in rows], DOCS)


def odd_docs(spark):
    """Null and repeated ids, null, empty, blank and very long texts, null columns."""
    long = "one two three four five six seven. " * 20_000
    texts = [(1, "a b c d e"), (1, "a b c d e"), (1, "other words here"), (None, "no id"), (None, None), (2, None), (3, ""), (4, " \n\t "), (5, long), (6, "\n\n"), (7, "'\U0001f600 漢字é\0")]
    return docs(spark, texts, None, None)
