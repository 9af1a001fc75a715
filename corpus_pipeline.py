"""From raw documents to a training corpus: filtered, deduplicated, mixed, encoded.

Each stage takes what the one before has kept, as a table with the columns of
`documents`; the last adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm import byte_pairs, mixing, quality, repeated_lines, similar_texts
from callmart.llm.queries import WEIGHTS, ranks_path, source_levels
from callmart.llm.tables import read_table, stored

#: Tokens that the mix keeps, as a part of those that it is given.
MIX_SHARE = 0.8


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """What an operator needs, beside the whole `row`, which no new column then changes."""
    return docs.select(F.struct("*").alias("row"), *columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, repeated rows too. Those with a null,
    empty or blank text have nothing to learn from and go."""
    chain = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    filled = docs.where(F.col("text").rlike(r"\S"))
    return quality.score(carried(filled, "text"), chain).where("predicted = 1").select("row.*")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has already; those of which nothing
    is left go."""
    left = repeated_lines.remove_repeated_lines(docs)
    return left.where((F.col("lines_removed") == 0) | (F.length(F.trim("text")) > 0)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows that share an id are one document."""
    return similar_texts.one_of_each(docs).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target proportions of their sources, each at most once. Those without
    a source or language form groups of their own."""
    rows = carried(docs, "doc_id", "text", "lang", "source")
    return mixing.mix(rows, source_levels(), WEIGHTS, share=MIX_SHARE).select("row.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their tokens."""
    return byte_pairs.encode(docs, ranks_path())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unrepeated_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("mixing sources to target weights", mixed_documents),
    ("byte-level BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
