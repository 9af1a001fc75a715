"""Training-data jobs over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm import (
    byte_pairs,
    close_vectors,
    languages,
    licenses,
    mixing,
    quality,
    ranked_search,
    repeated_lines,
    similar_texts,
    top_scores,
)
from callmart.llm.tables import read_table

#: Weights of the source tree: English counts double within each domain.
WEIGHTS = {(None, "en"): 2.0}


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in `folder`, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def source_levels() -> dict[str, Column]:
    """Domain, language and source of a document. Sources are numbered, and each run of
    five numbers is one domain; a source without a number has a domain of its own."""
    number = F.try_divide(F.regexp_extract("source", r"\d+", 0).try_cast("long"), F.lit(5))
    return {"domain": F.coalesce(F.floor(number).cast("string"), F.col("source")), "language": F.col("lang"), "source": F.col("source")}


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    chain = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    rated = quality.score(docs.select("doc_id", "text"), chain)
    return rated.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and digests of their ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_pairs.digests(byte_pairs.decode(byte_pairs.encode(docs, ranks_path()).drop("text"), ranks_path()))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, freed of runs of lines that an earlier place has already."""
    return repeated_lines.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return close_vectors.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    found = languages.identify(docs.select("doc_id", "text"), languages.fit(docs))
    return found.select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def text_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document among those that share nine tenths of their three-word
    shingles."""
    return similar_texts.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of all sources in their target proportions: as many tokens as the whole
    table has, from up to four epochs of each source."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, source_levels(), WEIGHTS, share=1.0, max_epochs=4)


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_scores.top_scores(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return licenses.scan_licenses(docs.select("doc_id", "text"), licenses.fit(docs)).drop("text")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to look for leaked answers."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
