"""Ready-to-run jobs over the text tables: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``
as Parquet.
Vocabulary files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlmarker.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language_id,
    lexical_search,
    main_text,
    near_dedup,
    quality,
    span_dedup,
    token_counts,
    vector_search,
)
from sqlmarker.sources.tables import read_table

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the host, its language the section of it."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, F.col("source"), F.col("lang"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def byte_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), vocabulary(BYTE_RANKS, tokenizer_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_dedup.find_near_copies(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.predict_languages(docs, language_id.fit_languages(docs))
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def piece_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, to see which exceed a model's context."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary(PIECE_MODEL, tokenizer_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which of them stays."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return span_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items."""
    return decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth one, to judge how well the space separates documents."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item by their words."""
    return lexical_search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
