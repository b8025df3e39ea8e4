"""Documents made ready for training, in stages that each read what the one before wrote.

Every stage takes (spark, docs, data_dir) and returns documents with their columns;
the last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sqlmarker.llm import byte_bpe, decontaminate, exact_dedup, jobs, language_id, near_dedup
from sqlmarker.llm.common import written
from sqlmarker.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go."""
    return language_id.keep_languages(docs, language_id.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from benchmark items."""
    return decontaminate.without_contamination(docs, read_table(spark, data_dir, "benchmark"))


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the token ids of their texts and the bytes that these decode to."""
    return byte_bpe.with_round_trip(docs, jobs.vocabulary(jobs.BYTE_RANKS))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each writes its result for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
