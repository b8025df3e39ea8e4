"""Text quality from a document's own signs and from the site that it comes from.

A classifier over words and signs of prose gives each document a probability of good
quality.  Sites add to that: the other documents of its host, and of its section of the
host, say what to expect of it.  Means of few documents are unreliable, so a section is drawn towards
its host and a host towards the whole corpus, the more so the fewer documents it has
(empirical Bayes: how strongly is estimated from how much the means differ).
"""

from __future__ import annotations

import re
import zlib

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, Tokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, written
from sqlmarker.llm.language_id import held_out

SAMPLE_ROWS = 20_000
WORD_PLACES = 1 << 14
MARKS = re.compile(r"[^\w\s.,;:'\"()?-]")


def signs(text: str) -> list[float]:
    """Numbers between 0 and about 1 that tell prose from junk."""
    size = max(1, len(text))
    words, lines = text.split(), text.split("\n")
    count = max(1, len(words))
    return [
        min(1.0, len(words) / 1000),
        min(1.0, len(words) / 50),
        len(MARKS.findall(text)) / size * 10,
        sum(map(str.isupper, words)) / count,
        sum(map(str.isdigit, words)) / count,
        len(set(words)) / count,
        len(set(lines)) / len(lines),
        text.count(". ") / count * 5,
        len(zlib.compress(text.encode(), 1)) / size,
        min(1.0, size / count / 20),
    ]


def log_odds(share: Column) -> Column:
    share = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), share))
    return F.log(share / (1 - share))


def drawn_mean(total: Column, n: Column, towards: Column, half: float) -> Column:
    """Mean of n values, drawn towards another one; with ``half`` values both count the same."""
    return (total + half * towards) / (n + half)


def values_for_half(groups: DataFrame, towards: Column) -> float:
    """How many values a group needs for its mean to count as much as ``towards``.

    That is the variance inside groups over the variance between their true means.
    """
    moments = groups.agg(
        F.sum("squares").alias("inside"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") * (F.col("total") / F.col("n") - towards) ** 2).alias("between"),
    ).first()
    if not moments["n"] or moments["n"] <= moments["groups"]:
        return 1e9  # no group has two values, so nothing tells groups apart
    inside = max(1e-6, moments["inside"] / (moments["n"] - moments["groups"]))
    return inside / max(1e-6, (moments["between"] - moments["groups"] * inside) / moments["n"])


def with_expected(scores: DataFrame) -> DataFrame:
    """Add ``expected`` and ``prior``: what the rest of the site, and of the corpus, say of a document.

    The document itself is left out of all means, so that its own signs do not count
    twice.  The only document of a site gets what the corpus says.
    """
    squares = F.coalesce(F.var_samp("own") * (F.count(F.lit(1)) - 1), F.lit(0.0))
    sums = (F.count(F.lit(1)).alias("n"), F.sum("own").alias("total"), squares.alias("squares"))
    hosts = written(scores.groupBy("host").agg(*sums), "hosts")
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    half_host = values_for_half(hosts, F.lit((total or 0.0) / (n or 1)))
    of_host = hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    paths = written(scores.groupBy("host", "path").agg(*sums).join(of_host, "host"), "paths")
    half_path = values_for_half(paths, drawn_mean(F.col("host_total"), F.col("host_n"), F.lit((total or 0.0) / (n or 1)), half_host))

    own = F.col("own")
    prior = (F.lit(total) - own) / (n - 1) if n and n > 1 else F.lit(0.5)
    host = drawn_mean(F.col("host_total") - own, F.col("host_n") - 1, F.col("prior"), half_host)
    path = drawn_mean(F.col("total") - own, F.col("n") - 1, host, half_path)
    together = scores.join(paths, ["host", "path"]).withColumn("prior", prior).withColumn("expected", path)
    return together.select(*scores.columns, "expected", "prior")


def quality_model(sample: DataFrame) -> PipelineModel:
    """The fitted classifier for rows with text and signs; ``sample`` has a label, too."""
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_PLACES),
        Normalizer(inputCol="counts", outputCol="shares"),
        VectorAssembler(inputCols=["signs", "shares"], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=30),
    ]
    return Pipeline(stages=stages).fit(sample)


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """doc_id, host, path, own, expected, quality and good of every row.

    ``own`` is the classifier's probability, ``expected`` that of the other documents of
    its site, ``quality`` both together, ``good`` whether it reaches one half.  The
    classifier learns from about SAMPLE_ROWS labelled documents outside a fixed quarter
    (``held_out``), on which it can be measured; means are over all documents.

    A null text counts as empty, a null host or path as an own empty name.  Rows with
    a null label or id are not learned from; without labels of both kinds the
    classifier says one half.  Repeated rows are returned as they come, other columns are
    ignored, and an empty table gives an empty one.
    """
    bound_batches(docs.sparkSession)
    find_signs = F.pandas_udf(lambda texts: pd.Series([signs(text) for text in texts], dtype=object), "array<double>")
    named = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    docs = docs.select("doc_id", named(host).alias("host"), named(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("doc_id is not null and label in (0, 1)").where(~held_out())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = docs.join(labels.where(share < SAMPLE_ROWS / max(1, labels.count())), "doc_id").select("text", "label")
    sample = written(sample.withColumn("signs", array_to_vector(find_signs("text"))), "quality_sample")
    own = F.lit(0.5)
    if sample.select("label").distinct().count() == 2:
        docs = quality_model(sample).transform(docs.withColumn("signs", array_to_vector(find_signs("text"))))
        own = vector_to_array("probability")[1]
    scores = written(docs.select("doc_id", "host", "path", own.alias("own")), "quality_scores")
    together = log_odds(F.col("own")) + log_odds(F.col("expected")) - log_odds(F.col("prior"))
    found = with_expected(scores).withColumn("quality", 1 / (1 + F.exp(-together)))
    return found.select("doc_id", "host", "path", "own", "expected", "quality", (F.col("quality") >= 0.5).alias("good"))
