"""Answer keys that are kept up to date as the order database grows.

Keys lie below one folder, in two tables that are only ever added to:

* ``rows/version=<id>/`` -- assignment, question, ordinal, cells: every row of the keys
  that one refresh replaced;
* ``entries`` -- assignment, question, generation, version, columns, row_count: which
  version holds a key's rows.  The entry with the largest generation counts.

A refresh evaluates the model queries, compares every result with the stored rows, and
writes the rows of stale keys first and their entries last.  If it stops in between, the
old entries still count and the next refresh does the work again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlmarker.plans.execution import ResultStore
from sqlmarker.plans.keys import evaluate_model_queries, key_rows
from sqlmarker.session import fresh_work_path

ENTRY_SCHEMA = "assignment int, question int, generation bigint, version string, columns array<string>, row_count bigint"
ROW_SCHEMA = "assignment int, question int, ordinal bigint, cells array<string>, version string"
KEY = ["assignment", "question"]


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.option("basePath", path).schema(schema).parquet(path)
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], schema)


def stored_keys(spark: SparkSession, path: str) -> DataFrame:
    """The valid entry of each key."""
    entry = F.max_by(F.struct("generation", "version", "columns", "row_count"), "generation").alias("entry")
    return read_or_empty(spark, f"{path}/entries", ENTRY_SCHEMA).groupBy(*KEY).agg(entry).select(*KEY, "entry.*")


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """assignment, question, ordinal and cells of all valid keys."""
    rows = read_or_empty(spark, f"{path}/rows", ROW_SCHEMA)
    return rows.join(stored_keys(spark, path).select(*KEY, "version"), [*KEY, "version"]).select(*KEY, "ordinal", "cells")


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per key: how many rows only ``before`` has (removed) and how many only ``after`` has (added), repeats counted."""
    counted = before.select(*KEY, "cells", F.lit(-1).alias("n")).unionByName(after.select(*KEY, "cells", F.lit(1).alias("n")))
    changes = counted.groupBy(*KEY, "cells").agg(F.sum("n").alias("n")).where("n != 0")
    return changes.groupBy(*KEY).agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"), F.sum(F.greatest("n", F.lit(0))).alias("added"))


def refresh_keys(spark: SparkSession, questions: DataFrame, store: ResultStore, path: str) -> DataFrame:
    """Bring the keys below ``path`` up to the tables that the session's views show.

    Returns, per question: stored_rows and current_rows (row counts before and after),
    removed, added, and stale.  Only stale keys, and keys not stored yet, are written;
    all others keep their files.  If any model query fails, nothing is replaced.
    """
    current = evaluate_model_queries(spark, questions, store)
    rows = key_rows(current, store)
    before = stored_keys(spark, path)
    changes = row_differences(stored_rows(spark, path), rows)
    old = before.select(*KEY, "generation", F.col("row_count").alias("stored_rows"))
    report = current.join(old, KEY, "left").join(changes, KEY, "left").fillna(0, ["stored_rows", "removed", "added"])
    report = report.withColumn("stale", (F.col("removed") > 0) | (F.col("added") > 0))
    kept = fresh_work_path(spark, "key_changes")
    report.select(F.col("assignment").cast("int"), F.col("question").cast("int"), "generation", "columns", "stored_rows", F.col("row_count").alias("current_rows"), "removed", "added", "stale").write.parquet(kept)
    report = spark.read.parquet(kept)

    replaced = report.where("stale or generation is null")
    if not replaced.isEmpty():
        version = uuid.uuid4().hex
        new_rows = rows.select(F.col("assignment").cast("int"), F.col("question").cast("int"), "ordinal", "cells")
        new_rows.join(replaced.select(*KEY), KEY, "left_semi").write.parquet(f"{path}/rows/version={version}")
        entries = replaced.select(*KEY, F.coalesce(F.col("generation") + 1, F.lit(0)).alias("generation"), F.lit(version).alias("version"), "columns", F.col("current_rows").alias("row_count"))
        entries.coalesce(1).write.mode("append").parquet(f"{path}/entries")
    return report.select(*KEY, "stored_rows", "current_rows", "removed", "added", "stale")
