"""Grading submitted answers against the model queries.

The pipeline, all on Spark:

1. cut every visible upload into numbered answers (plans.submissions);
2. evaluate each distinct answer text and each model query once, storing
   results as text cells (plans.execution);
3. pair answer n with question n of its assignment and compare results
   (plans.compare);
4. apply the grading rules, first match wins:

   * MANUAL_REVIEW / no_result -- the file is not UTF-8, or the answer is a
     command (it is never run);
   * NO_KEY / surplus -- the assignment has no question with this number;
   * CORRECT / exact -- same labels (order and case) and the same rows, as
     multisets, and for ordered questions also position by position;
   * CORRECT / waived -- the only key labels missing (case ignored) are the
     optional ones, `fax` by default; rows are not checked;
   * CORRECT / shape -- no key label missing and the same row count; values
     are not checked;
   * INCORRECT / mismatch -- anything else.

   An answer that is blank or fails to run counts as a result with no
   columns and no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlmarker.functions.submission_text import (
    after_first_hash,
    cut_answers,
    flatten_whitespace,
    leading_command,
    statement_text,
)
from sqlmarker.plans.compare import compare_results
from sqlmarker.plans.execution import ResultStore, run_statements, snapshot_results, statement_id
from sqlmarker.plans.submissions import gradable_files, model_questions

OPTIONAL_LABELS = ("fax",)

VERDICT_COLUMNS = (
    "submission_id",
    "file_name",
    "question",
    "status",
    "verdict",
    "reason",
    "same_rows",
    "has_columns",
    "missing_columns",
)


class ModelQueryFailed(RuntimeError):
    """A model query could not be evaluated, so its answer key cannot be built."""


def cut_files(submissions: DataFrame, assignment: int | None = None) -> DataFrame:
    """Answers of every visible upload, plus one question-1 row per file that is not UTF-8.

    Columns: submission_id, assignment, file_name, student, submitted_at, utf8,
    question, answer, sql, statement, rid.
    """
    files = gradable_files(submissions)
    if assignment is not None:
        files = files.where(F.col("assignment") == F.lit(assignment))
    answers = F.when(F.col("text").isNotNull(), cut_answers(flatten_whitespace(F.col("text")))).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    cut = files.select(
        "submission_id",
        "assignment",
        "file_name",
        "student",
        "submitted_at",
        F.col("text").isNotNull().alias("utf8"),
        F.posexplode(answers).alias("pos", "answer"),
    )
    return cut.select(
        "submission_id",
        "assignment",
        "file_name",
        "student",
        "submitted_at",
        "utf8",
        (F.col("pos") + 1).cast("int").alias("question"),
        "answer",
        after_first_hash(F.col("answer")).alias("sql"),
    ).withColumns(
        {
            "statement": statement_text(F.col("sql")),
        }
    ).withColumn("rid", statement_id(F.col("statement")))


def model_keys(questions: DataFrame, assignment: int | None = None) -> DataFrame:
    """The model question of each (assignment, question) with its statement id."""
    keys = model_questions(questions)
    if assignment is not None:
        keys = keys.where(F.col("assignment") == F.lit(assignment))
    return keys.select(
        "assignment",
        "question",
        "ordered",
        statement_text(F.col("sql")).alias("key_statement"),
    ).withColumn("key_rid", statement_id(F.col("key_statement")))


def evaluate(
    spark: SparkSession,
    answers: DataFrame,
    keys: DataFrame,
    store: ResultStore,
    concurrency: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Run every distinct answer and model statement once; return per-statement results.

    Raises ModelQueryFailed when a model query does not evaluate.
    """
    to_run = (
        answers.where(F.col("utf8")).select("statement").unionByName(keys.select(F.col("key_statement").alias("statement")))
    )
    run_statements(spark, to_run, store, concurrency=concurrency, stop_after=stop_after)
    results = snapshot_results(store)
    failed = keys.join(results, keys.key_rid == results.rid).where(F.col("status") != "ok").select(
        "assignment", "question", "error_class"
    )
    bad = failed.limit(5).collect()
    if bad:
        raise ModelQueryFailed("; ".join(f"{r.assignment}.{r.question}: {r.error_class}" for r in bad))
    return results


def answer_outcomes(answers: DataFrame, keys: DataFrame, results: DataFrame) -> DataFrame:
    """Each answer with its status, labels and row count, paired with its key's."""
    res = results.select(
        "rid",
        F.col("status").alias("run_status"),
        F.col("columns").alias("a_columns"),
        F.col("row_count").alias("a_rows"),
        F.col("result_rid").alias("a_result"),
        "syntax_error",
        "error_text",
    )
    key_res = results.select(
        F.col("rid").alias("key_rid"),
        F.col("columns").alias("k_columns"),
        F.col("row_count").alias("k_rows"),
        F.col("result_rid").alias("k_result"),
    )
    keyed = keys.join(key_res, "key_rid", "left")
    status = (
        F.when(~F.col("utf8"), F.lit("no_result"))
        .when(leading_command(F.col("statement")).isNotNull(), F.lit("no_result"))
        .when(F.col("run_status") == "ok", F.lit("ok"))
        .otherwise(F.lit("error"))
    )
    joined = answers.join(res, "rid", "left").join(
        keyed.select("assignment", "question", "ordered", "key_rid", "k_columns", "k_rows", "k_result"),
        ["assignment", "question"],
        "left",
    )
    return joined.withColumn("status", status).withColumn(
        "a_columns", F.when(F.col("status") == "ok", F.col("a_columns")).otherwise(F.array().cast("array<string>"))
    ).withColumn(
        "a_rows",
        F.when(F.col("status") == "ok", F.col("a_rows"))
        .when(F.col("status") == "error", F.lit(0).cast("bigint"))
        .otherwise(F.lit(None).cast("bigint")),
    )


def _lower_all(labels) -> "F.Column":
    return F.transform(labels, lambda x: F.lower(x))


def grade_answers(
    outcomes: DataFrame,
    results: DataFrame,
    store: ResultStore,
    optional_labels: tuple[str, ...] = OPTIONAL_LABELS,
) -> DataFrame:
    """Apply the grading rules to paired answers (see the module docstring)."""
    pairs = outcomes.where((F.col("status") == "ok") & F.col("k_result").isNotNull()).select(
        F.col("a_result").alias("a"), F.col("k_result").alias("k"), F.coalesce("ordered", F.lit(False)).alias("ordered")
    ).distinct()
    by_result = results.where(F.col("status") == "ok").select(
        F.col("result_rid").alias("rid"), "status", "columns", "row_count", "fp", "fp_ordered"
    ).dropDuplicates(["rid"])
    compared = compare_results(pairs, by_result, store)
    optional = sorted({label.lower() for label in optional_labels})
    has_key = F.col("key_rid").isNotNull()
    missing = F.array_sort(F.array_except(_lower_all(F.col("k_columns")), _lower_all(F.col("a_columns"))))
    g = (
        outcomes.join(
            compared.select(F.col("a").alias("a_result"), F.col("k").alias("k_result"), "ordered", "same", "same_ordered"),
            ["a_result", "k_result", "ordered"],
            "left",
        )
        .withColumn("missing_columns", F.when(has_key, missing))
        .withColumn("has_columns", F.when(has_key, F.size("missing_columns") == 0))
        .withColumn(
            "same_rows",
            F.when(has_key, F.coalesce(F.col("k_rows") == F.col("a_rows"), F.lit(False))),
        )
    )
    waived = (F.size("missing_columns") > 0) & (
        F.col("missing_columns") == F.array(*[F.lit(x) for x in optional]).cast("array<string>")
    )
    exact = (
        (F.col("status") == "ok")
        & F.coalesce(F.col("same"), F.lit(False))
        & (~F.coalesce(F.col("ordered"), F.lit(False)) | F.coalesce(F.col("same_ordered"), F.lit(False)))
    )
    verdict = (
        F.when(F.col("status") == "no_result", F.struct(F.lit("MANUAL_REVIEW"), F.lit("no_result")))
        .when(~has_key, F.struct(F.lit("NO_KEY"), F.lit("surplus")))
        .when(exact, F.struct(F.lit("CORRECT"), F.lit("exact")))
        .when(waived, F.struct(F.lit("CORRECT"), F.lit("waived")))
        .when(F.col("has_columns") & F.col("same_rows"), F.struct(F.lit("CORRECT"), F.lit("shape")))
        .otherwise(F.struct(F.lit("INCORRECT"), F.lit("mismatch")))
    )
    return g.withColumn("_v", verdict).select(
        "*", F.col("_v.col1").alias("verdict"), F.col("_v.col2").alias("reason")
    ).drop("_v")


def grade(
    spark: SparkSession,
    submissions: DataFrame,
    questions: DataFrame,
    store: ResultStore,
    assignment: int | None = None,
    optional_labels: tuple[str, ...] = OPTIONAL_LABELS,
    concurrency: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Full grading detail: one row per (submission_id, question) with every intermediate column."""
    # The cut answers are used twice (to run and to grade); writing them once
    # reads and decodes every file a single time and fixes the table for both.
    answers_path = f"{store.root}/answers/{uuid.uuid4().hex}"
    cut_files(submissions, assignment).write.mode("overwrite").parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    keys = model_keys(questions, assignment)
    results = evaluate(spark, answers, keys, store, concurrency=concurrency, stop_after=stop_after)
    outcomes = answer_outcomes(answers, keys, results)
    return grade_answers(outcomes, results, store, optional_labels)


def verdict_table(graded: DataFrame) -> DataFrame:
    return graded.select(*VERDICT_COLUMNS)


def write_verdicts(graded: DataFrame, path: str) -> DataFrame:
    """Write the verdict table (replacing any earlier one) and read it back."""
    verdict_table(graded).write.mode("overwrite").parquet(path)
    return graded.sparkSession.read.parquet(path)
