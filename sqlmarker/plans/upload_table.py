"""A maintained table of each student's latest upload, brought up to date with new uploads.

Students are spread over buckets within their assignment.  A run rewrites only buckets
with uploads that it has not seen, below a folder of its own, and then records in one
small file that these now hold.  A run that stops early leaves the table as it was, and
the same uploads again change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlmarker.plans.submissions import latest_submissions, student_from_file_name, unique_submissions, visible

UPLOADS = "assignment int, submission_id bigint, file_name string, submitted_at timestamp_ntz, bucket int"
LATEST = "assignment int, student string, submission_id bigint, file_name string, submitted_at timestamp_ntz, uploads bigint, bucket int"
RUNS = "step long, run string, assignment int, bucket int"
KEY = ["assignment", "bucket"]


def current_buckets(spark: SparkSession, folder: str) -> list[tuple[int, int, str, int]]:
    """(assignment, bucket, run, step) for the newest run of each bucket; empty for a new table."""
    try:
        runs = spark.read.schema(RUNS).parquet(f"{folder}/runs/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [tuple(row) for row in runs.groupBy(*KEY).agg(F.max_by("run", "step"), F.max("step")).collect()]


def read_part(spark: SparkSession, folder: str, part: str, schema: str, buckets: list[tuple]) -> DataFrame:
    """Some buckets of the ``uploads`` or ``latest`` rows."""
    if not buckets:
        return spark.createDataFrame([], schema)
    paths = [f"{folder}/{part}/run={run}/assignment={assignment}/bucket={bucket}" for assignment, bucket, run, *_ in buckets]
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.read.schema(f"{schema}, run string").option("basePath", f"{folder}/{part}").parquet(*paths).select(*names)


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest upload per assignment and student, as ``latest_submissions`` gives it."""
    return read_part(spark, folder, "latest", LATEST, current_buckets(spark, folder)).drop("bucket")


def upsert_uploads(spark: SparkSession, submissions: DataFrame, folder: str, buckets: int = 64) -> int:
    """Take new uploads into the table at ``folder``; returns how many buckets were rewritten.

    ``buckets`` (per assignment) must stay the same for one table.  Hidden files and files
    without a student are ignored.  One run at a time may write to a table; folders of
    earlier runs are left for readers that still use them.
    """
    student = student_from_file_name(F.col("file_name"))
    batch = (
        visible(unique_submissions(submissions)).where(student.isNotNull())
        .select("assignment", "submission_id", "file_name", "submitted_at", F.pmod(F.xxhash64(student), F.lit(buckets)).cast("int").alias("bucket"))
        .checkpoint()
    )
    touched = {tuple(row) for row in batch.select(*KEY).distinct().collect()}
    everything = current_buckets(spark, folder)
    current = [found for found in everything if found[:2] in touched]
    known = read_part(spark, folder, "uploads", UPLOADS, current)
    unseen = batch.join(known, "submission_id", "left_anti").select(*batch.columns).checkpoint()
    changed = [tuple(row) for row in unseen.select(*KEY).distinct().collect()]
    if not changed:
        return 0
    run = uuid.uuid4().hex
    kept = read_part(spark, folder, "uploads", UPLOADS, [found for found in current if found[:2] in changed])
    # Spark splits a large bucket over several tasks and joins small ones.
    write_part(kept.unionByName(unseen).hint("rebalance", *KEY), f"{folder}/uploads/run={run}")
    uploads = read_part(spark, folder, "uploads", UPLOADS, [(*bucket, run) for bucket in changed])
    latest = latest_submissions(uploads).withColumn("bucket", F.pmod(F.xxhash64("student"), F.lit(buckets)).cast("int"))
    write_part(latest.hint("rebalance", *KEY), f"{folder}/latest/run={run}")
    step = 1 + max((found[3] for found in everything), default=0)
    spark.createDataFrame([(step, run, *bucket) for bucket in changed], RUNS).coalesce(1).write.parquet(f"{folder}/runs/{run}")
    return len(changed)


def write_part(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy(*KEY).parquet(path)
