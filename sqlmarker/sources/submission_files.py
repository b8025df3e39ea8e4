"""Reading a folder of submitted files, as it is collected from students.

The folder holds one folder per assignment, named by its number, with one folder per
upload in it, named by the submission's id; the uploaded file lies there under its own
name.  Files are read as they are, whatever their extension and however their names are
spelt.  Every executor must be able to open the folder (a local or a mounted one).
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

NAMES_AT_ONCE = 10_000
BYTES_AT_ONCE = 8 << 20
COLUMNS = ["submission_id", "assignment", "file_name", "submitted_at", "content"]


def local_path(root: str) -> str:
    """The folder without the ``file:`` that Spark's settings may have before it."""
    return "/" + root.removeprefix("file:").lstrip("/") if root.startswith("file:") else root


def numbered_folders(path: str) -> list[int]:
    return sorted(int(entry.name) for entry in os.scandir(path) if entry.name.isdecimal() and entry.is_dir())


def list_uploads(root: str, assignments: Iterator[int]) -> Iterator[pd.DataFrame]:
    for assignment in assignments:
        uploads = numbered_folders(f"{root}/{assignment}")
        for start in range(0, len(uploads), NAMES_AT_ONCE):
            yield pd.DataFrame({"assignment": assignment, "submission_id": uploads[start : start + NAMES_AT_ONCE]})


def read_uploads(root: str, uploads: Iterator[tuple[int, int]]) -> Iterator[pd.DataFrame]:
    """The files of some uploads, a few megabytes at a time; hidden ones are left out."""
    rows, size = [], 0
    for assignment, submission_id in uploads:
        for entry in sorted(os.scandir(f"{root}/{assignment}/{submission_id}"), key=lambda entry: entry.name):
            if entry.name.startswith((".", "_")) or not entry.is_file():
                continue
            with open(entry.path, "rb") as file:
                content = file.read()
            changed = pd.Timestamp(entry.stat().st_mtime_ns // 1000, unit="us", tz="UTC")
            rows.append((submission_id, assignment, entry.name, changed, content))
            size += len(content)
            if size >= BYTES_AT_ONCE:
                yield pd.DataFrame(rows, columns=COLUMNS)
                rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=COLUMNS)


def source_submission_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: submission_id, assignment, file_name, submitted_at, content.

    Empty files are rows, too; files whose names start with ``.`` or ``_`` are not.
    submitted_at is the time at which the file was last changed.  Only the numbers of the
    assignments pass through the driver; executors list the uploads and read the files.
    """
    root = local_path(root)
    assignments = spark.createDataFrame([(number,) for number in numbered_folders(root)], "assignment int")
    uploads = assignments.repartition("assignment").mapInPandas(
        lambda batches: list_uploads(root, (number for batch in batches for number in batch["assignment"])),
        "assignment int, submission_id long",
    )
    # Dealt out by id, since one assignment may have most of the files.
    files = uploads.repartition(spark.sparkContext.defaultParallelism * 4, "submission_id").mapInPandas(
        lambda batches: read_uploads(root, (pair for batch in batches for pair in zip(batch["assignment"], batch["submission_id"], strict=True))),
        "submission_id long, assignment int, file_name string, submitted_at timestamp, content binary",
    )
    return files.withColumn("submitted_at", files["submitted_at"].cast("timestamp_ntz"))
