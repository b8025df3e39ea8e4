"""From uploaded files to a table of numbered answers, and reports on uploads.

The submissions table holds one row per upload: submission_id, assignment,
file_name, submitted_at and the raw bytes.  Copies of a submission_id are
identical, so de-duplication is a group-by on the id alone; it happens before
any decoding so each file is decoded once.  Everything else is per-row column
work on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.functions.submission_text import (
    REVIEW_COMMANDS,
    after_first_hash,
    cut_answers,
    decode_utf8,
    display_name,
    flatten_whitespace,
    is_hidden,
    is_valid_utf8,
    leading_command,
    statement_text,
    student_from_file_name,
)
from sqlmarker.functions.times import micros_between


def unique_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id (copies are identical)."""
    return submissions.dropDuplicates(["submission_id"])


def visible(submissions: DataFrame) -> DataFrame:
    return submissions.where(~is_hidden(F.col("file_name")))


def decode_submission_files(submissions: DataFrame) -> DataFrame:
    """Every distinct upload, hidden files included, with its UTF-8 validity and text."""
    subs = unique_submissions(submissions)
    return subs.select(
        "submission_id",
        "file_name",
        is_valid_utf8(F.col("content")).alias("valid"),
        decode_utf8(F.col("content")).alias("text"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    )


def normalize_whitespace(submissions: DataFrame) -> DataFrame:
    """Valid UTF-8 uploads flattened to one line (hidden files included)."""
    decoded = unique_submissions(submissions).select("submission_id", decode_utf8(F.col("content")).alias("text"))
    return decoded.where(F.col("text").isNotNull()).select("submission_id", flatten_whitespace(F.col("text")).alias("flat"))


def student_from_filename(submissions: DataFrame) -> DataFrame:
    subs = unique_submissions(submissions).select("submission_id", "file_name")
    student = student_from_file_name(F.col("file_name"))
    return subs.select("submission_id", "file_name", student.alias("student"), display_name(student).alias("display"))


def gradable_files(submissions: DataFrame) -> DataFrame:
    """Distinct, visible uploads with decoded text (NULL text when not UTF-8)."""
    subs = visible(unique_submissions(submissions))
    return subs.select(
        "submission_id",
        "assignment",
        "file_name",
        "submitted_at",
        student_from_file_name(F.col("file_name")).alias("student"),
        decode_utf8(F.col("content")).alias("text"),
    )


def split_statements(submissions: DataFrame) -> DataFrame:
    """Every visible UTF-8 upload cut into numbered answers.

    Columns: submission_id, assignment, student, question, answer, sql.
    """
    files = gradable_files(submissions).where(F.col("text").isNotNull())
    cut = files.select(
        "submission_id",
        "assignment",
        "student",
        F.posexplode(cut_answers(flatten_whitespace(F.col("text")))).alias("pos", "answer"),
    )
    return cut.select(
        "submission_id",
        "assignment",
        "student",
        (F.col("pos") + 1).cast("int").alias("question"),
        "answer",
        after_first_hash(F.col("answer")).alias("sql"),
    )


def strip_hash_prefix(statements: DataFrame) -> DataFrame:
    return statements.select(
        "submission_id", "question", "sql", (F.instr("answer", "#") > 0).alias("had_hash")
    )


def question_counts(questions: DataFrame) -> DataFrame:
    """Number of model questions per assignment (questions rows repeat as copies)."""
    return questions.select("assignment", "question").distinct().groupBy("assignment").agg(
        F.count(F.lit(1)).alias("questions")
    )


def answer_counts(submissions: DataFrame, questions: DataFrame, statements: DataFrame | None = None) -> DataFrame:
    """Per kept file: answers cut, questions expected, questions missed, surplus answers.

    A file with no answer at all still gets a row, with answers 0.  The
    question counts are a handful of rows, one per assignment.
    """
    files = gradable_files(submissions).where(F.col("text").isNotNull()).select(
        "submission_id",
        "assignment",
        F.size(cut_answers(flatten_whitespace(F.col("text")))).alias("answers"),
    )
    qc = question_counts(questions)
    joined = files.join(qc, "assignment", "left").withColumn(
        "questions", F.coalesce("questions", F.lit(0))
    )
    return joined.select(
        "submission_id",
        F.col("assignment").cast("int"),
        F.col("answers").cast("int"),
        F.col("questions").cast("int"),
        F.greatest(F.col("questions") - F.col("answers"), F.lit(0)).cast("int").alias("missing"),
        F.greatest(F.col("answers") - F.col("questions"), F.lit(0)).cast("int").alias("surplus"),
    )


def model_questions(questions: DataFrame) -> DataFrame:
    """One row per (assignment, question) of the answer sets."""
    return questions.dropDuplicates(["assignment", "question"])


def pair_with_key(statements: DataFrame, questions: DataFrame) -> DataFrame:
    """Each answer with the model question of the same number in its assignment.

    Pairing is by number, never by file or listing order.
    """
    keys = model_questions(questions).select("assignment", "question", "ordered", F.lit(True).alias("has_key"))
    return statements.join(keys, ["assignment", "question"], "left").select(
        "submission_id",
        "assignment",
        "question",
        F.coalesce("has_key", F.lit(False)).alias("has_key"),
        "ordered",
    )


def select_answer_set(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """Distinct uploads whose assignment has no model question and so cannot be graded."""
    keyed = questions.select("assignment").distinct()
    return (
        unique_submissions(submissions)
        .select("submission_id", "assignment", "file_name")
        .join(keyed, "assignment", "left_anti")
        .select("submission_id", "assignment", "file_name")
    )


def late_submissions(submissions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Distinct uploads after their assignment's due time, with whole minutes late."""
    due = assignments.select("assignment", "due_at")
    subs = unique_submissions(submissions).select("submission_id", "assignment", "file_name", "submitted_at")
    late = subs.join(due, "assignment").where(F.col("submitted_at") > F.col("due_at"))
    micros = micros_between(F.col("due_at"), F.col("submitted_at"))
    return late.select(
        "submission_id",
        "assignment",
        "file_name",
        "submitted_at",
        F.floor(micros / F.lit(60_000_000)).cast("bigint").alias("minutes_late"),
    )


def ingest_submissions(submissions: DataFrame, assignments: DataFrame, questions: DataFrame) -> DataFrame:
    """The clean submissions table: decoded text, student, lateness, whether gradable."""
    files = gradable_files(submissions)
    due = assignments.select("assignment", "due_at")
    keyed = questions.select("assignment").distinct().select("assignment", F.lit(True).alias("keyed"))
    joined = files.join(due, "assignment", "left").join(keyed, "assignment", "left")
    late = F.when(F.col("due_at").isNotNull(), F.col("submitted_at") > F.col("due_at"))
    return joined.select(
        "submission_id",
        F.col("assignment").cast("int"),
        "file_name",
        "student",
        "submitted_at",
        "text",
        late.alias("late"),
        F.coalesce("keyed", F.lit(False)).alias("keyed"),
    )


def write_ingested(ingested: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write decoded submissions, and the ids of undecodable files apart from them."""
    ingested.write.mode("overwrite").parquet(table_path)
    written = ingested.sparkSession.read.parquet(table_path)
    written.where(F.col("text").isNull()).select("submission_id", "assignment", "file_name").write.mode(
        "overwrite"
    ).parquet(quarantine_path)


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """Per (assignment, student): the latest upload and how many uploads there were.

    Ties on submitted_at go to the larger submission_id.  `max_by` over a
    struct keeps the aggregation partial per partition, so a student with a
    great many uploads never has them gathered into one task.
    """
    subs = (
        visible(unique_submissions(submissions))
        .select(
            "assignment",
            student_from_file_name(F.col("file_name")).alias("student"),
            "submission_id",
            "file_name",
            "submitted_at",
        )
        .where(F.col("student").isNotNull())
    )
    best = F.max(F.struct("submitted_at", "submission_id", "file_name")).alias("best")
    return subs.groupBy("assignment", "student").agg(best, F.count(F.lit(1)).alias("uploads")).select(
        F.col("assignment").cast("int"),
        "student",
        "best.submission_id",
        "best.file_name",
        "best.submitted_at",
        F.col("uploads").cast("bigint"),
    )


def identical_submissions(submissions: DataFrame) -> DataFrame:
    """Groups of distinct uploads with byte-identical, non-empty content.

    Files are first grouped by a SHA-256 of their bytes on narrow rows (id,
    name, digest), so most file contents never enter a shuffle.  Only files
    whose digest occurs for two or more ids are then compared on the bytes
    themselves, so a hash collision can never merge different files.  AQE
    broadcasts the candidate ids when it measures them small; otherwise the
    bytes of the candidates alone are shuffled.  Only ids and student names
    are gathered per group, never contents.
    """
    narrow = submissions.select(
        "submission_id",
        "file_name",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.octet_length("content").alias("bytes"),
    )
    files = (
        visible(unique_submissions(narrow))
        .where(F.col("bytes") > 0)
        .select("submission_id", student_from_file_name(F.col("file_name")).alias("student"), "digest")
    )
    shared = files.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("digest")
    candidates = files.join(shared, "digest", "left_semi")
    contents = unique_submissions(
        submissions.select("submission_id", "content").join(candidates.select("submission_id"), "submission_id", "left_semi")
    )
    groups = candidates.join(contents, "submission_id").groupBy("digest", "content").agg(
        F.array_sort(F.collect_list("submission_id")).alias("ids"),
        F.array_sort(F.collect_set("student")).alias("students"),
    )
    return groups.where(F.size("ids") >= 2).select(F.col("ids")[0].alias("first_id"), "ids", "students")


def command_answers(statements: DataFrame) -> DataFrame:
    """Answers that start with a database-changing command, for review."""
    cmd = leading_command(F.col("sql"), REVIEW_COMMANDS)
    return statements.select("submission_id", "question", cmd.alias("command"), "sql").where(
        F.col("command").isNotNull()
    )


def approx_distinct_answers(statements: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct answer texts per question, with the exact answer count.

    HyperLogLog++ sketches merge across partitions, so the estimate needs no
    shuffle of the texts themselves.
    """
    return statements.groupBy("assignment", "question").agg(
        F.approx_count_distinct("sql", rsd=relative_error).cast("bigint").alias("distinct_answers"),
        F.count(F.lit(1)).cast("bigint").alias("answers"),
    )


def answer_history(submissions: DataFrame) -> DataFrame:
    """Every answer of every named student's upload, with the upload time.

    Columns: assignment, student, question, submission_id, submitted_at and
    text (the answer as it is run, see statement_text).
    """
    files = gradable_files(submissions).where(F.col("text").isNotNull() & F.col("student").isNotNull())
    cut = files.select(
        "assignment",
        "student",
        "submission_id",
        "submitted_at",
        F.posexplode(cut_answers(flatten_whitespace(F.col("text")))).alias("pos", "answer"),
    )
    return cut.select(
        F.col("assignment").cast("int"),
        "student",
        (F.col("pos") + 1).cast("int").alias("question"),
        "submission_id",
        "submitted_at",
        statement_text(after_first_hash(F.col("answer"))).alias("text"),
    )


def question_answer_times(history: DataFrame) -> DataFrame:
    """Per question: how long students keep changing their answer, to spot questions that cause rework.

    A student's answer to a question settles at the earliest upload from which
    its text no longer changes; uploads without that question do not count.
    The settle time is the whole minutes from the student's first upload of the
    assignment to that upload.  Per (assignment, question): students who
    answered, how many changed their answer at least once, and the median and
    largest settle time.

    Only group-bys are used, never a window over one student's uploads, so a
    student with a great many uploads is combined map-side like any other.
    Uploads are ordered by (submitted_at, submission_id).  The median is exact:
    it keeps one count per distinct settle time, and whole minutes within the
    span of the uploads bound those, whatever the number of students.
    """
    keys = ["assignment", "student", "question"]
    h = history.withColumn("at", F.struct("submitted_at", "submission_id"))
    final = h.groupBy(keys).agg(F.max_by("text", "at").alias("final"))
    changed = (
        h.join(final, keys)
        .groupBy(keys)
        .agg(F.max(F.when(F.col("text") != F.col("final"), F.col("at"))).alias("changed_at"))
    )
    settled = (
        h.join(changed, keys)
        .where(F.col("changed_at").isNull() | (F.col("at") > F.col("changed_at")))
        .groupBy(keys)
        .agg(
            F.min("at").alias("settled"),
            F.max(F.col("changed_at").isNotNull().cast("int")).alias("reworked"),
        )
    )
    first = history.groupBy("assignment", "student").agg(F.min("submitted_at").alias("first_at"))
    micros = micros_between(F.col("first_at"), F.col("settled.submitted_at"))
    minutes = settled.join(first, ["assignment", "student"]).select(
        "assignment", "question", "reworked", F.floor(micros / F.lit(60_000_000)).cast("bigint").alias("minutes")
    )
    return minutes.groupBy("assignment", "question").agg(
        F.count(F.lit(1)).cast("bigint").alias("students"),
        F.sum("reworked").cast("bigint").alias("reworked"),
        F.median("minutes").cast("double").alias("median_settle_minutes"),
        F.max("minutes").cast("bigint").alias("max_settle_minutes"),
    )


# Standard SQL stating what some of the views above return (tests compare on DuckDB).
_UNIQUE_SUBMISSIONS_SQL = "(SELECT DISTINCT ON (submission_id) * FROM submissions)"
_STUDENT_SQL = "CASE WHEN instr(file_name, '_') > 1 THEN split_part(file_name, '_', 1) END"
STUDENT_FROM_FILENAME_SQL = f"""
SELECT submission_id, file_name, student,
       upper(substr(student, 1, 1)) || lower(substr(student, 2)) AS display
FROM (SELECT submission_id, file_name, {_STUDENT_SQL} AS student FROM {_UNIQUE_SUBMISSIONS_SQL})
"""
SELECT_ANSWER_SET_SQL = f"""
SELECT submission_id, assignment, file_name FROM {_UNIQUE_SUBMISSIONS_SQL} s
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.assignment = s.assignment)
"""
LATE_SUBMISSIONS_SQL = f"""
SELECT s.submission_id, s.assignment, s.file_name, s.submitted_at,
       CAST(floor((epoch_us(s.submitted_at) - epoch_us(a.due_at)) / 60000000.0) AS BIGINT) AS minutes_late
FROM {_UNIQUE_SUBMISSIONS_SQL} s JOIN assignments a ON a.assignment = s.assignment
WHERE s.submitted_at > a.due_at
"""
LATEST_SUBMISSIONS_SQL = f"""
WITH s AS (SELECT submission_id, assignment, file_name, submitted_at, {_STUDENT_SQL} AS student
           FROM {_UNIQUE_SUBMISSIONS_SQL} WHERE NOT (file_name LIKE '.%' OR file_name LIKE '\\_%' ESCAPE '\\')),
     r AS (SELECT *, row_number() OVER (PARTITION BY assignment, student
                                        ORDER BY submitted_at DESC, submission_id DESC) AS rn,
                  count(*) OVER (PARTITION BY assignment, student) AS uploads
           FROM s WHERE student IS NOT NULL)
SELECT assignment, student, submission_id, file_name, submitted_at, uploads FROM r WHERE rn = 1
"""
IDENTICAL_SUBMISSIONS_SQL = f"""
WITH s AS (SELECT submission_id, content, {_STUDENT_SQL} AS student FROM {_UNIQUE_SUBMISSIONS_SQL}
           WHERE NOT (file_name LIKE '.%' OR file_name LIKE '\\_%' ESCAPE '\\') AND octet_length(content) > 0)
SELECT min(submission_id) AS first_id, list(submission_id ORDER BY submission_id) AS ids,
       coalesce(list(DISTINCT student ORDER BY student) FILTER (WHERE student IS NOT NULL), []) AS students
FROM s GROUP BY content HAVING count(*) >= 2
"""
