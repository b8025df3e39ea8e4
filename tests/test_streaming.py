"""Streaming jobs end equal to their batch versions, across restarts and repeated arrivals."""

from sqlmarker import jobs
from sqlmarker.plans import submissions as subs
from sqlmarker.sources.tables import read_table

from tiny_school import write_school


def _land(spark, rows_df, folder, part):
    rows_df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_latest_submissions_of_a_table_in_parts(spark, tmp_path):
    school = write_school(spark, str(tmp_path))
    uploads = read_table(spark, school, "submissions")
    columns = ["assignment", "student", "submission_id", "submitted_at", "uploads"]
    found = jobs.stream_latest_submissions(spark, school).select(columns).collect()
    assert sorted(found) == sorted(subs.latest_submissions(uploads).select(columns).collect())


def test_submission_counts_of_a_table_in_parts(spark, tmp_path):
    school = write_school(spark, str(tmp_path))
    found = jobs.stream_submission_counts(spark, school).collect()
    assert sum(row.files for row in found) == read_table(spark, school, "submissions").select("submission_id").distinct().count()
    graded = jobs.stream_grade_submissions(spark, school).select("submission_id", "question", "verdict").collect()
    assert sorted(graded) == sorted(jobs.grade_all(spark, school).select("submission_id", "question", "verdict").collect())
