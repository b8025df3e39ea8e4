"""Settle times of answers against a brute-force version, and late-penalty scores."""

import datetime as dt
import statistics

import pytest

from sqlmarker import jobs
from sqlmarker.plans import submissions as subs

from tiny_school import SUBMISSION_SCHEMA, write_school

T = dt.datetime


def _file(*answers):
    return "".join(f"/* Q{i + 1} */\n{a}\n" for i, a in enumerate(answers)).encode("utf-8")


# Uploads made up for the test: answer changes back and forth, copies of an
# id, equal times, a question left out, whitespace-only edits, hidden and
# undecodable files and a file name without a student.
UPLOADS = [
    (1, 1, "ann_a.sql", T(2025, 2, 1, 10, 0), _file("SELECT 1", "SELECT 2", "SELECT 3")),
    (2, 1, "ann_b.sql", T(2025, 2, 1, 12, 30), _file("SELECT 9", "SELECT 2  ;", "SELECT 3")),
    (3, 1, "ann_c.sql", T(2025, 2, 2, 10, 0), _file("SELECT 1", "SELECT 2")),
    (3, 1, "ann_c.sql", T(2025, 2, 2, 10, 0), _file("SELECT 1", "SELECT 2")),
    (4, 1, "ben_a.sql", T(2025, 2, 3, 8, 0), _file("SELECT 1")),
    (5, 1, "ben_b.sql", T(2025, 2, 3, 8, 0), _file("SELECT 5")),
    (6, 1, "ben_c.sql", T(2025, 2, 3, 9, 0), "/* Q1 */ SELECT 'é'".encode("latin-1")),
    (7, 1, ".ben_hidden.sql", T(2025, 2, 4, 9, 0), _file("SELECT 7")),
    (8, 1, "noname.sql", T(2025, 2, 4, 9, 0), _file("SELECT 8")),
    (9, 2, "ann_hw2.sql", T(2025, 3, 1, 9, 0), _file("#SELECT 1")),
    (10, 2, "ann_hw2b.sql", T(2025, 3, 1, 9, 45), _file("-- kept #SELECT 1")),
]


def _brute_force(history_rows):
    uploads = {}
    for r in history_rows:
        uploads.setdefault((r.assignment, r.student), {}).setdefault(r.question, []).append(
            ((r.submitted_at, r.submission_id), r.text)
        )
    per_question = {}
    for (assignment, student), questions in uploads.items():
        first = min(at[0] for answers in questions.values() for at, _ in answers)
        for question, answers in questions.items():
            answers.sort()
            settled = answers[-1][0]
            for at, text in reversed(answers):
                if text != answers[-1][1]:
                    break
                settled = at
            reworked = len({text for _, text in answers}) > 1
            minutes = int((settled[0] - first).total_seconds() // 60)
            per_question.setdefault((assignment, question), []).append((minutes, reworked))
    return {
        key: (len(v), sum(r for _, r in v), float(statistics.median(m for m, _ in v)), max(m for m, _ in v))
        for key, v in per_question.items()
    }


def test_settle_times_match_brute_force(spark):
    uploads = spark.createDataFrame(UPLOADS, SUBMISSION_SCHEMA)
    history = subs.answer_history(uploads)
    rows = history.collect()
    assert {r.submission_id for r in rows} == {1, 2, 3, 4, 5, 9, 10}
    got = {
        (r.assignment, r.question): (r.students, r.reworked, r.median_settle_minutes, r.max_settle_minutes)
        for r in subs.question_answer_times(history).collect()
    }
    assert got == _brute_force(rows)
    # ann: Q1 went 1 -> 9 -> 1 and settled at her third upload; Q2 only gained
    # white space and a semicolon; Q3 was left out of the last upload.
    # ben: two uploads at the same time, the larger id is the later one.
    assert got[(1, 1)] == (2, 2, 720.0, 1440)
    assert got[(1, 2)] == (1, 0, 0.0, 0)
    assert got[(1, 3)] == (1, 0, 0.0, 0)
    assert got[(2, 1)] == (1, 0, 0.0, 0)


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    return write_school(spark, str(tmp_path_factory.mktemp("school")))


def test_late_penalty_on_cohort(spark, school):
    rows = {(r.assignment, r.student): r for r in jobs.late_penalty_grades(spark, school).collect()}
    ana = rows[(1, "ana")]
    assert (ana.submission_id, ana.correct, ana.questions, ana.days_late) == (8, 2, 3, 0)
    assert ana.raw_score == 66.67 and ana.score == 66.67
    cy = rows[(1, "cy")]  # uploaded two days and one minute after the due time
    assert (cy.days_late, cy.penalty, cy.score) == (3, 30.0, 0.0)
    fay = rows[(2, "fay")]  # assignment 2 has no model queries
    assert fay.questions is None and fay.raw_score is None and fay.score is None
